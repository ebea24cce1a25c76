"""Reading the semi-cleaned export back from JSON records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructField, StructType

from tillroll import schemas
from tillroll.functions import from_epoch_millis

# Whole numbers may be written as 7001.0, so they are read through a decimal.
_WHOLE_ON_WIRE = DecimalType(38, 6)

WIRE_SCHEMA = StructType(
    [
        StructField("InvoiceNo", StringType()),
        StructField("StockCode", StringType()),
        StructField("Description", StringType()),
        StructField("Quantity", _WHOLE_ON_WIRE),
        StructField("InvoiceDate", LongType()),
        StructField("UnitPrice", DoubleType()),
        StructField("CustomerID", _WHOLE_ON_WIRE),
        StructField("Country", StringType()),
        StructField("Continent", StringType()),
        StructField("Fournisseur", StringType()),
    ]
)


def _whole(col: str) -> F.Column:
    c = F.col(col)
    return F.when(c == F.floor(c), c.try_cast("bigint"))


def require_record_columns(spark: SparkSession, path: str) -> None:
    """Fail when the records under ``path`` (one object per line) lack a column of the export.

    Every record holds every key, so the first one tells; an export without
    records passes.
    """
    first = spark.read.text(path).first()
    missing = [n for n in WIRE_SCHEMA.fieldNames() if first and n not in json.loads(first.value)]
    if missing:
        raise schemas.MissingColumnsError(f"{path} lacks required columns: {', '.join(missing)}")


def read_json_records(spark: SparkSession, path: str, array_files: bool = True) -> DataFrame:
    """Typed enriched lines from JSON files.

    With ``array_files`` each file holds one JSON array of row objects (a
    file is then read whole by one task, files in parallel); otherwise files
    hold one object per line and split freely.  InvoiceDate comes back from
    epoch milliseconds to a zone-less timestamp.
    """
    raw = spark.read.schema(WIRE_SCHEMA).option("multiLine", array_files).json(path)
    typed = raw.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        _whole("Quantity").alias("Quantity"),
        from_epoch_millis("InvoiceDate").alias("InvoiceDate"),
        "UnitPrice",
        _whole("CustomerID").alias("CustomerID"),
        "Country",
        "Continent",
        "Fournisseur",
    )
    return schemas.conform(typed, schemas.ENRICHED, "JSON records")
