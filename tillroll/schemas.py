"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are read with these schemas instead of inferred ones; a missing required
column fails the read with a clear message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per invoice line, as exported from the order workbook.
INVOICE_LINES = _schema(
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", LongType()),
    ("InvoiceDate", TimestampNTZType()),
    ("UnitPrice", DoubleType()),
    ("CustomerID", LongType()),
    ("Country", StringType()),
)
LINE_COLUMNS = tuple(INVOICE_LINES.fieldNames())

# Invoice-to-supplier pairs; keyed by invoice, nothing unique.
SUPPLIER_LINKS = _schema(("InvoiceNo", StringType()), ("Fournisseur", StringType()))

# Country-to-continent lookup.
COUNTRY_CONTINENTS = _schema(("Country", StringType()), ("Continent", StringType()))

# Map position per continent.
CONTINENT_POINTS = _schema(
    ("Continent", StringType()), ("Latitude", DoubleType()), ("Longitude", DoubleType())
)

# Workbooks and CSV files as delivered, one row per file.
DELIVERED_FILES = _schema(("FileName", StringType()), ("Content", BinaryType()))

# Web-shop record feed, text fields untyped as received.
LINE_FEED = _schema(
    ("feed_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", StringType()),
    ("InvoiceDate", LongType()),
    ("UnitPrice", StringType()),
    ("CustomerID", StringType()),
    ("Country", StringType()),
)
# Columns that identify a feed record's content; copies differ only outside them.
FEED_CONTENT_COLUMNS = tuple(
    c for c in LINE_FEED.fieldNames() if c not in ("feed_id", "received_at")
)

# Valid lines with amount, month and hour, as stored for later reports.
PROCESSED = _schema(
    *[(f.name, f.dataType) for f in INVOICE_LINES.fields],
    ("TotalAmount", DoubleType()),
    ("YearMonth", StringType()),
    ("Hour", IntegerType()),
)

# Cleaned lines with the side of the split, 'valid' or 'cancelled'.
CLEANED_LINES = _schema(*[(f.name, f.dataType) for f in INVOICE_LINES.fields], ("Side", StringType()))

# Distinct raw lines with continent and supplier attached.
ENRICHED = _schema(
    *[(f.name, f.dataType) for f in INVOICE_LINES.fields],
    ("Continent", StringType()),
    ("Fournisseur", StringType()),
)

# Feed records with their text fields typed.
FEED_NUMBER = DecimalType(18, 4)
TYPED_FEED = _schema(
    ("feed_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("InvoiceNo", StringType()),
    ("StockCode", StringType()),
    ("Description", StringType()),
    ("Quantity", FEED_NUMBER),
    ("InvoiceDate", TimestampNTZType()),
    ("UnitPrice", FEED_NUMBER),
    ("CustomerID", LongType()),
    ("Country", StringType()),
)

# A rejected feed value, kept for inspection.
FEED_REJECTS = _schema(
    ("feed_id", LongType()), ("ColumnName", StringType()), ("RawValue", StringType())
)

__all__ = [
    "CLEANED_LINES",
    "COUNTRY_CONTINENTS",
    "CONTINENT_POINTS",
    "DELIVERED_FILES",
    "ENRICHED",
    "FEED_CONTENT_COLUMNS",
    "FEED_NUMBER",
    "FEED_REJECTS",
    "INVOICE_LINES",
    "LINE_COLUMNS",
    "LINE_FEED",
    "PROCESSED",
    "SUPPLIER_LINKS",
    "TYPED_FEED",
    "conform",
    "require_columns",
]


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, schema: StructType, what: str = "input") -> None:
    """Fail fast when ``df`` lacks any column of ``schema``."""
    present = set(df.columns)
    missing = [name for name in schema.fieldNames() if name not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def conform(df: DataFrame, schema: StructType, what: str = "input") -> DataFrame:
    """Project ``df`` onto ``schema``: required columns, declared order and types.

    Columns already of the declared type pass untouched, so Parquet column
    pruning and filter pushdown still reach the scan.
    """
    require_columns(df, schema, what)
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if actual[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)
