"""Reading supplier and continent CSV files with declared schemas.

Keys stay text exactly as written: no trimming, no number inference.  The
header is checked against the declared columns, so a file whose header lacks
one fails the load.  Fields may hold quoted line breaks, which is why one task
reads a whole file.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.sources.shipping import ship_package


def _reader(spark: SparkSession, schema):
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)  # a quoted field may hold line breaks
        .option("mode", "FAILFAST")
    )


def read_supplier_csv(spark: SparkSession, path: str) -> DataFrame:
    """Invoice-to-supplier pairs (header InvoiceNo,Fournisseur); empty fields are null."""
    return _reader(spark, schemas.SUPPLIER_LINKS).csv(path)


def read_continent_csv(spark: SparkSession, path: str) -> DataFrame:
    """The country-to-continent lookup; a quoted comma stays inside the name."""
    return _reader(spark, schemas.COUNTRY_CONTINENTS).csv(path)


def supplier_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: supplier rows of whole CSV files (path, content), columns found by header."""
    names = schemas.SUPPLIER_LINKS.fieldNames()
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows = csv.DictReader(io.StringIO(bytes(content).decode("utf-8-sig"), newline=""), strict=True)
            missing = [n for n in names if n not in (rows.fieldnames or [])]
            if missing:
                raise ValueError(f"{path}: header lacks {', '.join(missing)}")
            yield pd.DataFrame([[row[n] or None for n in names] for row in rows], columns=names, dtype=object)


def decoded_supplier_files(files: DataFrame) -> DataFrame:
    """Supplier links of CSV files held as rows (path, content).

    Columns may stand in any order and others are ignored; a file that can't be
    read, or lacks a column, fails the job.
    """
    import tillroll

    ship_package(files.sparkSession, tillroll)
    return files.select("path", "content").mapInPandas(supplier_rows, schemas.SUPPLIER_LINKS)


def land_csv(df: DataFrame, target: str) -> None:
    """Land rows read from CSV as a Parquet table, replacing earlier output."""
    df.write.mode("overwrite").parquet(target)
