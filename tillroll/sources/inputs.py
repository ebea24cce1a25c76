"""Reading job inputs given by location: Parquet datasets or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.sources import csv_files
from tillroll.sources.tables import read_parquet_table


def _is_csv(path: str, fmt: str | None) -> bool:
    return (fmt or "").lower() == "csv" or (fmt is None and path.lower().rstrip("/").endswith(".csv"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines from a Parquet dataset (landed workbooks, or an export)."""
    return read_parquet_table(spark, path, schemas.INVOICE_LINES, "invoice lines")


def read_suppliers(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Supplier links from CSV (by extension or ``fmt='csv'``) or Parquet."""
    if _is_csv(path, fmt):
        return csv_files.read_supplier_csv(spark, path)
    return read_parquet_table(spark, path, schemas.SUPPLIER_LINKS, "supplier links")


def read_continents(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The continent lookup from CSV or Parquet."""
    if _is_csv(path, fmt):
        return csv_files.read_continent_csv(spark, path)
    return read_parquet_table(spark, path, schemas.COUNTRY_CONTINENTS, "continent lookup")
