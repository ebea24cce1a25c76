"""Reading the input tables with their declared schemas.

A folder of input tables holds one Parquet dataset per table, named
``<table>.parquet``.  Every reader checks the required columns and casts to
the declared types; filters and column selections made later still reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "invoice_lines": schemas.INVOICE_LINES,
    "supplier_links": schemas.SUPPLIER_LINKS,
    "country_continents": schemas.COUNTRY_CONTINENTS,
    "continent_points": schemas.CONTINENT_POINTS,
    "line_feed": schemas.LINE_FEED,
    "delivered_files": schemas.DELIVERED_FILES,
    "counter_lines": schemas.INVOICE_LINES,
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_parquet_table(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read a Parquet dataset projected onto ``schema``.

    Every read checks the columns stored now: a missing one fails with
    ``MissingColumnsError``, and stored types that differ are cast.
    """
    return schemas.conform(spark.read.parquet(path), schema, what)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one named input table from ``folder``."""
    return read_parquet_table(spark, table_path(folder, table), TABLE_SCHEMAS[table], table)


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def supplier_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "supplier_links")


def country_continents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_continents")


def continent_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "continent_points")


def line_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_feed")


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivered_files")


def counter_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "counter_lines")
