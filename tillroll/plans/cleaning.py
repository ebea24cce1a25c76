"""Cleaning jobs: the split into valid and cancelled lines, the processed table,
the cleaning audit, duplicate groups and the semi-cleaned export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cancellations, cleaning, gross, names
from tillroll.plans.sql_parts import WITH_CLEANED
from tillroll.sources import json_records, sinks, tables
from tillroll.sources.work import fresh_work_folder


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the folder's lines, store valid and cancelled lines as two tables, return both.

    The result is read back from the stored tables: distinct, complete lines
    with descriptions filled and ``Side`` valid or cancelled.
    """
    out = fresh_work_folder(spark, "cleaned")
    store_clean_transactions(tables.invoice_lines(spark, folder), out)
    # Declared schema: a run without lines writes no Side folder to infer from.
    stored = spark.read.schema(schemas.CLEANED_LINES).parquet(f"{out}/lines")
    return stored.where(F.col("Side").isin(cleaning.VALID, cleaning.CANCELLED))


CLEAN_TRANSACTIONS_SQL = WITH_CLEANED + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CASE WHEN is_cancelled THEN 'cancelled' ELSE 'valid' END AS Side
FROM cleaned
"""


@dataclass
class StoredCleaning:
    """Where the split lines and the counts went, and the counts."""

    valid_path: str
    cancelled_path: str
    counts_path: str
    rows_loaded: int
    duplicates_removed: int
    incomplete_dropped: int


def store_clean_transactions(lines: DataFrame, out_folder: str) -> StoredCleaning:
    """Write valid and cancelled lines as two Parquet tables, and a table of counts.

    ``out_folder/lines`` is written in one pass, with a folder per side:
    ``Side=valid``, ``Side=cancelled`` and, to account for every row,
    ``Side=incomplete``.  The counts (RowsLoaded, DuplicatesRemoved,
    IncompleteDropped) are summed from what was stored, so a task that ran twice
    can't distort them, and go to ``out_folder/counts``.
    """
    root = out_folder.rstrip("/")
    cleaning.counted_split(lines).write.mode("overwrite").partitionBy("Side").parquet(f"{root}/lines")
    stored = lines.sparkSession.read.schema("Copies bigint, Side string").parquet(f"{root}/lines")
    zero = F.lit(0).cast("bigint")
    stored.agg(
        F.coalesce(F.sum("Copies"), zero).alias("RowsLoaded"),
        F.coalesce(F.sum(F.col("Copies") - 1), zero).alias("DuplicatesRemoved"),
        F.count_if(F.col("Side") == cleaning.INCOMPLETE).alias("IncompleteDropped"),
    ).write.mode("overwrite").parquet(f"{root}/counts")
    counts = lines.sparkSession.read.parquet(f"{root}/counts").first()
    return StoredCleaning(
        valid_path=f"{root}/lines/Side={cleaning.VALID}",
        cancelled_path=f"{root}/lines/Side={cleaning.CANCELLED}",
        counts_path=f"{root}/counts",
        rows_loaded=counts.RowsLoaded,
        duplicates_removed=counts.DuplicatesRemoved,
        incomplete_dropped=counts.IncompleteDropped,
    )


def processed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the processed table (Parquet, declared schema) and return it as stored."""
    out = fresh_work_folder(spark, "processed")
    sinks.write_processed(cleaning.processed_lines(tables.invoice_lines(spark, folder)), out)
    return tables.read_parquet_table(spark, out, schemas.PROCESSED, "processed table")


PROCESSED_TRANSACTIONS_SQL = WITH_CLEANED + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       TotalAmount, YearMonth, Hour
FROM valid
"""


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, duplicate, incomplete, valid and cancelled."""
    return cleaning.cleaning_audit(tables.invoice_lines(spark, folder))


CLEANING_AUDIT_SQL = """
WITH g AS (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
                  count(*) AS copies FROM invoice_lines GROUP BY ALL)
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS RawRows,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS DuplicateRows,
       count(*) FILTER (WHERE CustomerID IS NULL OR Quantity IS NULL) AS IncompleteRows,
       count(*) FILTER (WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL
                        AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)) AS ValidRows,
       count(*) FILTER (WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL
                        AND coalesce(starts_with(InvoiceNo, 'C'), false)) AS CancelledRows
FROM g
"""


def duplicate_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Lines occurring more than once, with their number of copies."""
    return cleaning.duplicate_line_groups(tables.invoice_lines(spark, folder))


DUPLICATE_LINE_GROUPS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, count(*) AS Copies
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2
"""


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw lines with Continent and every exactly matching supplier attached."""
    distinct = cleaning.distinct_lines_by_invoice(tables.invoice_lines(spark, folder))
    return gross.enriched_lines(
        distinct, tables.country_continents(spark, folder), tables.supplier_links(spark, folder)
    )


def enriched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the semi-cleaned export as JSON records and return it as read back."""
    out = fresh_work_folder(spark, "enriched")
    sinks.write_json_records(enriched_lines(spark, folder), out, "gzip")
    return json_records.read_json_records(spark, out, array_files=False)


ENRICHED_TRANSACTIONS_SQL = WITH_CLEANED + """
SELECT d.InvoiceNo, d.StockCode, d.Description, d.Quantity, d.InvoiceDate, d.UnitPrice, d.CustomerID,
       d.Country, c.Continent, s.Fournisseur
FROM distinct_lines d
LEFT JOIN country_continents c ON c.Country = d.Country
LEFT JOIN supplier_links s ON s.InvoiceNo = d.InvoiceNo
"""


def match_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Every cancelled line with the sale it reverses, to net sales and to find cancellations without one."""
    return cancellations.match_cancellations(tables.invoice_lines(spark, folder)).drop("UnitPrice")


def net_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with every cancelled line taken off the month of the sale it reverses."""
    return cancellations.net_sales_by_month(tables.invoice_lines(spark, folder))


def misspelt_names(spark: SparkSession, folder: str) -> DataFrame:
    """Countries and products typed at the counters that nobody knows, with the known name most likely meant."""
    return names.misspelt_names(
        tables.counter_lines(spark, folder), tables.country_continents(spark, folder), tables.invoice_lines(spark, folder))
