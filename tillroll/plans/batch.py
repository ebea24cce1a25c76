"""The batch job: clean, report, export.

``run_batch`` de-duplicates the invoice lines once, stores the distinct lines
under a working folder (cutting the lineage, so every later step reads
Parquet instead of repeating the shuffle), writes the processed table, the
semi-cleaned export and every report, and returns the nine named results as
read from what was stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import cleaning, enrichment, gross, reports
from tillroll.sources import inputs, sinks, tables
from tillroll.sources.work import fresh_work_folder, temporary_work_folder


class BatchJobError(RuntimeError):
    """A step of the batch job failed; the run stops."""


@dataclass
class BatchResults:
    """The nine named results of one batch run."""

    cleaned_data: DataFrame
    country_sales: DataFrame
    monthly_stats: DataFrame
    best_product_in_france: DataFrame
    busiest_transaction_hour: DataFrame
    supplier_sales: DataFrame
    uk_2011_supplier_sales: DataFrame
    continent_sales: DataFrame
    continent_with_most_cancellations: DataFrame
    processed_path: str
    enriched_path: str

    def named(self) -> dict[str, DataFrame]:
        return {
            f.name: getattr(self, f.name)
            for f in fields(self)
            if isinstance(getattr(self, f.name), DataFrame)
        }


def step(name: str, fn):
    try:
        return fn()
    except Exception as exc:
        raise BatchJobError(f"batch step '{name}' failed: {exc}") from exc


@dataclass
class Exports:
    """The two exports of a batch run, and what its reports read."""

    processed: DataFrame
    cancelled: DataFrame
    processed_path: str
    enriched_path: str


def store_exports(
    spark: SparkSession,
    lines: DataFrame,
    links: DataFrame,
    continents: DataFrame,
    out_folder: str,
    work_folder: str,
) -> Exports:
    """De-duplicate the lines once, and write the processed table and the semi-cleaned export from them.

    The distinct lines stay in ``work_folder``, which ``cancelled`` reads.  They are stored with
    their suppliers already attached, so the export needs no second shuffle of all lines.
    """
    lines_path = f"{work_folder.rstrip('/')}/distinct_lines"
    out = out_folder.rstrip("/")
    processed_path, enriched_path = f"{out}/processed", f"{out}/enriched"

    def distinct_with_suppliers() -> DataFrame:
        supplied = enrichment.attach_numbered_suppliers(cleaning.distinct_lines_by_invoice(lines), links)
        supplied.write.mode("overwrite").parquet(lines_path)
        return spark.read.schema(supplied.schema).parquet(lines_path)

    supplied = step("de-duplicate lines", distinct_with_suppliers)
    distinct = enrichment.without_supplier_copies(supplied)
    step(
        "write processed table",
        lambda: sinks.write_processed(cleaning.processed_from_distinct(distinct), processed_path),
    )
    step(
        "write semi-cleaned export",
        lambda: sinks.write_json_records(
            gross.export_rows(supplied, continents), enriched_path, "gzip", cleaning.LINES_PER_TASK),
    )
    return Exports(
        processed=tables.read_parquet_table(spark, processed_path, schemas.PROCESSED, "processed table"),
        cancelled=cleaning.cancelled_from_distinct(distinct),
        processed_path=processed_path,
        enriched_path=enriched_path,
    )


def run_batch(
    spark: SparkSession,
    lines_path: str,
    suppliers_path: str,
    continents_path: str,
    out_folder: str,
    work_folder: str | None = None,
    country: str = "France",
    ranking_country: str = "United Kingdom",
    ranking_year: int = 2011,
    suppliers_format: str | None = None,
    continents_format: str | None = None,
) -> BatchResults:
    """Run the whole batch job on three input locations, writing both exports under ``out_folder``.

    ``out_folder/processed`` gets the processed table (Parquet, replaced),
    ``out_folder/enriched`` the semi-cleaned export (JSON records) and
    ``out_folder/reports/<name>`` each report (Parquet, replaced).  Supplier
    and continent inputs are CSV or Parquet, by ``*_format`` or by extension.
    Any failure stops the run with ``BatchJobError``.
    """
    if work_folder is None:
        with temporary_work_folder(spark, "batch") as work:
            return run_batch(
                spark, lines_path, suppliers_path, continents_path, out_folder, work, country, ranking_country, ranking_year,
                suppliers_format, continents_format)
    lines = step("read invoice lines", lambda: inputs.read_lines(spark, lines_path))
    links = step("read supplier links", lambda: inputs.read_suppliers(spark, suppliers_path, suppliers_format))
    continents = step(
        "read continent lookup", lambda: inputs.read_continents(spark, continents_path, continents_format)
    )
    tables_of_run = store_exports(spark, lines, links, continents, out_folder, work_folder)
    processed, cancelled = tables_of_run.processed, tables_of_run.cancelled
    out = out_folder.rstrip("/")

    def stored(name: str, report: Callable[[], DataFrame]) -> DataFrame:
        def write_and_read() -> DataFrame:
            df, path = report(), f"{out}/reports/{name}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        return step(f"report {name}", write_and_read)

    return BatchResults(
        cleaned_data=processed,
        country_sales=stored("country_sales", lambda: reports.country_sales(processed)),
        monthly_stats=stored("monthly_stats", lambda: reports.monthly_stats(processed)),
        best_product_in_france=stored(
            "best_product_in_france", lambda: reports.best_product_in_country(processed, country)
        ),
        busiest_transaction_hour=stored("busiest_transaction_hour", lambda: reports.busiest_hour(processed)),
        supplier_sales=stored("supplier_sales", lambda: reports.supplier_ranking(processed, links)),
        uk_2011_supplier_sales=stored(
            "uk_2011_supplier_sales",
            lambda: reports.supplier_ranking_country_year(processed, links, ranking_country, ranking_year),
        ),
        continent_sales=stored("continent_sales", lambda: reports.continent_sales(processed, continents)),
        continent_with_most_cancellations=stored(
            "continent_with_most_cancellations", lambda: reports.most_cancelling_continent(cancelled, continents)
        ),
        processed_path=tables_of_run.processed_path,
        enriched_path=tables_of_run.enriched_path,
    )


def _long(result: str, df: DataFrame, key, amount=None, lines=None) -> DataFrame:
    return df.select(
        F.lit(result).alias("Result"),
        (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("Key"),
        (amount.cast("double") if amount is not None else F.lit(None).cast("double")).alias("Amount"),
        (lines.cast("bigint") if lines is not None else F.lit(None).cast("bigint")).alias("Lines"),
    )


def results_as_rows(res: BatchResults) -> DataFrame:
    """The nine results as one (Result, Key, Amount, Lines) table.

    The processed lines appear as one row: their count and total amount.
    """
    processed_summary = res.cleaned_data.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("TotalAmount").cast("decimal(38,6)")).alias("t")
    )
    parts = [
        _long("cleaned_data", processed_summary, None, F.col("t"), F.col("n")),
        _long("country_sales", res.country_sales, F.col("Country"), F.col("TotalAmount")),
        _long("monthly_stats", res.monthly_stats, F.col("YearMonth"), F.col("TotalSales"), F.col("TransactionCount")),
        _long("best_product_in_france", res.best_product_in_france, F.col("Description"), F.col("TotalAmount")),
        _long("busiest_transaction_hour", res.busiest_transaction_hour, F.col("Hour"), None, F.col("LineCount")),
        _long("supplier_sales", res.supplier_sales, F.col("Fournisseur"), F.col("TotalAmount")),
        _long("uk_2011_supplier_sales", res.uk_2011_supplier_sales, F.col("Fournisseur"), F.col("TotalAmount")),
        _long("continent_sales", res.continent_sales, F.col("Continent"), F.col("TotalAmount")),
        _long(
            "continent_with_most_cancellations",
            res.continent_with_most_cancellations,
            F.col("Continent"),
            None,
            F.col("CancelCount"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headline_answers(res: BatchResults) -> DataFrame:
    """One row: BestProduct (null when the country has no valid lines) and BusiestHour."""
    best = res.best_product_in_france.select(
        F.col("Description").alias("BestProduct"), F.lit(None).cast("int").alias("BusiestHour")
    )
    hour = res.busiest_transaction_hour.select(
        F.lit(None).cast("string").alias("BestProduct"), F.col("Hour").cast("int").alias("BusiestHour")
    )
    # A global aggregate always yields one row, with nulls for a missing answer.
    return best.unionByName(hour).agg(
        F.max("BestProduct").alias("BestProduct"), F.max("BusiestHour").alias("BusiestHour")
    )


def batch_results(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job on the folder's tables and return its nine results as rows."""
    out = fresh_work_folder(spark, "batch-out")
    res = run_batch(
        spark,
        tables.table_path(folder, "invoice_lines"),
        tables.table_path(folder, "supplier_links"),
        tables.table_path(folder, "country_continents"),
        out,
    )
    return results_as_rows(res)


def batch_entry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job from its entry point and return the two headline answers."""
    out = fresh_work_folder(spark, "batch-out")
    res = run_batch(
        spark,
        tables.table_path(folder, "invoice_lines"),
        tables.table_path(folder, "supplier_links"),
        tables.table_path(folder, "country_continents"),
        out,
    )
    return headline_answers(res)


BATCH_ENTRY_RUN_SQL = """
WITH distinct_lines AS (SELECT DISTINCT * FROM invoice_lines),
valid AS (
    SELECT coalesce(Description, 'Unknown') AS Description, Country, InvoiceNo, InvoiceDate,
           Quantity * UnitPrice AS TotalAmount
    FROM distinct_lines
    WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)),
best AS (
    SELECT Description FROM valid WHERE Country = 'France' GROUP BY Description
    ORDER BY coalesce(sum(CAST(TotalAmount AS DECIMAL(38,6))), 0) DESC, Description LIMIT 1),
hour AS (
    SELECT CAST(hour(InvoiceDate) AS INTEGER) AS h FROM valid GROUP BY 1 ORDER BY count(InvoiceNo) DESC, 1 LIMIT 1)
SELECT (SELECT Description FROM best) AS BestProduct, (SELECT h FROM hour) AS BusiestHour
"""
