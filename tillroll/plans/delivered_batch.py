"""The batch job from order workbooks and supplier CSV files as delivered.

Every report has the same columns: a key, the exact total of the line amounts and
the number of lines with an invoice number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import invoice_key, line_amount, money_total, to_money, weighted_money_total
from tillroll.operators import enrichment
from tillroll.operators.reports import in_country_year
from tillroll.plans.batch import step, store_exports
from tillroll.sources import csv_files, tables, workbooks
from tillroll.sources.work import fresh_work_folder, temporary_work_folder

_TOTALS = ("Key", "TotalAmount", "Lines")


def totals_by(lines: DataFrame, key: str) -> DataFrame:
    """(Key, TotalAmount, Lines) per non-null ``key`` of lines with a TotalAmount."""
    return lines.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("Key")).agg(
        money_total("TotalAmount").alias("TotalAmount"), F.count("InvoiceNo").alias("Lines"))


def supplier_totals(lines: DataFrame, links: DataFrame) -> DataFrame:
    """``totals_by`` supplier: a line counts once per supplier row with its invoice number, both stripped.

    Lines are summed per invoice first, so the join moves invoices.
    """
    per_invoice = lines.select(invoice_key("InvoiceNo").alias("InvoiceKey"), "InvoiceNo", "TotalAmount").where(
        "InvoiceKey is not null"
    ).groupBy("InvoiceKey").agg(money_total("TotalAmount").alias("Amount"), F.count("InvoiceNo").alias("InvoiceLines"))
    matched = per_invoice.join(enrichment.supplier_shares(links), "InvoiceKey")
    return matched.groupBy(F.col("Fournisseur").alias("Key")).agg(
        weighted_money_total("Amount", "Links").alias("TotalAmount"), F.sum(F.col("InvoiceLines") * F.col("Links")).alias("Lines"))


def reports(
    valid: DataFrame,
    cancelled: DataFrame,
    links: DataFrame,
    continents: DataFrame,
    country: str = "France",
    ranking_country: str = "United Kingdom",
    ranking_year: int = 2011,
) -> dict[str, DataFrame]:
    """The eight reports by name, each (Key, TotalAmount, Lines)."""
    placed = enrichment.attach_continents(valid, continents, how="inner")
    cancelled = enrichment.attach_continents(cancelled.withColumn("TotalAmount", line_amount()), continents, how="inner")
    in_year = in_country_year(valid, ranking_country, ranking_year)
    return {
        "country_sales": totals_by(valid, "Country"),
        "monthly_stats": totals_by(valid, "YearMonth"),
        "continent_sales": totals_by(placed, "Continent"),
        "supplier_sales": supplier_totals(valid, links),
        "uk_2011_supplier_sales": supplier_totals(in_year, links),
        "best_product_in_france": totals_by(valid.where(F.col("Country") == country), "Description").orderBy(
            F.desc("TotalAmount"), "Key").limit(1),
        "busiest_transaction_hour": totals_by(valid, "Hour").orderBy(F.desc("Lines"), "Key").limit(1),
        "continent_with_most_cancellations": totals_by(cancelled, "Continent").orderBy(F.desc("Lines"), "Key").limit(1),
    }


def run_delivered_batch(spark: SparkSession, files: DataFrame, continents: DataFrame, out_folder: str) -> DataFrame:
    """Run the batch job on delivered ``files`` (FileName, Content) and return all reports as stored.

    Writes ``processed`` (Parquet), ``enriched`` (JSON records) and
    ``reports/Report=<name>`` under ``out_folder``.  A file that can't be read or
    lacks a column, or a report that fails, stops the run with ``BatchJobError``.
    """
    # A file is decoded by one task; dealing them out by name lets them decode side by side.
    named = files.select(F.col("FileName").alias("path"), F.col("Content").alias("content")).repartition("path")
    lines = workbooks.decoded_workbooks(named.where("path like '%.xlsx'"), or_fail=True).drop("_file", "_error", "_unreadable")
    root = f"{out_folder.rstrip('/')}/reports"
    with temporary_work_folder(spark, "delivered") as work:
        def store_links() -> DataFrame:
            csv_files.decoded_supplier_files(named.where("path like '%.csv'")).write.parquet(f"{work}/links")
            return spark.read.parquet(f"{work}/links")

        links = step("read supplier files", store_links)
        exports = store_exports(spark, lines, links, continents, out_folder, work)
        for name, report in reports(exports.processed, exports.cancelled, links, continents).items():
            row = report.select(F.col("Key").cast("string").alias("Key"), to_money("TotalAmount").alias("TotalAmount"), "Lines")
            step(f"report {name}", lambda row=row, name=name: row.write.mode("overwrite").parquet(f"{root}/Report={name}"))
    stored = spark.read.schema("Key string, TotalAmount double, Lines bigint, Report string").parquet(root)
    return stored.select("Report", *_TOTALS)


def batch_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole batch job on the folder's delivered files and return every report."""
    return run_delivered_batch(
        spark, tables.delivered_files(spark, folder), tables.country_continents(spark, folder),
        fresh_work_folder(spark, "delivered-out"))
