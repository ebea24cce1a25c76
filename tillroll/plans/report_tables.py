"""Refresh the stored tables behind the dashboard and the notebook from the exports of a batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import profiling, reports
from tillroll.plans.dashboard_run import refresh_dashboard
from tillroll.plans.notebook import TEXT_COLUMNS
from tillroll.sources import json_records, tables

# Name in the result, and what its key, detail and amount are called in the stored table.
SUMMARISED = {
    "continent_sales": ("Continent", None, "TotalSales"),
    "top_products": ("StockCode", "Description", "TotalSales"),
    "sales_over_time": ("InvoiceDate", None, "TotalSales"),
    "monthly_revenue": ("YearMonth", None, "TotalAmount"),
    "top_countries": ("Country", None, "TotalAmount"),
    "top_products_in_france": ("Description", None, "TotalAmount"),
}


def refresh_report_tables(
    spark: SparkSession,
    processed_path: str,
    enriched_path: str,
    points: DataFrame,
    out_folder: str,
    country: str = "France",
) -> DataFrame:
    """Store every dashboard and notebook table under ``out_folder`` and return the sums among them.

    Reads the processed table, the semi-cleaned export and the continents' map
    positions only.  Each table replaces its earlier version.  A missing export,
    or one that lacks a column, stops the run.  Returns TableName, Key, Detail and
    Amount of the tables in ``SUMMARISED``; ``continent_markers``, ``preview``,
    ``numeric_profile`` and ``text_profile`` are stored beside them.
    """
    out = out_folder.rstrip("/")
    processed = tables.read_parquet_table(spark, processed_path, schemas.PROCESSED, "processed table")
    json_records.require_record_columns(spark, enriched_path)
    views = refresh_dashboard(json_records.read_json_records(spark, enriched_path, array_files=False), points)
    results = {
        "continent_sales": views.continent_totals,
        "top_products": views.top_products,
        "sales_over_time": views.monthly_series,
        "continent_markers": views.continent_markers,
        "monthly_revenue": reports.monthly_revenue(processed),
        "top_countries": reports.top_countries(processed),
        "top_products_in_france": reports.top_products_in_country(processed, country),
        "preview": profiling.preview(processed),
        "numeric_profile": profiling.profile_numeric(
            processed, profiling.numeric_profile_columns(processed), no_deviation=["InvoiceDate"]),
        "text_profile": profiling.profile_text(processed, TEXT_COLUMNS),
    }
    for name, table in results.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    summary = None
    for name, (key, detail, amount) in SUMMARISED.items():
        rows = spark.read.schema(results[name].schema).parquet(f"{out}/{name}").select(
            F.lit(name).alias("TableName"), F.col(key).cast("string").alias("Key"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("Detail"), F.col(amount).alias("Amount"))
        summary = rows if summary is None else summary.unionByName(rows)
    return summary
