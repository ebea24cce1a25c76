"""Refreshing the dashboard from the semi-cleaned export, and running the notebook
over the stored processed table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll import schemas
from tillroll.functions import month_start
from tillroll.operators import cleaning, gross, profiling, ranking, reports
from tillroll.plans.notebook import TEXT_COLUMNS
from tillroll.sources import json_records, sinks, tables
from tillroll.sources.work import fresh_work_folder


@dataclass
class DashboardViews:
    continent_totals: DataFrame
    top_products: DataFrame
    monthly_series: DataFrame
    continent_markers: DataFrame


def refresh_dashboard(enriched: DataFrame, points: DataFrame) -> DashboardViews:
    """The four dashboard views from enriched export rows (one row per supplier copy).

    The export is parsed once, into a table of the columns the views read.
    """
    spark, work = enriched.sparkSession, fresh_work_folder(enriched.sparkSession, "dashboard-lines")
    gross.positive_lines(enriched).select(
        "StockCode", "Description", "InvoiceDate", "Continent", "TotalSales").write.parquet(work)
    lines = spark.read.parquet(work)
    per_continent = ranking.non_null_keys(gross.line_totals(lines, [("Continent", F.col("Continent"))]), ["Continent"])
    products = ranking.non_null_keys(
        gross.line_totals(lines, [("StockCode", F.col("StockCode")), ("Description", F.col("Description"))]),
        ["StockCode", "Description"],
    )
    monthly = gross.line_totals(lines, [("Month", month_start())])
    return DashboardViews(
        continent_totals=gross.labelled_continents(per_continent),
        top_products=gross.top_product_rows(products),
        monthly_series=gross.month_series(monthly),
        continent_markers=gross.markers(per_continent, points),
    )


def as_rows(section_of: Mapping[str, DataFrame], key: Mapping[str, str | None]) -> DataFrame:
    """Stack several result tables into (Section, Key, Measure, Value, Text) rows.

    Numeric cells go to ``Value``, everything else to ``Text`` as a string.
    """
    out = None
    for section, df in section_of.items():
        k = key.get(section)
        cells = []
        for f in df.schema.fields:
            if f.name == k:
                continue
            numeric = isinstance(f.dataType, NumericType)
            cells.append(
                F.struct(
                    F.lit(f.name).alias("Measure"),
                    (F.col(f.name).cast("double") if numeric else F.lit(None).cast("double")).alias("Value"),
                    (F.lit(None).cast("string") if numeric else F.col(f.name).cast("string")).alias("Text"),
                )
            )
        part = df.select(
            F.lit(section).alias("Section"),
            (F.col(k).cast("string") if k else F.lit(None).cast("string")).alias("Key"),
            F.explode(F.array(*cells)).alias("c"),
        ).select("Section", "Key", "c.Measure", "c.Value", "c.Text")
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    """Write the semi-cleaned export, then refresh the dashboard from it; all views as rows."""
    work = fresh_work_folder(spark, "dashboard")
    distinct = cleaning.distinct_lines_by_invoice(tables.invoice_lines(spark, folder))
    enriched = gross.enriched_lines(
        distinct, tables.country_continents(spark, folder), tables.supplier_links(spark, folder)
    )
    sinks.write_json_records(enriched, f"{work}/enriched", "gzip")
    stored = json_records.read_json_records(spark, f"{work}/enriched", array_files=False)
    views = refresh_dashboard(stored, tables.continent_points(spark, folder))
    monthly = views.monthly_series.withColumn("InvoiceDate", F.col("InvoiceDate").cast("string"))
    top = views.top_products.withColumn("Product", F.concat_ws(" | ", "StockCode", "Description"))
    return as_rows(
        {
            "continent_totals": views.continent_totals,
            "top_products": top.drop("StockCode", "Description"),
            "monthly_series": monthly,
            "continent_markers": views.continent_markers,
        },
        {
            "continent_totals": "Continent",
            "top_products": "Product",
            "monthly_series": "InvoiceDate",
            "continent_markers": "Continent",
        },
    )


@dataclass
class NotebookViews:
    preview: DataFrame
    overview: DataFrame
    numeric_profile: DataFrame
    text_profile: DataFrame
    distinct_counts: DataFrame
    monthly_revenue: DataFrame
    top_countries: DataFrame
    top_products_in_country: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def run_notebook(spark: SparkSession, processed_path: str, country: str = "France") -> NotebookViews:
    """The notebook's tables over a stored processed table."""
    processed = tables.read_parquet_table(spark, processed_path, schemas.PROCESSED, "processed table")
    return NotebookViews(
        preview=profiling.preview(processed),
        overview=profiling.table_overview(processed),
        numeric_profile=profiling.profile_numeric(
            processed, profiling.numeric_profile_columns(processed), no_deviation=["InvoiceDate"]
        ),
        text_profile=profiling.profile_text(processed, TEXT_COLUMNS),
        distinct_counts=profiling.distinct_counts(processed),
        monthly_revenue=reports.monthly_revenue(processed),
        top_countries=reports.top_countries(processed),
        top_products_in_country=reports.top_products_in_country(processed, country),
    )


def notebook_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Store the processed table, run the notebook over it and return every table as rows."""
    work = fresh_work_folder(spark, "notebook")
    sinks.write_processed(cleaning.processed_lines(tables.invoice_lines(spark, folder)), f"{work}/processed")
    views = run_notebook(spark, f"{work}/processed")
    preview = views.preview.withColumn("Row", F.monotonically_increasing_id().cast("string"))
    return as_rows(
        {
            "preview": preview.withColumn("InvoiceDate", F.col("InvoiceDate").cast("string")),
            "overview": views.overview,
            "numeric_profile": views.numeric_profile,
            "text_profile": views.text_profile,
            "distinct_counts": views.distinct_counts,
            "monthly_revenue": views.monthly_revenue,
            "top_countries": views.top_countries,
            "top_products_in_country": views.top_products_in_country,
        },
        {
            "preview": "Row",
            "overview": "ColumnName",
            "numeric_profile": "ColumnName",
            "text_profile": "ColumnName",
            "distinct_counts": None,
            "monthly_revenue": "YearMonth",
            "top_countries": "Country",
            "top_products_in_country": "Description",
        },
    )
