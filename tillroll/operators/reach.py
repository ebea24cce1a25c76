"""Distinct customers per country and period, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import month_start
from tillroll.operators.cleaning import complete_lines, only_valid

SUMMARY = "Country string, Month date, Sketch binary"
# 2^13 registers: estimates are within 2.4% of the exact number in 19 of 20 cases.
LOG_REGISTERS = 13


def store_customer_summaries(lines: DataFrame, folder: str) -> None:
    """Write a sketch of the customers with valid lines per country and month, a few kilobytes each.

    Lines without a country have a summary of their own.  Repeated lines don't matter, so no line is moved.
    """
    valid = only_valid(complete_lines(lines))
    valid.groupBy("Country", month_start().alias("Month")).agg(
        F.hll_sketch_agg("CustomerID", LOG_REGISTERS).alias("Sketch")).write.mode("overwrite").parquet(folder)


def customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per country (null: all) and month, quarter, year and all time, from stored summaries alone."""
    month = F.col("Month")
    periods = F.array(
        F.date_format(month, "yyyy-MM"), F.concat(F.year(month), F.lit("-Q"), F.quarter(month)), F.year(month).cast("string"), F.lit("all"))
    places = F.array(F.struct(F.col("Country"), F.lit(False).alias("All")), F.struct(F.lit(None).cast("string").alias("Country"), F.lit(True).alias("All")))
    summaries = spark.read.schema(SUMMARY).parquet(folder).select(
        "Sketch", "Country", F.explode(periods).alias("Period")).select("Sketch", "Period", F.inline(places))
    return summaries.where("All or Country is not null").groupBy("Country", "Period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("Sketch")).alias("Customers"))
