"""Reports for planning offers, shelves and restocking."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, planning, reach, suggestions
from tillroll.plans.sales import valid_lines
from tillroll.plans.sql_parts import WITH_CLEANED
from tillroll.sources import tables
from tillroll.sources.work import fresh_work_folder, stored

log = logging.getLogger(__name__)


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's scores from 1 to 5 for how recently, how often and for how much they bought."""
    return planning.customer_scores(valid_lines(spark, folder))


CUSTOMER_SCORES_SQL = WITH_CLEANED + """, customers AS (
SELECT CustomerID, max(InvoiceDate) AS LastPurchase, count(DISTINCT InvoiceNo) AS Invoices,
       CAST(round(coalesce(sum(CAST(TotalAmount AS DECIMAL(38,6))), 0), 2) AS DOUBLE) AS Revenue
FROM valid GROUP BY CustomerID)
SELECT *, CAST(1 + floor(5 * (rank() OVER (ORDER BY LastPurchase) - 1) / count(*) OVER ()) AS INTEGER) AS RecencyScore,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY Invoices) - 1) / count(*) OVER ()) AS INTEGER) AS FrequencyScore,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY Revenue) - 1) / count(*) OVER ()) AS INTEGER) AS MonetaryScore
FROM customers
"""


def product_affinities(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together, and how much likelier one makes the other."""
    return planning.product_affinities(tables.invoice_lines(spark, folder))


PRODUCT_AFFINITIES_SQL = """
WITH bought AS (
    SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND Quantity > 0 AND InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM bought),
own AS (SELECT StockCode, count(*) AS c FROM bought GROUP BY StockCode),
pairs AS (
    SELECT a.StockCode, b.StockCode AS OtherStockCode, count(*) AS Baskets
    FROM bought a JOIN bought b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL)
SELECT p.StockCode, p.OtherStockCode, p.Baskets, p.Baskets / n AS Support, p.Baskets / a.c AS Confidence,
       p.Baskets * n / (a.c * b.c) AS Lift
FROM pairs p, total, own a, own b
WHERE a.StockCode = p.StockCode AND b.StockCode = p.OtherStockCode AND p.Baskets / n >= 0.01
"""


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units expected next month per product, with a forecast of the last known month as a check."""
    return planning.product_demand_forecast(valid_lines(spark, folder))


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more products often sold on one invoice at the counters, for gift sets."""
    return baskets.product_bundles(tables.counter_lines(spark, folder))


def next_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Products that many card holders buy one after another on different days, for timely offers."""
    return baskets.next_purchases(tables.counter_lines(spark, folder))


def customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """About how many different customers bought per country and month, quarter, year and in all."""
    summaries = fresh_work_folder(spark, "customer-summaries")
    reach.store_customer_summaries(tables.invoice_lines(spark, folder), summaries)
    return reach.customer_reach(spark, summaries)


def product_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products that each card holder hasn't bought yet but may like.

    Run 'current' draws on all purchases.  Run 'backtest' leaves out the last 90 days;
    how many of its products were bought in those days is logged, beside the same for
    the most-bought products.
    """
    bought = suggestions.first_purchases(tables.counter_lines(spark, folder))
    earlier = stored(suggestions.earlier_purchases(bought), "earlier-purchases")
    backtest = stored(suggestions.suggested_products(earlier), "suggestions")
    for row in suggestions.suggestion_hits(bought, earlier, backtest).collect():
        log.info("%s: %d of %d products suggested to %d customers were bought later", row.Method, row.Hits, row.Suggested, row.Customers)
    runs = {"current": suggestions.suggested_products(bought), "backtest": backtest}
    current, past = (rows.select(F.lit(run).alias("Run"), "CustomerID", "Rank", "StockCode") for run, rows in runs.items())
    return current.unionByName(past)


def suggestion_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many suggested products were bought in the last 90 days, beside the same for the most-bought products."""
    bought = suggestions.first_purchases(tables.counter_lines(spark, folder))
    earlier = stored(suggestions.earlier_purchases(bought), "earlier-purchases")
    return suggestions.suggestion_hits(bought, earlier, suggestions.suggested_products(earlier))
