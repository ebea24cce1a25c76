"""Reports on unit prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import prices
from tillroll.plans.feed import _FIRST_CTE, _ts
from tillroll.plans.sql_parts import strip
from tillroll.sources import tables


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """When the usual price of each product at the counters changed, and by how much."""
    return prices.price_changes(tables.counter_lines(spark, folder))


def web_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every web-shop price beside the order desk's price in force at that moment."""
    return prices.web_price_check(tables.line_feed(spark, folder), tables.invoice_lines(spark, folder))


WEB_PRICE_CHECK_SQL = _FIRST_CTE + f""",
web AS (
    SELECT feed_id, StockCode, {_ts('InvoiceDate')} AS InvoiceDate, CAST(TRY_CAST({strip('UnitPrice')} AS DECIMAL(38,18)) AS DOUBLE) AS UnitPrice
    FROM first),
desk AS (
    SELECT StockCode, InvoiceDate AS DeskDate, max(UnitPrice) AS DeskPrice
    FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0 GROUP BY ALL)
SELECT feed_id, w.StockCode, InvoiceDate, UnitPrice, DeskPrice, DeskDate, UnitPrice - DeskPrice AS Difference
FROM web w ASOF LEFT JOIN desk d ON w.StockCode = d.StockCode AND w.InvoiceDate >= d.DeskDate
WHERE UnitPrice IS NOT NULL AND InvoiceDate IS NOT NULL
"""
