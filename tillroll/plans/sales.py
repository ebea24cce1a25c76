"""Reports over valid invoice lines: countries, months, products and hours.

Valid lines are distinct lines with a customer and a quantity whose invoice
number does not start with 'C'; their amount is quantity times price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, reports
from tillroll.plans.sql_parts import WITH_CLEANED, exact, money
from tillroll.sources import tables


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the folder's invoice lines, with TotalAmount, YearMonth and Hour."""
    return cleaning.processed_lines(tables.invoice_lines(spark, folder))


def cancelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cancelled_lines(tables.invoice_lines(spark, folder))


def country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per country over valid lines, in country order."""
    return reports.country_sales(valid_lines(spark, folder))


COUNTRY_SALES_SQL = WITH_CLEANED + f"""
SELECT Country, {money('TotalAmount')} AS TotalAmount
FROM valid WHERE Country IS NOT NULL GROUP BY Country ORDER BY Country
"""


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count per month present among valid lines."""
    return reports.monthly_stats(valid_lines(spark, folder))


MONTHLY_STATS_SQL = WITH_CLEANED + f"""
SELECT YearMonth, {money('TotalAmount')} AS TotalSales, count(InvoiceNo) AS TransactionCount
FROM valid GROUP BY YearMonth ORDER BY YearMonth
"""


def country_product_sales(spark: SparkSession, folder: str, country: str = "France") -> DataFrame:
    """Revenue per exact description among one country's valid lines."""
    return reports.country_product_sales(valid_lines(spark, folder), country)


COUNTRY_PRODUCT_SALES_SQL = WITH_CLEANED + f"""
SELECT Description, {money('TotalAmount')} AS TotalAmount
FROM valid WHERE Country = 'France' GROUP BY Description
"""


def best_product_in_country(spark: SparkSession, folder: str, country: str = "France") -> DataFrame:
    """The best-selling description of one country (France by default)."""
    return reports.best_product_in_country(valid_lines(spark, folder), country)


BEST_PRODUCT_IN_COUNTRY_SQL = WITH_CLEANED + f"""
SELECT Description, CAST(t AS DOUBLE) AS TotalAmount FROM (
    SELECT Description, {exact('TotalAmount')} AS t
    FROM valid WHERE Country = 'France' GROUP BY Description)
ORDER BY t DESC, Description LIMIT 1
"""


def top_products_in_country(spark: SparkSession, folder: str, country: str = "France") -> DataFrame:
    """The ten best descriptions of one country."""
    return reports.top_products_in_country(valid_lines(spark, folder), country)


TOP_PRODUCTS_IN_COUNTRY_SQL = WITH_CLEANED + f"""
SELECT Description, CAST(t AS DOUBLE) AS TotalAmount FROM (
    SELECT Description, {exact('TotalAmount')} AS t
    FROM valid WHERE Country = 'France' GROUP BY Description)
ORDER BY t DESC, Description LIMIT 10
"""


def hourly_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines per hour of day, over all countries."""
    return reports.hourly_line_counts(valid_lines(spark, folder))


HOURLY_LINE_COUNTS_SQL = WITH_CLEANED + """
SELECT Hour, count(InvoiceNo) AS LineCount FROM valid GROUP BY Hour
"""


def busiest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The hour of day with the most valid lines."""
    return reports.busiest_hour(valid_lines(spark, folder))


BUSIEST_HOUR_SQL = WITH_CLEANED + """
SELECT Hour, count(InvoiceNo) AS LineCount FROM valid GROUP BY Hour
ORDER BY LineCount DESC, Hour LIMIT 1
"""


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten countries with the highest revenue."""
    return reports.top_countries(valid_lines(spark, folder))


TOP_COUNTRIES_SQL = WITH_CLEANED + f"""
SELECT Country, CAST(t AS DOUBLE) AS TotalAmount FROM (
    SELECT Country, {exact('TotalAmount')} AS t FROM valid WHERE Country IS NOT NULL GROUP BY Country)
ORDER BY t DESC, Country LIMIT 10
"""


def country_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line count per country and month."""
    return reports.country_monthly_sales(valid_lines(spark, folder))


COUNTRY_MONTHLY_SALES_SQL = WITH_CLEANED + f"""
SELECT Country, YearMonth, {money('TotalAmount')} AS TotalAmount, count(InvoiceNo) AS LineCount
FROM valid WHERE Country IS NOT NULL GROUP BY Country, YearMonth
"""


def best_product_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the description with the highest revenue."""
    return reports.best_product_by_country(valid_lines(spark, folder))


BEST_PRODUCT_BY_COUNTRY_SQL = WITH_CLEANED + f"""
SELECT Country, Description, CAST(t AS DOUBLE) AS TotalAmount FROM (
    SELECT Country, Description, {exact('TotalAmount')} AS t,
           row_number() OVER (PARTITION BY Country ORDER BY {exact('TotalAmount')} DESC, Description) AS rn
    FROM valid WHERE Country IS NOT NULL GROUP BY Country, Description)
WHERE rn = 1
"""


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, its ten best descriptions numbered 1 to 10."""
    return reports.top_products_by_country(valid_lines(spark, folder))


TOP_PRODUCTS_BY_COUNTRY_SQL = WITH_CLEANED + f"""
SELECT Country, CAST(rn AS INTEGER) AS Position, Description, CAST(t AS DOUBLE) AS TotalAmount FROM (
    SELECT Country, Description, {exact('TotalAmount')} AS t,
           row_number() OVER (PARTITION BY Country ORDER BY {exact('TotalAmount')} DESC, Description) AS rn
    FROM valid WHERE Country IS NOT NULL GROUP BY Country, Description)
WHERE rn <= 10
"""


def busiest_hour_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the hour with the most valid lines."""
    return reports.busiest_hour_by_country(valid_lines(spark, folder))


BUSIEST_HOUR_BY_COUNTRY_SQL = WITH_CLEANED + """
SELECT Country, Hour, LineCount FROM (
    SELECT Country, Hour, count(*) AS LineCount,
           row_number() OVER (PARTITION BY Country ORDER BY count(*) DESC, Hour) AS rn
    FROM valid WHERE Country IS NOT NULL AND InvoiceNo IS NOT NULL GROUP BY Country, Hour)
WHERE rn = 1
"""


def cancellation_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and cancelled lines per country and the cancelled share."""
    return reports.cancellation_share_by_country(cleaning.split_lines(tables.invoice_lines(spark, folder)))


CANCELLATION_SHARE_BY_COUNTRY_SQL = WITH_CLEANED + """
SELECT Country, count(*) FILTER (WHERE NOT is_cancelled) AS ValidLines,
       count(*) FILTER (WHERE is_cancelled) AS CancelledLines,
       CAST(count(*) FILTER (WHERE is_cancelled) AS DOUBLE) / count(*) AS CancelShare
FROM cleaned WHERE Country IS NOT NULL GROUP BY Country
"""


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Returns booked without a cancellation, per stock code."""
    return reports.returns_by_product(valid_lines(spark, folder))


RETURNS_BY_PRODUCT_SQL = WITH_CLEANED + f"""
SELECT StockCode, count(*) AS ReturnLines, CAST(sum(-Quantity) AS BIGINT) AS ReturnedUnits,
       {money('-TotalAmount')} AS ReturnValue
FROM valid WHERE Quantity < 0 GROUP BY StockCode
"""


def monthly_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled lines and units per month."""
    return reports.monthly_cancellations(cancelled_lines(spark, folder))


MONTHLY_CANCELLATIONS_SQL = WITH_CLEANED + """
SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth, count(*) AS CancelledLines,
       CAST(sum(-Quantity) AS BIGINT) AS CancelledUnits
FROM cancelled GROUP BY 1
"""


def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, lines, revenue and first and last purchase per customer."""
    return reports.customer_sales(valid_lines(spark, folder))


CUSTOMER_SALES_SQL = WITH_CLEANED + f"""
SELECT CustomerID, count(DISTINCT InvoiceNo) AS Invoices, count(*) AS Lines,
       {money('TotalAmount')} AS TotalAmount, min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase
FROM valid GROUP BY CustomerID
"""


def invoice_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per valid invoice."""
    return reports.invoice_sizes(valid_lines(spark, folder))


INVOICE_SIZES_SQL = WITH_CLEANED + f"""
SELECT InvoiceNo, count(*) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Units, {money('TotalAmount')} AS TotalAmount,
       min(InvoiceDate) AS InvoiceDate
FROM valid WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
"""


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by first-purchase month and how many buy again in each later month."""
    return reports.customer_cohorts(valid_lines(spark, folder))


CUSTOMER_COHORTS_SQL = WITH_CLEANED + """,
active AS (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS m FROM valid),
first AS (SELECT CustomerID, min(m) AS f FROM active GROUP BY CustomerID)
SELECT strftime(f, '%Y-%m') AS CohortMonth, CAST(datediff('month', f, m) AS INTEGER) AS MonthsSince,
       count(*) AS Customers
FROM active JOIN first USING (CustomerID)
GROUP BY f, m
"""


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sold and returned units per stock code and the return rate."""
    return reports.return_rate_by_product(cleaning.split_lines(tables.invoice_lines(spark, folder)))


RETURN_RATE_BY_PRODUCT_SQL = WITH_CLEANED + """
SELECT StockCode, s AS SoldUnits, r AS ReturnedUnits,
       CASE WHEN s > 0 THEN CAST(r AS DOUBLE) / s END AS ReturnRate
FROM (
    SELECT StockCode,
           CAST(coalesce(sum(Quantity) FILTER (WHERE NOT is_cancelled AND Quantity > 0), 0) AS BIGINT) AS s,
           CAST(coalesce(sum(-Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS r
    FROM cleaned GROUP BY StockCode)
WHERE s > 0 OR r > 0
"""


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and line counts for every mix of country, month and product, with all subtotals."""
    return reports.sales_cube(valid_lines(spark, folder))


SALES_CUBE_SQL = WITH_CLEANED + f"""
SELECT Country, YearMonth, StockCode, {money('TotalAmount')} AS TotalAmount, count(InvoiceNo) AS TransactionCount
FROM valid GROUP BY CUBE (Country, YearMonth, StockCode) HAVING grouping(Country) = 1 OR Country IS NOT NULL
"""
