"""The sales dashboard's views, over gross sales lines.

Gross lines are distinct raw lines repeated once per exactly matching supplier
row, with missing quantity and price read as 0, kept when the quantity is
positive, description stripped and upper-cased.  See ``operators.gross``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, gross
from tillroll.plans.sql_parts import WITH_GROSS, gross_exact, gross_money, label, money
from tillroll.sources import tables


def _distinct(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.distinct_lines(tables.invoice_lines(spark, folder))


def _distinct_by_invoice(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.distinct_lines_by_invoice(tables.invoice_lines(spark, folder))


def gross_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per gross line copy with Continent, Fournisseur and TotalSales."""
    return gross.gross_sales_lines(
        _distinct_by_invoice(spark, folder), tables.country_continents(spark, folder), tables.supplier_links(spark, folder)
    )


GROSS_SALES_LINES_SQL = WITH_GROSS + """
SELECT g.InvoiceNo, g.StockCode, g.Description, g.Quantity, g.InvoiceDate, g.UnitPrice, g.CustomerID,
       g.Country, g.Continent, s.Fournisseur, g.TotalSales
FROM gross g LEFT JOIN supplier_links s ON s.InvoiceNo = g.InvoiceNo
"""


def gross_continent_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gross sales per continent with a readable label."""
    return gross.gross_continent_sales(
        _distinct(spark, folder), tables.country_continents(spark, folder), tables.supplier_links(spark, folder)
    )


GROSS_CONTINENT_SALES_SQL = WITH_GROSS + f"""
SELECT Continent, {gross_money()} AS TotalSales, {label(gross_money())} AS FormattedSales
FROM gross WHERE Continent IS NOT NULL GROUP BY Continent
"""


def gross_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gross sales per stock code and normalised description."""
    return gross.gross_product_sales(_distinct_by_invoice(spark, folder), tables.supplier_links(spark, folder))


GROSS_PRODUCT_SALES_SQL = WITH_GROSS + f"""
SELECT StockCode, Description, {gross_money()} AS TotalSales
FROM gross WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY StockCode, Description
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest gross sales, with labels."""
    return gross.top_products(_distinct_by_invoice(spark, folder), tables.supplier_links(spark, folder))


TOP_PRODUCTS_SQL = WITH_GROSS + f"""
SELECT StockCode, Description, CAST(t AS DOUBLE) AS TotalSales, {label('CAST(t AS DOUBLE)')} AS FormattedSales
FROM (SELECT StockCode, Description, {gross_exact()} AS t
      FROM gross WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY StockCode, Description)
ORDER BY t DESC, StockCode, Description LIMIT 10
"""


def gross_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Gross sales for every month from the first to the last, labelled by month end."""
    return gross.gross_monthly_series(_distinct(spark, folder), tables.supplier_links(spark, folder))


GROSS_MONTHLY_SERIES_SQL = WITH_GROSS + f""",
months AS (
    SELECT CAST(m AS DATE) AS m FROM (
        SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate)),
                                      date_trunc('month', max(InvoiceDate)), INTERVAL 1 MONTH)) AS m
        FROM gross)),
monthly AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS m, {gross_exact()} AS t FROM gross GROUP BY 1)
SELECT last_day(months.m) AS InvoiceDate, CAST(coalesce(t, 0) AS DOUBLE) AS TotalSales,
       {label('CAST(coalesce(t, 0) AS DOUBLE)')} AS FormattedSales
FROM months LEFT JOIN monthly ON monthly.m = months.m
ORDER BY 1
"""


def continent_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Continents by gross sales, largest first, with positions."""
    return gross.continent_ranking(
        _distinct(spark, folder), tables.country_continents(spark, folder), tables.supplier_links(spark, folder)
    )


CONTINENT_RANKING_SQL = WITH_GROSS + f"""
SELECT Continent, CAST(t AS DOUBLE) AS TotalSales,
       CAST(row_number() OVER (ORDER BY t DESC, Continent) AS INTEGER) AS Position
FROM (SELECT Continent, {gross_exact()} AS t FROM gross WHERE Continent IS NOT NULL GROUP BY Continent)
ORDER BY Position
"""


def continent_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Map markers per continent: gross sales, position, radius and caption."""
    return gross.continent_markers(
        _distinct(spark, folder),
        tables.country_continents(spark, folder),
        tables.supplier_links(spark, folder),
        tables.continent_points(spark, folder),
    )


CONTINENT_MARKERS_SQL = WITH_GROSS + f"""
SELECT t.Continent, t.TotalSales, coalesce(p.Latitude, 0.0) AS Latitude, coalesce(p.Longitude, 0.0) AS Longitude,
       greatest(5.0, t.TotalSales / 1000000.0) AS Radius,
       t.Continent || ': ' || {label('t.TotalSales')} AS Caption
FROM (SELECT Continent, {gross_money()} AS TotalSales FROM gross WHERE Continent IS NOT NULL GROUP BY Continent) t
LEFT JOIN continent_points p ON p.Continent = t.Continent
"""


def gross_vs_valid_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Valid revenue beside gross sales per continent."""
    return gross.gross_vs_valid_by_continent(
        _distinct(spark, folder), tables.country_continents(spark, folder), tables.supplier_links(spark, folder)
    )


GROSS_VS_VALID_BY_CONTINENT_SQL = WITH_GROSS + f""",
v AS (SELECT c.Continent, {money('v.TotalAmount')} AS ValidRevenue
      FROM valid v JOIN country_continents c ON c.Country = v.Country GROUP BY c.Continent),
g AS (SELECT Continent, {gross_money()} AS GrossSales FROM gross WHERE Continent IS NOT NULL GROUP BY Continent)
SELECT coalesce(v.Continent, g.Continent) AS Continent, coalesce(v.ValidRevenue, 0.0) AS ValidRevenue,
       coalesce(g.GrossSales, 0.0) AS GrossSales
FROM v FULL OUTER JOIN g ON v.Continent = g.Continent
"""
