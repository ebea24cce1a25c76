"""Continent reports over valid and cancelled lines.

A line's continent comes from the lookup row whose country name is exactly
equal; lines of countries missing from the lookup drop out of these reports
(``unmapped_countries`` lists those spellings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, reports
from tillroll.plans.sales import cancelled_lines, valid_lines
from tillroll.plans.sql_parts import WITH_CLEANED, money
from tillroll.sources import tables


def continent_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per continent over valid lines, in continent order."""
    return reports.continent_sales(valid_lines(spark, folder), tables.country_continents(spark, folder))


CONTINENT_SALES_SQL = WITH_CLEANED + f"""
SELECT c.Continent, {money('v.TotalAmount')} AS TotalAmount
FROM valid v JOIN country_continents c ON c.Country = v.Country
GROUP BY c.Continent ORDER BY c.Continent
"""


def continent_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per continent and month."""
    return reports.continent_monthly_sales(valid_lines(spark, folder), tables.country_continents(spark, folder))


CONTINENT_MONTHLY_SALES_SQL = WITH_CLEANED + f"""
SELECT c.Continent, v.YearMonth, {money('v.TotalAmount')} AS TotalAmount
FROM valid v JOIN country_continents c ON c.Country = v.Country
GROUP BY c.Continent, v.YearMonth
"""


def continent_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled lines per continent."""
    return reports.continent_cancellations(cancelled_lines(spark, folder), tables.country_continents(spark, folder))


CONTINENT_CANCELLATIONS_SQL = WITH_CLEANED + """
SELECT c.Continent, count(x.InvoiceNo) AS CancelCount
FROM cancelled x JOIN country_continents c ON c.Country = x.Country
GROUP BY c.Continent
"""


def most_cancelling_continent(spark: SparkSession, folder: str) -> DataFrame:
    """The continent with the most cancelled lines."""
    return reports.most_cancelling_continent(
        cancelled_lines(spark, folder), tables.country_continents(spark, folder)
    )


MOST_CANCELLING_CONTINENT_SQL = WITH_CLEANED + """
SELECT c.Continent, count(x.InvoiceNo) AS CancelCount
FROM cancelled x JOIN country_continents c ON c.Country = x.Country
GROUP BY c.Continent ORDER BY CancelCount DESC, c.Continent LIMIT 1
"""


def valid_lines_with_continents(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines with their amount and continent attached."""
    return reports.valid_lines_with_continents(valid_lines(spark, folder), tables.country_continents(spark, folder))


VALID_LINES_WITH_CONTINENTS_SQL = WITH_CLEANED + """
SELECT v.InvoiceNo, v.StockCode, v.Description, v.Quantity, v.InvoiceDate, v.UnitPrice, v.CustomerID,
       v.Country, v.TotalAmount, c.Continent
FROM valid v LEFT JOIN country_continents c ON c.Country = v.Country
"""


def unmapped_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings in the lines that the continent lookup lacks."""
    distinct = cleaning.distinct_lines(tables.invoice_lines(spark, folder))
    return reports.unmapped_countries(distinct, tables.country_continents(spark, folder))


UNMAPPED_COUNTRIES_SQL = WITH_CLEANED + """
SELECT Country, count(*) AS Lines FROM distinct_lines d
WHERE Country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country_continents c WHERE c.Country = d.Country)
GROUP BY Country
"""
