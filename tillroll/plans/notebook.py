"""The analysis notebook's reports over the processed table.

The processed table is the valid lines with TotalAmount, YearMonth and Hour
(``cleaning.processed_lines``); the batch job stores it as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import profiling, reports
from tillroll.plans.sales import valid_lines
from tillroll.plans.sql_parts import WITH_CLEANED, money

TEXT_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Country", "YearMonth")


def processed_table(spark: SparkSession, folder: str) -> DataFrame:
    return valid_lines(spark, folder)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per stored month, without filling empty months."""
    return reports.monthly_revenue(processed_table(spark, folder))


MONTHLY_REVENUE_SQL = WITH_CLEANED + f"""
SELECT YearMonth, {money('TotalAmount')} AS TotalAmount FROM valid GROUP BY YearMonth ORDER BY YearMonth
"""


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of distinct countries and descriptions."""
    return profiling.distinct_counts(processed_table(spark, folder))


DISTINCT_COUNTS_SQL = WITH_CLEANED + """
SELECT count(DISTINCT Country) AS Countries, count(DISTINCT Description) AS Descriptions FROM valid
"""


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated numbers of distinct countries and descriptions, within a few percent."""
    return profiling.approx_distinct_counts(processed_table(spark, folder))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, and type and non-null count per column of the processed table."""
    return profiling.table_overview(processed_table(spark, folder))


def _overview_sql() -> str:
    cols = [
        ("InvoiceNo", "string"), ("StockCode", "string"), ("Description", "string"), ("Quantity", "bigint"),
        ("InvoiceDate", "timestamp_ntz"), ("UnitPrice", "double"), ("CustomerID", "bigint"),
        ("Country", "string"), ("TotalAmount", "double"), ("YearMonth", "string"), ("Hour", "int"),
    ]
    parts = [
        f"SELECT {i + 1} AS Position, '{c}' AS ColumnName, '{t}' AS DataType, count({c}) AS NonNullCount, "
        f"count(*) AS TotalRows FROM valid"
        for i, (c, t) in enumerate(cols)
    ]
    return WITH_CLEANED + "SELECT CAST(Position AS INTEGER) AS Position, ColumnName, DataType, NonNullCount, TotalRows FROM (\n" + "\nUNION ALL\n".join(parts) + ")\n"


TABLE_OVERVIEW_SQL = _overview_sql()


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles per numeric and time column."""
    processed = processed_table(spark, folder)
    return profiling.profile_numeric(
        processed, profiling.numeric_profile_columns(processed), no_deviation=["InvoiceDate"]
    )


def _numeric_sql() -> str:
    exprs = {
        "Quantity": "CAST(Quantity AS DOUBLE)", "UnitPrice": "CAST(UnitPrice AS DOUBLE)",
        "CustomerID": "CAST(CustomerID AS DOUBLE)", "TotalAmount": "CAST(TotalAmount AS DOUBLE)",
        "Hour": "CAST(Hour AS DOUBLE)", "InvoiceDate": "epoch_us(InvoiceDate) / 1000000.0",
    }
    parts = [f"SELECT '{n}' AS ColumnName, {e} AS v FROM valid" for n, e in exprs.items()]
    return WITH_CLEANED + ", long AS (\n" + "\nUNION ALL\n".join(parts) + """)
SELECT ColumnName, count(v) AS Count, avg(v) AS Mean,
       CASE WHEN ColumnName = 'InvoiceDate' OR count(v) < 2 THEN NULL ELSE stddev_samp(v) END AS StdDev,
       min(v) AS Min, quantile_cont(v, 0.25) AS Q1, quantile_cont(v, 0.5) AS Median,
       quantile_cont(v, 0.75) AS Q3, max(v) AS Max
FROM long GROUP BY ColumnName
"""


PROFILE_NUMERIC_SQL = _numeric_sql()


def approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles per numeric column, from a bounded-size sketch."""
    processed = processed_table(spark, folder)
    cols = profiling.numeric_profile_columns(processed)
    cols.pop("InvoiceDate")
    return profiling.approx_quartiles(processed, cols)


def profile_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency per text column."""
    return profiling.profile_text(processed_table(spark, folder), TEXT_COLUMNS)


def _text_sql() -> str:
    parts = [f"SELECT '{c}' AS ColumnName, {c} AS v FROM valid" for c in TEXT_COLUMNS]
    return WITH_CLEANED + ", long AS (\n" + "\nUNION ALL\n".join(parts) + """),
counted AS (SELECT ColumnName, v, count(*) AS cnt FROM long WHERE v IS NOT NULL GROUP BY ColumnName, v),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ColumnName ORDER BY cnt DESC, v) AS rn FROM counted)
SELECT ColumnName, CAST(sum(cnt) AS BIGINT) AS Count, count(*) AS Unique,
       max(v) FILTER (WHERE rn = 1) AS Top, max(cnt) FILTER (WHERE rn = 1) AS Freq
FROM ranked GROUP BY ColumnName
"""


PROFILE_TEXT_SQL = _text_sql()


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five processed rows in a fixed order."""
    return profiling.preview(processed_table(spark, folder))


PREVIEW_SQL = WITH_CLEANED + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       TotalAmount, YearMonth, Hour
FROM valid
ORDER BY InvoiceDate NULLS FIRST, InvoiceNo NULLS FIRST, StockCode NULLS FIRST, Description NULLS FIRST,
         Quantity NULLS FIRST, UnitPrice NULLS FIRST, CustomerID NULLS FIRST, Country NULLS FIRST
LIMIT 5
"""
