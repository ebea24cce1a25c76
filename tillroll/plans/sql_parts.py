"""Shared pieces of the SQL statements that state what the reports return.

The statements are written for DuckDB over views named after the input
tables.  They follow the same rules as the Spark code: whole-row distinct,
missing customer or quantity dropped, 'Unknown' for a missing description,
cancellation by a leading upper-case 'C', totals summed exactly.
"""

from __future__ import annotations


def money(expr: str) -> str:
    """Exact sum of non-null amounts, 0 when none, as a double."""
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(38,6))), 0) AS DOUBLE)"


def exact(expr: str) -> str:
    """Exact sum as a decimal, for ranking before the cast."""
    return f"coalesce(sum(CAST({expr} AS DECIMAL(38,6))), 0)"


# Characters stripped as outer whitespace: RE2's \s plus vertical tab, next
# line and every Unicode separator (\pZ), which together are the Unicode
# White_Space set.
_WS = r"[\s\x{0B}\x{85}\pZ]"


def strip(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


LINE_COLUMNS = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

CLEANED_CTES = """
distinct_lines AS (SELECT DISTINCT * FROM invoice_lines),
cleaned AS (
    SELECT InvoiceNo, StockCode, coalesce(Description, 'Unknown') AS Description, Quantity,
           InvoiceDate, UnitPrice, CustomerID, Country,
           coalesce(starts_with(InvoiceNo, 'C'), false) AS is_cancelled
    FROM distinct_lines
    WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL),
valid AS (
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
           Quantity * UnitPrice AS TotalAmount,
           strftime(InvoiceDate, '%Y-%m') AS YearMonth,
           CAST(hour(InvoiceDate) AS INTEGER) AS Hour
    FROM cleaned WHERE NOT is_cancelled),
cancelled AS (
    SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
    FROM cleaned WHERE is_cancelled)
"""

WITH_CLEANED = "WITH " + CLEANED_CTES.strip() + "\n"

GROSS_CTES = f"""
copies AS (
    SELECT InvoiceNo, count(*) AS n FROM supplier_links WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo),
gross AS (
    SELECT d.InvoiceNo, d.StockCode, upper({strip('d.Description')}) AS Description,
           coalesce(d.Quantity, 0) AS Quantity, d.InvoiceDate, coalesce(d.UnitPrice, 0.0) AS UnitPrice,
           d.CustomerID, d.Country, c.Continent,
           coalesce(d.Quantity, 0) * coalesce(d.UnitPrice, 0.0) AS TotalSales,
           coalesce(s.n, 1) AS w
    FROM distinct_lines d
    LEFT JOIN country_continents c ON c.Country = d.Country
    LEFT JOIN copies s ON s.InvoiceNo = d.InvoiceNo
    WHERE coalesce(d.Quantity, 0) > 0)
"""

WITH_GROSS = "WITH " + CLEANED_CTES.strip() + ",\n" + GROSS_CTES.strip() + "\n"


def gross_money(expr: str = "TotalSales") -> str:
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(38,6)) * w), 0) AS DOUBLE)"


def gross_exact(expr: str = "TotalSales") -> str:
    return f"coalesce(sum(CAST({expr} AS DECIMAL(38,6)) * w), 0)"


def label(expr: str) -> str:
    """The readable sales label of a double total, rounded half up."""
    t = f"CAST({expr} AS DECIMAL(30,4))"
    return (
        f"CASE WHEN {t} >= 1000000 THEN CAST(round({t} * 0.000001, 2) AS DECIMAL(38,2))::VARCHAR || 'M €' "
        f"WHEN {t} >= 1000 THEN CAST(round({t} * 0.001, 1) AS DECIMAL(38,1))::VARCHAR || 'K €' "
        f"ELSE CAST(round({t}, 2) AS DECIMAL(38,2))::VARCHAR || ' €' END"
    )
