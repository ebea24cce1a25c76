"""Sales reports over cleaned invoice lines.

Inputs are valid lines carrying ``TotalAmount`` (see
``cleaning.processed_lines``) or cancelled lines.  Totals are summed exactly
and ranked on the exact value; they become doubles only in the output.
Grouping drops null keys, so a line without a country is in no country's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    invoice_hour,
    invoice_key,
    money_total,
    month_label,
    month_start,
    to_money,
)
from tillroll.operators import enrichment, ranking
from tillroll.schemas import LINE_COLUMNS

TOP_K = 10


def _money_out(df: DataFrame, *names: str) -> DataFrame:
    for n in names:
        df = df.withColumn(n, to_money(n))
    return df


# ---------------------------------------------------------------- countries


def country_totals(valid: DataFrame) -> DataFrame:
    """(Country, TotalAmount decimal) over lines with a country."""
    return (
        ranking.non_null_keys(valid, ["Country"])
        .groupBy("Country")
        .agg(money_total("TotalAmount").alias("TotalAmount"))
    )


def country_sales(valid: DataFrame) -> DataFrame:
    """Revenue per exact country text, in country order."""
    return _money_out(country_totals(valid), "TotalAmount").orderBy("Country")


def top_countries(valid: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the highest revenue, ties by name."""
    return _money_out(ranking.top_rows(country_totals(valid), "TotalAmount", ["Country"], k), "TotalAmount")


def country_monthly_sales(valid: DataFrame) -> DataFrame:
    """Revenue and line count per (country, month)."""
    return (
        ranking.non_null_keys(valid, ["Country"])
        .groupBy("Country", month_start().alias("Month"))
        .agg(
            money_total("TotalAmount").alias("TotalAmount"),
            F.count("InvoiceNo").alias("LineCount"),
        )
        .select("Country", month_label("Month").alias("YearMonth"), to_money("TotalAmount").alias("TotalAmount"), "LineCount")
    )


def cancellation_share_by_country(cleaned: DataFrame) -> DataFrame:
    """Valid and cancelled line counts per country and the cancelled share.

    ``cleaned`` is the split input: distinct, complete lines with ``Side``.
    """
    cancelled = F.col("Side") == F.lit("cancelled")
    return (
        ranking.non_null_keys(cleaned, ["Country"])
        .groupBy("Country")
        .agg(
            F.count_if(~cancelled).cast("bigint").alias("ValidLines"),
            F.count_if(cancelled).cast("bigint").alias("CancelledLines"),
        )
        .withColumn(
            "CancelShare",
            F.col("CancelledLines").cast("double")
            / (F.col("ValidLines") + F.col("CancelledLines")).cast("double"),
        )
    )


# ------------------------------------------------------------------- months


def monthly_stats(valid: DataFrame) -> DataFrame:
    """Revenue and line count (non-null invoice numbers) per month present, in month order."""
    return (
        valid.groupBy(month_start().alias("Month"))
        .agg(
            money_total("TotalAmount").alias("TotalSales"),
            F.count("InvoiceNo").alias("TransactionCount"),
        )
        .orderBy("Month")
        .select(month_label("Month").alias("YearMonth"), to_money("TotalSales").alias("TotalSales"), "TransactionCount")
    )


def monthly_revenue(processed: DataFrame) -> DataFrame:
    """Revenue per stored ``YearMonth`` of the processed table; no gap filling."""
    return (
        processed.groupBy("YearMonth")
        .agg(money_total("TotalAmount").alias("TotalAmount"))
        .select("YearMonth", to_money("TotalAmount").alias("TotalAmount"))
        .orderBy("YearMonth")
    )


def monthly_cancellations(cancelled: DataFrame) -> DataFrame:
    """Cancelled lines and units (minus the quantities) per month."""
    return (
        cancelled.groupBy(month_start().alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("CancelledLines"),
            F.sum(-F.col("Quantity")).cast("bigint").alias("CancelledUnits"),
        )
        .select(month_label("Month").alias("YearMonth"), "CancelledLines", "CancelledUnits")
    )


# ----------------------------------------------------------------- products


def description_totals(valid: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Revenue per exact description (and ``groups``), decimal."""
    groups = groups or []
    return (
        ranking.non_null_keys(valid, groups)
        .groupBy(*groups, "Description")
        .agg(money_total("TotalAmount").alias("TotalAmount"))
    )


def in_country(valid: DataFrame, country: str) -> DataFrame:
    """Lines of one country, compared exactly."""
    return valid.where(F.col("Country") == F.lit(country))


def in_country_year(valid: DataFrame, country: str, year: int) -> DataFrame:
    """Lines of one country dated within one calendar year.

    The year is a half-open range of zone-less times, so the filter reaches
    the Parquet scan (a ``year(...) = y`` test would not).
    """
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.col("InvoiceDate")
    return in_country(valid, country).where((ts >= start) & (ts < end))


def country_product_sales(valid: DataFrame, country: str = "France") -> DataFrame:
    """Revenue per description among one country's lines."""
    return _money_out(description_totals(in_country(valid, country)), "TotalAmount")


def best_product_in_country(valid: DataFrame, country: str = "France") -> DataFrame:
    """The description with the highest revenue in one country; no row when it has none."""
    best = ranking.best_row(description_totals(in_country(valid, country)), "TotalAmount", ["Description"])
    return _money_out(best, "TotalAmount")


def top_products_in_country(valid: DataFrame, country: str = "France", k: int = TOP_K) -> DataFrame:
    """The ``k`` best descriptions of one country, ties by description."""
    top = ranking.top_rows(description_totals(in_country(valid, country)), "TotalAmount", ["Description"], k)
    return _money_out(top, "TotalAmount")


def best_product_by_country(valid: DataFrame) -> DataFrame:
    """Per country, the description with the highest revenue, ties to the smallest."""
    best = ranking.best_per_group(
        description_totals(valid, ["Country"]), ["Country"], "TotalAmount", ["Description"]
    )
    return _money_out(best, "TotalAmount")


def top_products_by_country(valid: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per country, the ``k`` best descriptions numbered from 1."""
    top = ranking.top_per_group(
        description_totals(valid, ["Country"]), ["Country"], "TotalAmount", ["Description"], k
    )
    return _money_out(top.select("Country", "Position", "Description", "TotalAmount"), "TotalAmount")


def returns_by_product(valid: DataFrame) -> DataFrame:
    """Returns booked without a cancellation: valid lines with negative quantity, per stock code."""
    return (
        valid.where(F.col("Quantity") < 0)
        .groupBy("StockCode")
        .agg(
            F.count(F.lit(1)).alias("ReturnLines"),
            F.sum(-F.col("Quantity")).cast("bigint").alias("ReturnedUnits"),
            money_total(-F.col("TotalAmount")).alias("ReturnValue"),
        )
        .withColumn("ReturnValue", to_money("ReturnValue"))
    )


# -------------------------------------------------------------------- hours


def hourly_line_counts(valid: DataFrame) -> DataFrame:
    """Lines with an invoice number per hour of day, over all countries."""
    return valid.groupBy(invoice_hour().alias("Hour")).agg(F.count("InvoiceNo").alias("LineCount"))


def busiest_hour(valid: DataFrame) -> DataFrame:
    """The hour with the most lines, ties to the earliest; no row when there are no lines."""
    return ranking.best_row(hourly_line_counts(valid), "LineCount", ["Hour"])


def busiest_hour_by_country(valid: DataFrame) -> DataFrame:
    """Per country, the hour with the most lines that have an invoice number."""
    counts = (
        ranking.non_null_keys(valid, ["Country", "InvoiceNo"])
        .groupBy("Country", invoice_hour().alias("Hour"))
        .agg(F.count(F.lit(1)).alias("LineCount"))
    )
    return ranking.best_per_group(counts, ["Country"], "LineCount", ["Hour"])


# ---------------------------------------------------------------- suppliers


def _ordered_suppliers(revenue: DataFrame) -> DataFrame:
    return (
        revenue.orderBy(F.col("Revenue").desc(), F.col("Fournisseur").asc())
        .select("Fournisseur", to_money("Revenue").alias("TotalAmount"))
    )


def supplier_ranking(valid: DataFrame, links: DataFrame) -> DataFrame:
    """Suppliers by revenue of their matched lines, largest first, ties by code."""
    amounts = valid.select("InvoiceNo", "TotalAmount")
    return _ordered_suppliers(enrichment.supplier_revenue(amounts, links))


def supplier_ranking_country_year(
    valid: DataFrame, links: DataFrame, country: str = "United Kingdom", year: int = 2011
) -> DataFrame:
    """The supplier ranking over one country's lines dated within one calendar year."""
    return supplier_ranking(in_country_year(valid, country, year), links)


def supplier_monthly_sales(valid: DataFrame, links: DataFrame) -> DataFrame:
    """Revenue per supplier and month."""
    amounts = valid.select("InvoiceNo", "TotalAmount", month_start().alias("Month"))
    revenue = enrichment.supplier_revenue(amounts, links, ["Month"])
    return revenue.select(
        "Fournisseur", month_label("Month").alias("YearMonth"), to_money("Revenue").alias("TotalAmount")
    )


def supplier_country_year_sales(valid: DataFrame, links: DataFrame) -> DataFrame:
    """Supplier revenue per country and year, with positions 1, 2, ... inside each."""
    amounts = ranking.non_null_keys(valid, ["Country"]).select(
        "InvoiceNo", "TotalAmount", "Country", F.year("InvoiceDate").alias("Year")
    )
    revenue = enrichment.supplier_revenue(amounts, links, ["Country", "Year"])
    ranked = ranking.positions(revenue, "Revenue", ["Fournisseur"], groups=["Country", "Year"])
    return ranked.select(
        "Country", "Year", "Fournisseur", to_money("Revenue").alias("TotalAmount"), "Position"
    )


def unmatched_invoices(valid: DataFrame, links: DataFrame) -> DataFrame:
    """Invoices of valid lines that no supplier row matches (keys compared trimmed)."""
    key = enrichment.INVOICE_KEY
    keyed = valid if key in valid.columns else enrichment.with_invoice_key(valid, trimmed=True)
    per_invoice = (
        keyed.where(invoice_key("InvoiceNo").isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("Lines"), money_total("TotalAmount").alias("TotalAmount"))
    )
    # Distinct keys: repeated supplier rows would only widen the join input.
    keys = enrichment.trimmed_supplier_links(links).select(F.col("InvoiceKey").alias(key)).distinct()
    return per_invoice.join(keys, on=key, how="left_anti").select(
        F.col(key).alias("InvoiceNo"), "Lines", to_money("TotalAmount").alias("TotalAmount"))


# --------------------------------------------------------------- continents


def continent_sales(valid: DataFrame, continents: DataFrame) -> DataFrame:
    """Revenue per continent in continent order; countries missing from the lookup drop out.

    Lines are summed per country first, so the lookup join sees one row per
    country, not one per line.
    """
    per_country = country_totals(valid)
    joined = enrichment.attach_continents(per_country, continents, how="inner")
    return (
        joined.groupBy("Continent")
        .agg(F.sum("TotalAmount").alias("TotalAmount"))
        .select("Continent", to_money("TotalAmount").alias("TotalAmount"))
        .orderBy("Continent")
    )


def continent_monthly_sales(valid: DataFrame, continents: DataFrame) -> DataFrame:
    """Revenue per continent and month, summed per country and month before the lookup."""
    per_country = (
        ranking.non_null_keys(valid, ["Country"])
        .groupBy("Country", month_start().alias("Month"))
        .agg(money_total("TotalAmount").alias("TotalAmount"))
    )
    joined = enrichment.attach_continents(per_country, continents, how="inner")
    return joined.groupBy("Continent", "Month").agg(F.sum("TotalAmount").alias("TotalAmount")).select(
        "Continent", month_label("Month").alias("YearMonth"), to_money("TotalAmount").alias("TotalAmount")
    )


def continent_cancellations(cancelled: DataFrame, continents: DataFrame) -> DataFrame:
    """Cancelled lines (with an invoice number) per continent."""
    per_country = (
        ranking.non_null_keys(cancelled, ["Country"])
        .groupBy("Country")
        .agg(F.count("InvoiceNo").alias("CancelCount"))
    )
    joined = enrichment.attach_continents(per_country, continents, how="inner")
    return joined.groupBy("Continent").agg(F.sum("CancelCount").cast("bigint").alias("CancelCount"))


def most_cancelling_continent(cancelled: DataFrame, continents: DataFrame) -> DataFrame:
    """The continent with the most cancelled lines, ties to the smallest name."""
    return ranking.best_row(continent_cancellations(cancelled, continents), "CancelCount", ["Continent"])


def unmapped_countries(distinct: DataFrame, continents: DataFrame) -> DataFrame:
    """Country spellings of distinct lines missing from the lookup, with line counts."""
    per_country = (
        ranking.non_null_keys(distinct, ["Country"])
        .groupBy("Country")
        .agg(F.count(F.lit(1)).alias("Lines"))
    )
    lookup = continents.select("Country").where(F.col("Country").isNotNull())
    return per_country.join(lookup, on="Country", how="left_anti")


def supplier_key_conflicts(links: DataFrame) -> DataFrame:
    """Invoices (trimmed) tied to two or more distinct non-null suppliers.

    ``Suppliers`` counts distinct supplier codes; ``Rows`` counts every row of
    the invoice, repeated and null-supplier rows included.
    """
    keyed = enrichment.trimmed_supplier_links(links)
    return (
        keyed.groupBy(F.col("InvoiceKey").alias("InvoiceNo"))
        .agg(
            F.count_distinct("Fournisseur").alias("Suppliers"),
            F.count(F.lit(1)).alias("Rows"),
        )
        .where(F.col("Suppliers") >= 2)
    )


def valid_lines_with_suppliers(valid: DataFrame, links: DataFrame) -> DataFrame:
    """Valid lines, invoice number trimmed, once per matching supplier row (or once unmatched)."""
    return enrichment.attach_suppliers_trimmed(valid.drop("YearMonth", "Hour"), links).select(
        *LINE_COLUMNS, "TotalAmount", "Fournisseur")


def valid_lines_with_continents(valid: DataFrame, continents: DataFrame) -> DataFrame:
    """Valid lines with their amount and continent (null when the country is not in the lookup)."""
    return enrichment.attach_continents(valid.select(*LINE_COLUMNS, "TotalAmount"), continents).select(
        *LINE_COLUMNS, "TotalAmount", "Continent"
    )


def customer_sales(valid: DataFrame) -> DataFrame:
    """Per customer: invoices, lines, revenue and first and last purchase time.

    Invoices are distinct non-null invoice numbers; the distinct count is
    planned in two aggregation steps, so a trade customer with a third of all
    lines is still combined map-side.
    """
    return (
        valid.groupBy("CustomerID")
        .agg(
            F.count_distinct("InvoiceNo").alias("Invoices"),
            F.count(F.lit(1)).alias("Lines"),
            money_total("TotalAmount").alias("TotalAmount"),
            F.min("InvoiceDate").alias("FirstPurchase"),
            F.max("InvoiceDate").alias("LastPurchase"),
        )
        .withColumn("TotalAmount", to_money("TotalAmount"))
    )


def invoice_sizes(valid: DataFrame) -> DataFrame:
    """Per invoice number (non-null): lines, units, revenue and its first line's time."""
    return (
        ranking.non_null_keys(valid, ["InvoiceNo"])
        .groupBy("InvoiceNo")
        .agg(
            F.count(F.lit(1)).alias("Lines"),
            F.sum("Quantity").cast("bigint").alias("Units"),
            money_total("TotalAmount").alias("TotalAmount"),
            F.min("InvoiceDate").alias("InvoiceDate"),
        )
        .withColumn("TotalAmount", to_money("TotalAmount"))
    )


def supplier_cancellations(cancelled: DataFrame, links: DataFrame) -> DataFrame:
    """Cancelled lines and cancelled value per supplier, matched by trimmed invoice number.

    Like the revenue rankings, lines are first reduced to one row per invoice
    and weighted by the invoice's supplier rows.  ``CancelledValue`` is minus
    the summed amounts, so cancelled sales show as a positive value.
    """
    per_invoice = (
        cancelled.withColumn("InvoiceKey", invoice_key("InvoiceNo"))
        .groupBy("InvoiceKey")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_total(-(F.col("Quantity") * F.col("UnitPrice"))).alias("value"),
        )
    )
    matched = per_invoice.join(enrichment.supplier_shares(links), on="InvoiceKey", how="inner")
    return matched.groupBy("Fournisseur").agg(
        F.sum(F.col("lines") * F.col("Links")).cast("bigint").alias("CancelledLines"),
        to_money(F.sum(F.col("value") * F.col("Links"))).alias("CancelledValue"),
    )


def channel_monthly_sales(valid: DataFrame, feed_valid: DataFrame) -> DataFrame:
    """Revenue per month from the order workbooks beside the web-shop feed.

    ``valid`` are valid invoice lines with ``TotalAmount``; ``feed_valid`` are
    valid feed records with ``Amount`` (see ``feed.valid_records``).  Months
    present on either side appear, the other side 0.
    """
    lines = valid.groupBy(month_start().alias("Month")).agg(money_total("TotalAmount").alias("lines"))
    web = (
        feed_valid.where(F.col("InvoiceDate").isNotNull())
        .groupBy(month_start().alias("Month"))
        .agg(money_total("Amount").alias("web"))
    )
    zero = F.lit(0).cast("decimal(38,6)")
    return lines.join(web, on="Month", how="full_outer").select(
        month_label("Month").alias("YearMonth"),
        to_money(F.coalesce(F.col("lines"), zero)).alias("WorkbookRevenue"),
        to_money(F.coalesce(F.col("web"), zero)).alias("FeedRevenue"),
    )


def customer_cohorts(valid: DataFrame) -> DataFrame:
    """Customers by month of first valid purchase, and how many of them buy in each later month.

    Lines are first reduced to distinct (customer, month) pairs, so the join
    with each customer's first month works on at most one row per customer
    and month; ``MonthsSince`` 0 is the cohort's size.
    """
    active = valid.select("CustomerID", month_start().alias("Month")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("Month").alias("Cohort"))
    return (
        active.join(first, on="CustomerID")
        .groupBy("Cohort", F.months_between("Month", "Cohort").cast("int").alias("MonthsSince"))
        .agg(F.count(F.lit(1)).alias("Customers"))
        .select(month_label("Cohort").alias("CohortMonth"), "MonthsSince", "Customers")
    )


def return_rate_by_product(cleaned: DataFrame) -> DataFrame:
    """Sold and returned units per stock code and their ratio.

    ``cleaned`` is the split input (distinct, complete lines with ``Side``).
    Sold units come from valid lines with positive quantity; returned units
    are minus the negative quantities on any line, cancelled or not.  One
    aggregate, combined map-side, so a product on a tenth of the lines is no
    hot spot.
    """
    q = F.col("Quantity")
    out = cleaned.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when((F.col("Side") == F.lit("valid")) & (q > 0), q)), F.lit(0)).cast("bigint").alias(
            "SoldUnits"
        ),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("ReturnedUnits"),
    )
    return out.where((F.col("SoldUnits") > 0) | (F.col("ReturnedUnits") > 0)).withColumn(
        "ReturnRate",
        F.when(F.col("SoldUnits") > 0, F.col("ReturnedUnits").cast("double") / F.col("SoldUnits").cast("double")),
    )


def sales_cube(valid: DataFrame) -> DataFrame:
    """Revenue and line count per country, month and product, with all subtotals; null stands for "all".

    Lines are summed per country, month and product first, so only these sums are
    repeated for the subtotals.  Lines without a country count only where countries
    are added up.
    """
    finest = valid.groupBy("Country", "YearMonth", "StockCode").agg(
        money_total("TotalAmount").alias("Amount"), F.count("InvoiceNo").alias("Lines"))
    cube = finest.cube("Country", "YearMonth", "StockCode").agg(
        F.sum("Amount").alias("Amount"), F.sum("Lines").alias("Lines"), F.grouping("Country").alias("AllCountries"))
    return cube.where("AllCountries = 1 or Country is not null").select(
        "Country", "YearMonth", "StockCode", to_money("Amount").alias("TotalAmount"), F.col("Lines").alias("TransactionCount"))
