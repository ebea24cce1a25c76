"""Gross sales: the dashboard's definition of a sale.

A gross line is a distinct raw line, repeated once per supplier row whose
invoice number is exactly equal (once when there is none), with missing
quantity and price read as 0 and kept when the quantity is positive.
Cancelled and anonymous lines stay.  This differs on purpose from the valid
lines that the other reports count.

Aggregates do not repeat lines: each line (or each invoice's subtotal) is
weighted by its number of supplier rows, which gives the same exact sums while
the join moves one row per invoice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    line_amount,
    marker_caption,
    marker_radius,
    money_total,
    month_start,
    normalize_description,
    not_cancelled,
    sales_label,
    to_money,
    weighted_money_total,
)
from tillroll.operators import enrichment, ranking
from tillroll.schemas import LINE_COLUMNS

TOP_K = 10


def positive_lines(distinct: DataFrame) -> DataFrame:
    """Distinct lines read the dashboard's way: null quantity and price as 0, quantity > 0,
    description stripped and upper-cased, ``TotalSales`` = quantity times price."""
    p = F.coalesce(F.col("UnitPrice"), F.lit(0.0))
    return (
        distinct.where(F.col("Quantity") > 0)  # a missing quantity reads as 0, so this drops it too
        .withColumn("UnitPrice", p)
        .withColumn("Description", normalize_description("Description"))
        .withColumn("TotalSales", F.col("Quantity") * F.col("UnitPrice"))
    )


def enriched_lines(distinct: DataFrame, continents: DataFrame, links: DataFrame) -> DataFrame:
    """The semi-cleaned export: distinct lines with Continent and every exactly matching supplier."""
    with_continent = enrichment.attach_continents(distinct, continents)
    return enrichment.attach_suppliers_as_stored(with_continent, links).select(
        *LINE_COLUMNS, "Continent", "Fournisseur"
    )


def export_rows(supplied: DataFrame, continents: DataFrame) -> DataFrame:
    """``enriched_lines`` for distinct lines that have their suppliers already."""
    return enrichment.attach_continents(supplied, continents).select(*LINE_COLUMNS, "Continent", "Fournisseur")


def gross_sales_lines(distinct: DataFrame, continents: DataFrame, links: DataFrame) -> DataFrame:
    """One row per gross line copy, with Continent, Fournisseur and TotalSales."""
    lines = positive_lines(distinct)
    with_continent = enrichment.attach_continents(lines, continents)
    return enrichment.attach_suppliers_as_stored(with_continent, links).select(
        *LINE_COLUMNS, "Continent", "Fournisseur", "TotalSales"
    )


def gross_totals(
    distinct: DataFrame,
    links: DataFrame,
    groups: Sequence[tuple[str, Column]],
    per_invoice_first: bool = True,
) -> DataFrame:
    """Exact gross sales per ``groups`` (name, expression over a gross line), as ``Sales``.

    Each line counts once per supplier row of its invoice.  With
    ``per_invoice_first`` lines are summed per invoice and group before the
    join with the supplier counts, which shrinks the join when groups are
    coarse (country, month); for fine groups (one product per line) the lines
    join directly, saving a shuffle that would not reduce anything.
    """
    names = [n for n, _ in groups]
    keys = [c for c in ("InvoiceNo", enrichment.INVOICE_KEY) if c in distinct.columns]
    lines = positive_lines(distinct).select(*keys, "TotalSales", *[e.alias(n) for n, e in groups])
    copies = enrichment.supplier_copies(links)
    if per_invoice_first:
        per_invoice = lines.groupBy("InvoiceNo", *names).agg(money_total("TotalSales").alias("Sales"))
        weighted = per_invoice.join(copies, on="InvoiceNo", how="left")
        amount = "Sales"
    else:
        weighted = enrichment.join_by_invoice(lines, copies)
        amount = "TotalSales"
    return weighted.groupBy(*names).agg(
        weighted_money_total(amount, F.coalesce(F.col("Copies"), F.lit(1))).alias("Sales")
    )


def continent_gross(distinct: DataFrame, continents: DataFrame, links: DataFrame) -> DataFrame:
    """(Continent, Sales decimal) for continents that have gross lines."""
    per_country = gross_totals(distinct, links, [("Country", F.col("Country"))])
    per_country = ranking.non_null_keys(per_country, ["Country"])
    joined = enrichment.attach_continents(per_country, continents, how="inner")
    return joined.groupBy("Continent").agg(F.sum("Sales").alias("Sales"))


def labelled_continents(totals: DataFrame) -> DataFrame:
    """(Continent, Sales) as Continent, TotalSales and FormattedSales."""
    return totals.select(
        "Continent",
        to_money("Sales").alias("TotalSales"),
        sales_label(to_money("Sales")).alias("FormattedSales"),
    )


def ranked_continents(totals: DataFrame) -> DataFrame:
    """(Continent, Sales) numbered 1, 2, ... by sales, ties by name.

    There is at most one row per lookup continent, so the single ordered pass
    is bounded by the lookup.
    """
    ranked = ranking.positions(totals, "Sales", ["Continent"])
    return ranked.orderBy("Position").select("Continent", to_money("Sales").alias("TotalSales"), "Position")


def markers(totals: DataFrame, points: DataFrame) -> DataFrame:
    """Map markers from (Continent, Sales): position (0, 0 when unknown), radius and caption."""
    totals = totals.withColumn("TotalSales", to_money("Sales"))
    lookup = points.select("Continent", "Latitude", "Longitude")
    return totals.join(lookup, on="Continent", how="left").select(
        "Continent",
        "TotalSales",
        F.coalesce(F.col("Latitude"), F.lit(0.0)).alias("Latitude"),
        F.coalesce(F.col("Longitude"), F.lit(0.0)).alias("Longitude"),
        marker_radius("TotalSales").alias("Radius"),
        marker_caption("Continent", "TotalSales").alias("Caption"),
    )


def gross_continent_sales(distinct: DataFrame, continents: DataFrame, links: DataFrame) -> DataFrame:
    """Gross sales per continent with a readable label."""
    return labelled_continents(continent_gross(distinct, continents, links))


def continent_ranking(distinct: DataFrame, continents: DataFrame, links: DataFrame) -> DataFrame:
    """Continents by gross sales, largest first, numbered from 1 (ties by name)."""
    return ranked_continents(continent_gross(distinct, continents, links))


def continent_markers(
    distinct: DataFrame, continents: DataFrame, links: DataFrame, points: DataFrame
) -> DataFrame:
    """Map markers per continent from gross sales."""
    return markers(continent_gross(distinct, continents, links), points)


def product_gross(distinct: DataFrame, links: DataFrame) -> DataFrame:
    totals = gross_totals(
        distinct,
        links,
        [("StockCode", F.col("StockCode")), ("Description", F.col("Description"))],
        per_invoice_first=False,
    )
    return ranking.non_null_keys(totals, ["StockCode", "Description"])


def gross_product_sales(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Gross sales per stock code and normalised description."""
    return product_gross(distinct, links).select(
        "StockCode", "Description", to_money("Sales").alias("TotalSales")
    )


def top_products(distinct: DataFrame, links: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` products with the highest gross sales, with labels."""
    return top_product_rows(product_gross(distinct, links), k)


def top_product_rows(products: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best of (StockCode, Description, Sales), ties by code then name, labelled."""
    top = ranking.top_rows(products, "Sales", ["StockCode", "Description"], k)
    return top.select(
        "StockCode",
        "Description",
        to_money("Sales").alias("TotalSales"),
        sales_label(to_money("Sales")).alias("FormattedSales"),
    )


def gross_monthly_series(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Gross sales for every month from the first to the last, empty months as 0.

    Each month is labelled by its last day.  The calendar is generated from
    the first and last month of the monthly totals, so its size is the span in
    months, not the number of lines.
    """
    return month_series(gross_totals(distinct, links, [("Month", month_start())]))


def month_series(monthly: DataFrame) -> DataFrame:
    """(Month, Sales) filled from the first to the last month, empty months as 0."""
    span = monthly.agg(F.min("Month").alias("lo"), F.max("Month").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("Month")
    )
    series = calendar.join(monthly, on="Month", how="left")
    total = to_money(F.coalesce(F.col("Sales"), F.lit(0)))
    return series.select(
        F.last_day("Month").alias("InvoiceDate"),
        total.alias("TotalSales"),
        sales_label(total).alias("FormattedSales"),
    ).orderBy("InvoiceDate")


def line_totals(lines: DataFrame, groups: Sequence[tuple[str, Column]]) -> DataFrame:
    """Exact ``Sales`` per group over gross line copies that are already repeated per supplier."""
    names = [n for n, _ in groups]
    return lines.select("TotalSales", *[e.alias(n) for n, e in groups]).groupBy(*names).agg(
        money_total("TotalSales").alias("Sales")
    )


def gross_vs_valid_by_continent(distinct: DataFrame, continents: DataFrame, links: DataFrame) -> DataFrame:
    """Valid revenue beside gross sales per continent; a side without lines shows 0.

    Both are summed side by side per invoice and country, so lines are made
    distinct once.
    """
    valid = F.col("CustomerID").isNotNull() & F.col("Quantity").isNotNull() & not_cancelled()
    sold = F.col("Quantity") > 0
    gross = F.col("Quantity") * F.coalesce("UnitPrice", F.lit(0.0))
    per_invoice = distinct.where(F.col("Country").isNotNull() & (valid | sold)).groupBy("InvoiceNo", "Country").agg(
        money_total(F.when(valid, line_amount())).alias("Valid"), money_total(F.when(sold, gross)).alias("Gross"))
    copies = F.coalesce("Copies", F.lit(1))
    per_country = per_invoice.join(enrichment.supplier_copies(links), "InvoiceNo", "left").groupBy("Country").agg(
        F.sum("Valid").alias("Valid"), weighted_money_total("Gross", copies).alias("Gross"))
    return enrichment.attach_continents(per_country, continents, how="inner").groupBy("Continent").agg(
        to_money(F.sum("Valid")).alias("ValidRevenue"), to_money(F.sum("Gross")).alias("GrossSales"))
