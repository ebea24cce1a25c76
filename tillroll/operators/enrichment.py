"""Attaching suppliers and continents to invoice lines.

No join here carries a broadcast hint: Spark picks the strategy from the sizes it
finds, so a lookup that has grown is joined like any table.  Reports first reduce
lines to one row per invoice, then join the supplier links, so the join moves
invoices rather than lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import invoice_key, money_total, weighted_money_total

INVOICE_KEY = "_invoice"
SUPPLIER_ROW = "_supplier_row"


def attach_continents(lines: DataFrame, continents: DataFrame, how: str = "left") -> DataFrame:
    """Add ``Continent`` by exact country name (case, spacing and Unicode matter).

    A null country never matches.  ``how='inner'`` drops unmatched lines.
    """
    lookup = continents.select("Country", "Continent").where(F.col("Country").isNotNull())
    return lines.join(lookup, on="Country", how=how)


def trimmed_supplier_links(links: DataFrame) -> DataFrame:
    """Supplier rows keyed by the invoice number without outer whitespace.

    Rows with a null key are dropped: a missing invoice matches nothing.
    """
    return links.select(
        invoice_key("InvoiceNo").alias("InvoiceKey"), F.col("Fournisseur")
    ).where(F.col("InvoiceKey").isNotNull())


def supplier_shares(links: DataFrame, trimmed: bool = True) -> DataFrame:
    """(InvoiceKey, Fournisseur, Links): how many supplier rows tie an invoice to a supplier.

    Repeated rows count, so an invoice listed twice for one supplier credits
    it twice, exactly as joining the raw rows would.  Null suppliers are left
    out: they never form a group.
    """
    keyed = (
        trimmed_supplier_links(links)
        if trimmed
        else links.select(F.col("InvoiceNo").alias("InvoiceKey"), "Fournisseur").where(
            F.col("InvoiceKey").isNotNull()
        )
    )
    return (
        keyed.where(F.col("Fournisseur").isNotNull())
        .groupBy("InvoiceKey", "Fournisseur")
        .agg(F.count(F.lit(1)).alias("Links"))
    )


def supplier_copies(links: DataFrame) -> DataFrame:
    """(InvoiceNo, Copies) for invoice numbers, exactly as stored, with several supplier rows.

    The export repeats a line once per such row.  Every other invoice keeps one
    copy of its lines, so it has no row here and the join side stays small.
    """
    return (
        links.where(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(F.count(F.lit(1)).alias("Copies"))
        .where("Copies > 1")
    )


def with_invoice_key(lines: DataFrame, trimmed: bool = False) -> DataFrame:
    """Add ``INVOICE_KEY``: the invoice number to join by, or a value of its own for lines that lack one.

    Those match nothing, but would otherwise all hash to the same task.
    """
    missing = F.concat(F.lit("\0"), F.xxhash64(*lines.columns).cast("string"))
    return lines.withColumn(INVOICE_KEY, F.coalesce(invoice_key("InvoiceNo") if trimmed else F.col("InvoiceNo"), missing))


def join_by_invoice(lines: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``InvoiceNo``; lines that have their ``INVOICE_KEY`` already are joined by it where they are."""
    keyed = lines if INVOICE_KEY in lines.columns else with_invoice_key(lines)
    return keyed.join(right.withColumnRenamed("InvoiceNo", INVOICE_KEY), INVOICE_KEY, "left").drop(INVOICE_KEY)


def attach_suppliers_trimmed(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Lines with ``InvoiceNo`` stripped and every matching supplier row attached.

    One row per line and matching supplier row, or one row with a null
    ``Fournisseur`` when nothing matches.
    """
    keyed = lines.withColumn("InvoiceNo", invoice_key("InvoiceNo"))
    right = trimmed_supplier_links(links).withColumnRenamed("InvoiceKey", "InvoiceNo")
    return join_by_invoice(keyed, right)


def attach_suppliers_as_stored(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Lines with every supplier row whose invoice number is exactly equal, untrimmed."""
    right = links.select("InvoiceNo", "Fournisseur").where(F.col("InvoiceNo").isNotNull())
    return join_by_invoice(lines, right)


def attach_numbered_suppliers(lines: DataFrame, links: DataFrame) -> DataFrame:
    """``attach_suppliers_as_stored`` with ``SUPPLIER_ROW``: 1, 2, ... for the copies of a line, null when nothing matches.

    A table stored this way serves both as lines with suppliers and, through
    ``without_supplier_copies``, as the lines themselves.
    """
    within_invoice = Window.partitionBy("InvoiceNo").orderBy("Fournisseur")
    right = links.where(F.col("InvoiceNo").isNotNull()).select(
        "InvoiceNo", "Fournisseur", F.row_number().over(within_invoice).alias(SUPPLIER_ROW))
    return join_by_invoice(lines, right)


def without_supplier_copies(lines: DataFrame) -> DataFrame:
    """The lines that ``attach_numbered_suppliers`` was given, each once."""
    return lines.where(F.coalesce(SUPPLIER_ROW, F.lit(1)) == 1).drop(SUPPLIER_ROW, "Fournisseur")


def supplier_revenue(
    amounts: DataFrame, links: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Revenue per supplier (and ``groups``) of lines matched by trimmed invoice number.

    ``amounts`` holds ``InvoiceNo``, ``TotalAmount`` and the ``groups``
    columns.  Lines are first summed per invoice, which is exact because every
    line of an invoice meets the same supplier rows; the join then moves one
    row per invoice instead of one per line, and an invoice of several hundred
    lines weighs no more than any other.  Returns ``groups``, ``Fournisseur``
    and ``Revenue`` (exact decimal).
    """
    per_invoice = (
        amounts.withColumn("InvoiceKey", invoice_key("InvoiceNo"))
        .where(F.col("InvoiceKey").isNotNull())
        .groupBy("InvoiceKey", *groups)
        .agg(money_total("TotalAmount").alias("InvoiceRevenue"))
    )
    matched = per_invoice.join(supplier_shares(links), on="InvoiceKey", how="inner")
    return matched.groupBy(*groups, "Fournisseur").agg(
        weighted_money_total("InvoiceRevenue", "Links").alias("Revenue")
    )
