"""What is bought together on one invoice, and what customers buy on later days."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.work import stored

BUNDLE_SUPPORT = 0.003
SEQUENCE_SUPPORT = 0.1


def product_bundles(lines: DataFrame, min_support: float = BUNDLE_SUPPORT, least_products: int = 3) -> DataFrame:
    """Sets of ``least_products`` or more products that at least ``min_support`` of all baskets hold.

    A basket is what was sold on one invoice.  Frequent sets come from FP-growth,
    which sends each task the parts of baskets that end in its products.  It gets
    only what can be part of a set (``linked_baskets``).
    """
    sold = lines.where("InvoiceNo is not null and Quantity > 0").select("InvoiceNo", "StockCode")
    baskets = stored(sold.groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("items")), "bundles")
    total = baskets.count()
    least = next(n for n in range(max(1, ceil(min_support * total) - 1), total + 3) if n / max(total, 1) >= min_support)
    if least_products > 1:
        baskets = stored(linked_baskets(baskets, least).where(F.size("items") >= least_products), "linked-baskets")
    # Support as the middle between two counts, so that rounding can't move the limit by one.
    support = min(1.0, (least - 0.5) / max(baskets.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.col("freq") >= least)
    return found.where(F.size("items") >= least_products).select(
        F.array_join(F.array_sort("items"), " + ").alias("Products"), F.size("items").alias("Size"), F.col("freq").alias("Baskets"),
        (F.col("freq") / F.lit(max(total, 1))).alias("Support"))


def linked_baskets(baskets: DataFrame, least: int) -> DataFrame:
    """(InvoiceNo, items) with only those products that ``least`` baskets hold together with another one of the basket.

    All products of a frequent set are frequent in pairs, so no such set loses a
    basket.  Both lists of what is frequent are short, however many baskets there
    are: their length is limited by the size of a basket and the support.
    """
    one = baskets.select("InvoiceNo", "items", F.explode("items").alias("One"))
    often = F.broadcast(one.groupBy("One").count().where(F.col("count") >= least).select("One"))
    others = F.explode(F.filter("items", lambda item: item > F.col("One"))).alias("Other")
    pairs = one.join(often, "One", "left_semi").select("InvoiceNo", "One", others).join(
        often.withColumnRenamed("One", "Other"), "Other", "left_semi")
    together = F.broadcast(pairs.groupBy("One", "Other").count().where(F.col("count") >= least))
    linked = pairs.join(together, ["One", "Other"], "left_semi")
    return linked.select("InvoiceNo", F.explode(F.array("One", "Other")).alias("item")).groupBy("InvoiceNo").agg(
        F.collect_set("item").alias("items"))


def next_purchases(lines: DataFrame, min_support: float = SEQUENCE_SUPPORT) -> DataFrame:
    """Sequences of two or more products that at least ``min_support`` of all customers buy on one day after another.

    Sequences grow by one product at a time.  Of each customer who follows one, only
    the earliest day on which it can be complete is kept, for what fits after any
    other day fits after that one too.  Every part of a frequent sequence is frequent,
    so rare products and sequences go before they are extended.
    """
    bought = lines.where("CustomerID is not null and Quantity > 0").groupBy("CustomerID", "StockCode").agg(
        F.array_sort(F.collect_set(F.to_date("InvoiceDate"))).alias("Days"))
    bought = stored(bought, "purchase-days")
    customers = bought.agg(F.count_distinct("CustomerID")).first()[0]

    def frequent(followed: DataFrame) -> DataFrame:
        """Who follows which sequence, without sequences that too few follow."""
        followed = stored(followed, "followed-sequences")
        counts = followed.groupBy("Codes").agg(F.count("*").alias("Customers")).where(
            F.col("Customers") / F.lit(max(customers, 1)) >= min_support)
        return stored(followed.drop("Customers").join(counts, "Codes"), "frequent-sequences")

    followed = frequent(bought.select(
        "CustomerID", F.array("StockCode").alias("Codes"), F.get("Days", F.lit(0)).alias("Day"), F.lit(None).cast("long").alias("Before")))
    steps = bought.join(followed.select(F.get("Codes", F.lit(0)).alias("StockCode")).distinct(), "StockCode", "left_semi")
    found = []
    while not followed.isEmpty():
        later = F.get(F.filter("Days", lambda day: day > F.col("Day")), F.lit(0))
        longer = followed.join(steps, "CustomerID").select(
            "CustomerID", F.array_append("Codes", F.col("StockCode")).alias("Codes"), later.alias("Day"), F.col("Customers").alias("Before"))
        followed = frequent(longer.where("Day is not null"))
        found.append(followed.groupBy("Codes", "Customers", "Before").agg(F.lit(1)))
    rows = found[0] if found else followed.select("Codes", "Customers", "Before")
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.select(
        F.array_join("Codes", " > ").alias("Sequence"), F.size("Codes").alias("Steps"), "Customers",
        (F.col("Customers") / F.lit(max(customers, 1))).alias("Support"), (F.col("Customers") / F.col("Before")).alias("Confidence"))
