"""Planning aids: customer scores, products bought together and expected demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_total, month_start, not_cancelled
from tillroll.sources.work import require_checkpoint_dir, stored

SCORES = 5
MIN_SUPPORT = 0.01
MONTHS = 12


def smaller_counts(rows: DataFrame, value: str) -> DataFrame:
    """(value, below): for each distinct value, how many rows have a strictly smaller one.

    Distinct values are counted and dealt into ranges.  A row per range tells
    where it starts, and within a range, the size of a partition, the count runs on.
    """
    require_checkpoint_dir(rows.sparkSession)
    counted = rows.groupBy(value).agg(F.count(F.lit(1)).alias("here")).repartitionByRange(value).withColumn(
        "part", F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("part").agg(F.sum("here").alias("all"), F.min(value).alias("least"))
    starts = ranges.select("part", F.coalesce(F.sum("all").over(before.orderBy("least")), F.lit(0)).alias("start"))
    running = F.coalesce(F.sum("here").over(before.partitionBy("part").orderBy(value)), F.lit(0))
    return counted.join(starts, "part").select(value, (F.col("start") + running).alias("below"))


def customer_scores(valid: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 by last purchase, number of invoices and revenue.

    A score is 1 + floor(5 w / n), where w of the n customers have a strictly
    smaller value, so equal values score alike.  Revenue is rounded to cents first.
    """
    # Each score ranks the customers, so they are worked out once.
    customers = stored(valid.where("CustomerID is not null").groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchase"),
        F.count_distinct("InvoiceNo").alias("Invoices"),
        F.round(money_total("TotalAmount"), 2).cast("double").alias("Revenue"),
    ), "customers")
    n, scored = customers.count(), customers
    scores = {"LastPurchase": "RecencyScore", "Invoices": "FrequencyScore", "Revenue": "MonetaryScore"}
    for value, score in scores.items():
        share = F.floor(F.lit(SCORES) * F.coalesce("below", F.lit(0)) / F.lit(max(n, 1)))
        scored = scored.join(smaller_counts(customers, value), value, "left").withColumn(score, (1 + share).cast("int")).drop("below")
    return scored.select("CustomerID", *scores, *scores.values())


def product_affinities(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Ordered pairs of products found together in at least ``min_support`` of all baskets.

    A basket is what a known customer bought on one invoice.  Both products of such
    a pair are as frequent themselves, so all others go before pairs are made; at
    most (products per basket / support) different products are left.
    """
    bought = stored(lines.where(
        F.col("CustomerID").isNotNull() & (F.col("Quantity") > 0) & F.col("InvoiceNo").isNotNull() & not_cancelled()
    ).select("InvoiceNo", "StockCode").distinct(), "baskets")
    baskets = bought.agg(F.count_distinct("InvoiceNo")).first()[0]

    def often(count: str) -> Column:
        return F.col(count) / F.lit(max(baskets, 1)) >= min_support

    frequent = bought.groupBy("StockCode").agg(F.count(F.lit(1)).alias("Own")).where(often("Own"))
    products = F.array_sort(F.collect_list("StockCode"))
    pairs = bought.join(frequent.select("StockCode"), "StockCode").groupBy("InvoiceNo").agg(products.alias("p")).select(
        "p", F.posexplode("p").alias("i", "StockCode")
    ).select("StockCode", F.explode(F.slice("p", F.col("i") + 2, F.size("p"))).alias("OtherStockCode"))
    counted = pairs.groupBy("StockCode", "OtherStockCode").agg(F.count(F.lit(1)).alias("Baskets")).where(often("Baskets"))
    both = F.array(F.struct("StockCode", "OtherStockCode"), F.struct(
        F.col("OtherStockCode").alias("StockCode"), F.col("StockCode").alias("OtherStockCode")))
    other = frequent.select(F.col("StockCode").alias("OtherStockCode"), F.col("Own").alias("OtherOwn"))
    confidence = F.col("Baskets") / F.col("Own")
    return counted.select(F.inline(both), "Baskets").join(frequent, "StockCode").join(other, "OtherStockCode").select(
        "StockCode", "OtherStockCode", "Baskets", (F.col("Baskets") / F.lit(max(baskets, 1))).alias("Support"),
        confidence.alias("Confidence"), (F.col("Baskets") * F.lit(float(baskets)) / (F.col("Own") * F.col("OtherOwn"))).alias("Lift"))


def product_demand_forecast(valid: DataFrame, months: int = MONTHS) -> DataFrame:
    """Expected units per product for the month after the last, and for the last one as a check.

    A forecast is the median of the product's units in the ``months`` months before,
    months without sales as 0, so single bulk orders don't carry over.  Early in the
    data it is that of the months there are.
    """
    sold = valid.where("Quantity > 0").groupBy("StockCode", month_start().alias("Month")).agg(F.sum("Quantity").alias("Units"))
    first, last = sold.agg(F.min("Month"), F.max("Month")).first()
    age = F.months_between(F.lit(last).cast("date"), "Month").cast("int")
    known = (last.year - first.year) * 12 + last.month - first.month + 1 if last else 1
    by_age = [F.coalesce(F.sum(F.when(age == k, F.col("Units"))), F.lit(0)) for k in range(months + 1)]
    products = sold.groupBy("StockCode").agg(
        F.array(*by_age).alias("units"), F.coalesce(F.sum(F.when(age > 0, F.col("Units"))), F.lit(0)).alias("earlier")
    ).where("earlier > 0")

    def median(start: int, length: int) -> Column:
        ordered = F.array_sort(F.slice("units", start, length))
        return (F.get(ordered, F.lit((length - 1) // 2)) + F.get(ordered, F.lit(length // 2))) / 2

    return products.select(
        "StockCode", F.get("units", F.lit(0)).cast("bigint").alias("ActualUnits"),
        median(2, max(1, min(months, known - 1))).alias("BacktestUnits"), median(1, min(months, known)).alias("ForecastUnits"))
