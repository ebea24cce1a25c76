"""Products that customers haven't bought yet but may like, learned from what all customers bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.planning import smaller_counts
from tillroll.sources.work import stored

SUGGESTIONS = 10
HELD_BACK_DAYS = 90
TASTES = 16
PURCHASES_PER_BLOCK = 2_000_000
# Products sent to the tasks at a time: 100,000 of them take 13 MB.
PRODUCTS_AT_ONCE = 100_000
SCORES_AT_ONCE = 4_000_000


def first_purchases(lines: DataFrame) -> DataFrame:
    """(CustomerID, StockCode, First): when each known customer first bought each product; repeated lines don't matter."""
    return stored(lines.where("CustomerID is not null and StockCode is not null and Quantity > 0").groupBy(
        "CustomerID", "StockCode").agg(F.min("InvoiceDate").alias("First"), F.max("InvoiceDate").alias("Last")), "first-purchases")


def earlier_purchases(bought: DataFrame, days: int = HELD_BACK_DAYS) -> DataFrame:
    """The first purchases made at least ``days`` days before the latest purchase of all."""
    limit = bought.agg((F.max("Last") - F.expr(f"interval {days} days")).cast("string")).first()[0]
    return bought.where(F.col("First") <= F.lit(limit).cast(bought.schema["First"].dataType))


def suggested_products(bought: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """(CustomerID, Rank, StockCode): for every customer the ``most`` likeliest products among those only others bought.

    Customers and products get a few numbers each (their tastes) by alternating
    least squares; the product of both is the score.  Purchases are sorted first, so
    that the same purchases give the same suggestions however they are stored.
    A customer gets fewer products only when no others are left, and an empty table gives none.
    """
    customers, products, numbered = _numbered(bought)
    if not (purchases := numbered.count()):
        return bought.select("CustomerID", F.lit(0).alias("Rank"), "StockCode")
    blocks = 10 + purchases // PURCHASES_PER_BLOCK
    model = ALS(
        rank=TASTES, implicitPrefs=True, alpha=1.0, regParam=0.1, seed=1, userCol="customer", itemCol="product", ratingCol="bought",
        numUserBlocks=blocks, numItemBlocks=blocks).fit(numbered.orderBy("customer", "product").withColumn("bought", F.lit(1.0)))
    return _best(customers, products, numbered, model.userFactors, model.itemFactors, most)


def most_bought_products(bought: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """(CustomerID, Rank, StockCode): for every customer the products with most buyers among those that they haven't bought."""
    customers, products, numbered = _numbered(bought)
    buyers = numbered.groupBy(F.col("product").alias("id")).agg(F.array(F.count("*").cast("float")).alias("features"))
    alike = customers.select(F.col("customer").alias("id"), F.array(F.lit(1.0).cast("float")).alias("features"))
    return _best(customers, products, numbered, alike, buyers, most)


def suggestion_hits(bought: DataFrame, earlier: DataFrame, suggested: DataFrame) -> DataFrame:
    """(Method, Customers, Suggested, Hits): how many products suggested from the ``earlier`` purchases were bought later.

    A row for ``suggested``, and one for suggesting to everyone the products with most buyers.
    """
    pair = ["CustomerID", "StockCode"]
    later = bought.join(earlier, pair, "left_anti").select(*pair, F.lit(1).alias("hit"))
    both = suggested.select(F.lit("by taste").alias("Method"), *pair).unionByName(
        most_bought_products(earlier).select(F.lit("most bought").alias("Method"), *pair))
    return both.join(later, pair, "left").groupBy("Method").agg(
        F.count_distinct("CustomerID").alias("Customers"), F.count("*").alias("Suggested"), F.count("hit").alias("Hits"))


def _numbered(bought: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Customers and products numbered from 0 in their order, and the purchases by these numbers."""
    customers, products = (
        stored(smaller_counts(bought.select(key).distinct(), key).select(key, F.col("below").cast("int").alias(number)), f"numbered-{number}s")
        for key, number in (("CustomerID", "customer"), ("StockCode", "product")))
    numbered = bought.join(customers, "CustomerID").join(products, "StockCode").select("customer", "product")
    return customers, products, stored(numbered, "numbered-purchases")


def _best(customers: DataFrame, products: DataFrame, numbered: DataFrame, tastes: DataFrame, traits: DataFrame, most: int) -> DataFrame:
    """Each customer's products of highest score that they haven't bought; of equal scores, the smaller code comes first.

    Products are sent to the tasks in blocks of a fixed size.  Each block's best are kept, and the best of all blocks chosen.
    """
    spark = numbered.sparkSession
    baskets = stored(numbered.groupBy(F.col("customer").alias("id")).agg(F.collect_list("product").alias("owned")).join(tastes, "id"), "tastes")
    traits = stored(traits, "traits")
    found = spark.createDataFrame([], "customer int, product int, score double")
    for start in range(0, products.count(), PRODUCTS_AT_ONCE):
        block = traits.where(F.col("id").between(start, start + PRODUCTS_AT_ONCE - 1)).orderBy("id").toPandas()
        shared = spark.sparkContext.broadcast((start, np.stack(block["features"]).astype("float64")))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            start, traits = shared.value
            at_once = max(1, SCORES_AT_ONCE // len(traits))
            for batch in batches:
                for first in range(0, len(batch), at_once):
                    yield _best_of_block(batch.iloc[first:first + at_once], traits, start, most)

        found = found.unionByName(stored(baskets.mapInPandas(run, found.schema), "best-of-block"))
        shared.destroy()
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "product")
    best = found.withColumn("Rank", F.row_number().over(order)).where(F.col("Rank") <= most)
    return best.join(products, "product").join(customers, "customer").select("CustomerID", "Rank", "StockCode")


def _best_of_block(customers: pd.DataFrame, traits: np.ndarray, start: int, most: int) -> pd.DataFrame:
    # Rounded, since the last digits depend on which customers are multiplied together.
    scores = np.round(np.stack(customers["features"]).astype("float64") @ traits.T, 6)
    for row, owned in zip(scores, customers["owned"], strict=True):
        here = np.asarray(owned) - start
        row[here[(here >= 0) & (here < len(row))]] = -np.inf
    top = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    best = pd.DataFrame({
        "customer": np.repeat(customers["id"].to_numpy(), top.shape[1]), "product": (top + start).ravel(),
        "score": np.take_along_axis(scores, top, axis=1).ravel()})
    return best[np.isfinite(best["score"])]
