"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored, successive_tables


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that links lead to.

    Each round first ties every node's larger neighbours to its smallest one, and
    then its smaller neighbours and itself, which leaves stars around the roots
    after about log(n) rounds.  Every round is written to shared storage.  A link
    with a null end, or from a node to itself, is left out.
    """
    with successive_tables(links.sparkSession, "links") as keep:
        links = keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        before = None
        while (now := _state(links)) != before:
            before = now
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            links = keep(_to_smallest(_to_smallest(both, larger=True), larger=False))
        roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
        return stored(links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots), "roots")


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours b of each node a (the larger ones, or all given) to the smallest among them and a."""
    # Summed before the shuffle and joined back, so that a node with very many neighbours is split over tasks.
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = links.join(smallest, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.select("a", F.col("m").alias("b")))
    return tied.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
