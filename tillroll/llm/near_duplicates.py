"""Groups of near-duplicate texts by BagMinHash signatures of their word shingles.

A text's bag holds its runs of five words, counted; similarity is the weighted
Jaccard index, shared count over joint count.  Texts with equal bags are joined
first, so copies are compared once.  The others meet where one of their
signature's bands is equal.  There, each is checked against the band's most
typical text, and where that leaves a band in several groups, texts of different
groups are checked with each other as well, unless so many of a text's shingles
occur nowhere else that it can't be similar to any.  Every check compares the full
bags.  Groups are what the links connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bagminhash import signature
from tillroll.llm.components import components
from tillroll.llm.sketch import may_repeat, repeated_cells
from tillroll.llm.tables import free_name, from_files, located, stored
from tillroll.llm.words import folded_words, run_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts at the similarity of 0.8 share a band with a probability above 0.999.
BANDS, BAND_SIZE = 20, 5


def bag_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of a text and their counts; a text of one to four words is one shingle."""
    words = folded_words(text)
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words) or 1)), return_counts=True)


def similarity(one: str | None, other: str | None) -> float:
    """Weighted Jaccard index of two texts' bags; 0 if either has no words."""
    (a, m), (b, n) = bag_of(one), bag_of(other)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(m[i], n[j]).sum()
    return float(shared / (m.sum() + n.sum() - shared)) if shared else 0.0


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, locator, group_id, group_size and kept.

    ``group_id`` is the smallest doc_id of the group (null if none has one).  In
    each group the document with the smallest doc_id is ``kept`` (of equal ids,
    the first in ``locator``'s order; rows without an id come last).  Texts without words, nulls too, are alone in their groups.
    ``locator`` names the row in its file.
    """
    rows = located(from_files(docs))
    sketched = stored(_sketches(rows.select("locator", F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))), "sketches")
    texts = stored(sketched.where("bag is not null").groupBy("bag").agg(
        F.min("locator").alias("locator"), F.any_value("bands").alias("bands")), "bags")
    links = _links(texts, rows.select("locator", F.col(text).alias("text")), threshold)
    roots = components(links)
    members = sketched.drop("bands").join(roots.withColumnRenamed("node", "bag"), "bag", "left").select(
        "doc_id", "locator", F.coalesce("root", "bag", "locator").alias("root"))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")
    groups = members.groupBy("root").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    return members.join(groups, "root").select(
        "doc_id", "locator", F.col("first.doc_id").alias("group_id"), "group_size",
        (F.col("locator") == F.col("first.locator")).alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group, with its own columns."""
    docs = from_files(docs)
    place = free_name(docs.columns, "locator")
    kept = near_duplicate_groups(docs, **options).where("kept").select(F.col("locator").alias(place))
    return located(docs, place).join(kept, place, "left_semi").select(*docs.columns)


def _sketches(rows: DataFrame) -> DataFrame:
    """Each row's bag (a digest, null without words) and its signature's bands."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags, bands = [], []
            for text in batch["text"]:
                shingles, counts = bag_of(text)
                if len(shingles):
                    parts = signature(shingles, counts, BANDS * BAND_SIZE).reshape(BANDS, BAND_SIZE)
                    bags.append(xxhash.xxh3_128_hexdigest(shingles.tobytes() + counts.tobytes()))
                    bands.append([xxhash.xxh3_64_intdigest(part.tobytes()) - 2**63 for part in parts])
                else:
                    bags.append(None)
                    bands.append(None)
            yield batch[["locator", "doc_id"]].assign(bag=bags, bands=bands)

    return rows.mapInPandas(run, f"locator string, doc_id {rows.schema['doc_id'].dataType.simpleString()}, bag string, bands array<long>")


def _links(texts: DataFrame, rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of similar bags: enough to connect all that share a band and are similar."""
    banded = texts.select("bag", F.posexplode("bands").alias("band", "value"))
    shared_bands = banded.groupBy("band", "value").agg(F.count("*").alias("texts")).where("texts > 1")
    met = stored(banded.join(shared_bands, ["band", "value"]).select("band", "value", "bag"), "bands")
    # The texts that meet another one; only they are read again.
    partners = met.select("bag").distinct().join(texts.select("bag", "locator"), "bag")
    found = stored(partners.join(rows, "locator").select("bag", "text"), "partners")
    met = stored(met.join(_common_shares(found), "bag"), "bands")

    most_common = F.struct((-F.col("common") / F.col("size")).alias("order"), "bag")
    centres = met.groupBy("band", "value").agg(
        F.min_by(F.struct("bag", "size", "common"), most_common).alias("centre"), F.min("size").alias("least"))
    met = met.join(centres, ["band", "value"])
    reachable = _may_reach(threshold, "size", "common", "centre.size", "centre.common")
    pairs = met.where((F.col("bag") != F.col("centre.bag")) & reachable).select(_pair("bag", "centre.bag")).select("pair.*").distinct()
    near_centre = stored(_checked(pairs, found, threshold), "similar")

    roots = components(near_centre)
    left = met.where(_may_reach(threshold, "size", "common", "least", "common")).join(
        roots.withColumnRenamed("node", "bag"), "bag", "left").select(
        "band", "value", "bag", "size", "common", F.coalesce("root", "bag").alias("root"), F.col("centre.bag").alias("centre"))
    # The group that most texts of a band are in is its centre's; the others are checked with all outside their own.
    main = roots.select(F.col("node").alias("centre"), F.col("root").alias("main"))
    left = left.join(main, "centre", "left").withColumn("main", F.coalesce("main", "centre"))
    left = stored(left.join(texts.select("bag", "bands"), "bag"), "groups-of-bands")
    one, other = left.where("root != main").alias("one"), left.alias("other")
    apart = one.join(other, ["band", "value"]).where(
        (F.col("one.root") != F.col("other.root"))
        & ((F.col("other.root") == F.col("other.main")) | (F.col("one.bag") < F.col("other.bag")))
        & (F.col("one.bag") != F.col("one.centre")) & (F.col("other.bag") != F.col("one.centre"))
        # Two texts are checked in the first band they share, not in each.
        & F.expr("array_position(zip_with(one.bands, other.bands, (x, y) -> x = y), true) = one.band + 1")
        & _may_reach(threshold, "one.size", "one.common", "other.size", "other.common")
    ).select(_pair("one.bag", "other.bag")).select("pair.*")
    return stored(near_centre.unionByName(_checked(apart, found, threshold)).distinct(), "similar")


def _pair(one: str, other: str) -> Column:
    return F.struct(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).alias("pair")


def _may_reach(threshold: float, size: str, common: str, other_size: str, other_common: str) -> Column:
    """Whether two bags can be similar, given their sizes and how much of each occurs in other texts at all.

    They share no more than the smaller of the common parts, and need
    t / (1 + t) of their joint size for a similarity of t.
    """
    needed = threshold / (1 + threshold) * (F.col(size) + F.col(other_size))
    return F.least(common, other_common) >= needed - 1e-6


def _common_shares(found: DataFrame) -> DataFrame:
    """(bag, size, common): each text's number of shingles, and of those that may occur in another text of ``found``."""
    shared = found.sparkSession.sparkContext.broadcast(repeated_cells(found.select("text"), lambda text: bag_of(text)[0]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [bag_of(text) for text in batch["text"]]
            yield pd.DataFrame({
                "bag": batch["bag"], "size": [counts.sum() for _, counts in bags],
                "common": [counts[may_repeat(shingles, shared.value)].sum() for shingles, counts in bags]})

    return found.mapInPandas(run, "bag string, size long, common long")


def _checked(pairs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts reach the threshold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [similarity(x, y) >= threshold for x, y in zip(batch["text_a"], batch["text_b"], strict=True)]
            yield batch.loc[near, ["a", "b"]]

    texts = pairs.join(found.select(F.col("bag").alias("a"), F.col("text").alias("text_a")), "a").join(
        found.select(F.col("bag").alias("b"), F.col("text").alias("text_b")), "b")
    return texts.select("a", "b", "text_a", "text_b").mapInPandas(run, "a string, b string")
