"""Centroid clustering with an equal-average equal-variance nearest-neighbour search.

Centroids are sorted by the mean of their components.  For each vector the search
starts at its own mean and goes outwards on both sides.  With n components, the
squared distance to a centroid is at least n times the squared difference of the
means.  Once that exceeds the best distance found, the rest of that side is out.
Adding the squared difference of the deviations from the mean rejects most of the
others.  What is left is measured exactly in whole numbers, so the result equals
that of comparing every vector with every centroid.

Each round, tasks add up the vectors per centroid, and only these sums meet, so a
cluster that holds most vectors costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillroll.llm.vectors import whole_rows, with_columns

ROUNDS = 5
SCALE = 256


class Centroids:
    """Centroids, numbered from 0, ready to be searched; ``values`` holds one per row in whole numbers."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        # All comparisons are multiplied by the number of components: sums instead of means.
        sums, deviations = self._moments(values)
        self.numbers = np.argsort(sums, kind="stable")
        self.sums, self.deviations, self.sorted = sums[self.numbers], deviations[self.numbers], values[self.numbers]

    @staticmethod
    def _moments(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = rows.sum(axis=1)
        return sums, np.sqrt((rows.shape[1] * (rows * rows).sum(axis=1) - sums * sums).astype(np.float64))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the nearest centroid's number (of equally near ones the smallest) and squared distance."""
        if not len(rows):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.values):
            raise ValueError("no centroids to assign vectors to")
        dims = rows.shape[1]
        sums, deviations = self._moments(rows)
        start = np.minimum(np.searchsorted(self.sums, sums), len(self.sums) - 1)
        number, best = self.numbers[start], ((rows - self.sorted[start]) ** 2).sum(axis=1)
        everyone = np.arange(len(rows))
        sides = [(1, everyone, start + 1), (-1, everyone, start - 1)]
        while sides:
            outwards = []
            for step, row, place in sides:
                inside = (place >= 0) & (place < len(self.sums))
                row, place = row[inside], place[inside]
                apart = (sums[row] - self.sums[place]) ** 2
                near = apart <= dims * best[row]
                row, place, apart = row[near], place[near], apart[near]
                if not len(row):
                    continue
                outwards.append((step, row, place + step))
                # Deviations are rounded, so the bound gives way by more than the rounding.
                ours, theirs = deviations[row], self.deviations[place]
                spread = np.maximum(np.abs(ours - theirs) - 1e-12 * (ours + theirs), 0)
                open_ = (apart + spread**2) * (1 - 1e-12) <= dims * best[row]
                row, place = row[open_], place[open_]
                distance = ((rows[row] - self.sorted[place]) ** 2).sum(axis=1)
                better = (distance < best[row]) | ((distance == best[row]) & (self.numbers[place] < number[row]))
                best[row[better]], number[row[better]] = distance[better], self.numbers[place[better]]
            sides = outwards
        return number, best


def fit(vectors: DataFrame, start: np.ndarray, rounds: int = ROUNDS, vector: str = "embedding", scale: int = SCALE) -> np.ndarray:
    """Centroids after ``rounds`` rounds from those in ``start``, one per row in whole numbers.

    A round assigns all vectors and replaces each centroid by the floor of its
    vectors' mean; a centroid without vectors stays.  Vectors that can't be used
    (see ``vectors.whole_rows``) count nowhere.
    """
    centroids, dims = start, start.shape[1]
    for _ in range(rounds):
        sums = np.array(_sums(vectors.select(vector), Centroids(centroids), scale).collect(), dtype=object).reshape(-1, 3)
        total = np.zeros((len(centroids), dims + 1), dtype=object)
        total[sums[:, 0].astype(int), sums[:, 1].astype(int)] = [int(x) for x in sums[:, 2]]
        means = [row[:-1] // row[-1] if row[-1] else old for row, old in zip(total, centroids, strict=True)]
        after = np.array(means, np.int64).reshape(-1, dims)
        if (after == centroids).all():
            break
        centroids = after
    return centroids


def _sums(vectors: DataFrame, centroids: Centroids, scale: int) -> DataFrame:
    """(cluster, place, total): per centroid the sum of each component, and behind them the number of vectors."""
    k, dims = centroids.values.shape
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            rows = whole_rows(batch.column(0), dims, scale)[1]
            if len(rows):
                number = shared.value.nearest(rows)[0]
                order = np.argsort(number, kind="stable")
                found, first = np.unique(number[order], return_index=True)
                total[found, :-1] += np.add.reduceat(rows[order], first)
                total[found, -1] += np.diff(np.r_[first, len(rows)])
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (cluster, place, total[cluster, place]))], names=["cluster", "place", "total"])

    partial = vectors.mapInArrow(run, "cluster long, place long, total long")
    return partial.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def assign(vectors: DataFrame, centroids: np.ndarray, vector: str = "embedding", scale: int = SCALE,
           cluster: str = "cluster", distance: str = "distance") -> DataFrame:
    """The rows with usable vectors, with the nearest centroid's number and squared distance.

    Equally near centroids: the smallest number.  Other columns stay; columns
    named like the two new ones are replaced.
    """
    kept = vectors.drop(*(c for c in (cluster, distance) if c != vector))
    place, dims = kept.columns.index(vector), centroids.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(Centroids(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = whole_rows(batch.column(place), dims, scale)
            number, squared = shared.value.nearest(rows)
            yield with_columns(batch.filter(usable), [pa.array(number.astype(np.int32)), pa.array(squared)])

    return kept.mapInArrow(run, StructType([
        *kept.schema.fields, StructField(cluster, IntegerType()), StructField(distance, LongType())]))
