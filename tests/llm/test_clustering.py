"""Clusters against comparing every vector with every centroid, in plain Python."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.llm import clustering, queries, vectors

# Made up: wrong lengths, nulls and numbers that aren't finite.
UNUSABLE = [None, [], [1.0], [1.0, None, 2.0], [1.0, math.nan, 2.0], [1.0, math.inf, 2.0], [1e30, 0.0, 0.0]]


def usable(vector, dims):
    return vector is not None and len(vector) == dims and all(x is not None and math.isfinite(x) for x in vector)


def nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), k) for k, c in enumerate(centroids))


def plain_rounds(rows, centroids, rounds):
    for _ in range(rounds):
        members = {}
        for row in rows:
            members.setdefault(nearest(row, centroids)[1], []).append(row)
        centroids = [
            [sum(column) // len(members[k]) for column in zip(*members[k], strict=True)] if k in members else c
            for k, c in enumerate(centroids)]
    return centroids


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_the_search_finds_what_comparing_all_finds(spread):
    rng = np.random.default_rng(spread)
    rows, centroids = rng.integers(-spread, spread + 1, (400, 6)), rng.integers(-spread, spread + 1, (50, 6))
    number, distance = clustering.Centroids(centroids).nearest(rows)
    assert list(zip(distance.tolist(), number.tolist(), strict=True)) == [nearest(r, centroids.tolist()) for r in rows.tolist()]


def test_rounds_and_rows_that_hold_no_usable_vector(spark):
    rng = np.random.default_rng(5)
    good = [[float(x) for x in row] for row in rng.normal(size=(90, 3)).round(2)]
    rows = [(i, v, "x") for i, v in enumerate([*good, *UNUSABLE, good[0], good[0]])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, Cluster string").repartition(3)
    start = vectors.first_vectors(table, 12, F.col("vec_id"), "embedding", 3, 100)
    whole = [[math.floor(100 * x) for x in v] for v in [*good, good[0], good[0]]]
    assert start.tolist() == whole[:12]
    centroids = clustering.fit(table, start, rounds=4, scale=100)
    assert centroids.tolist() == plain_rounds(whole, whole[:12], 4)
    assigned = clustering.assign(table, centroids, scale=100)
    assert assigned.columns == ["vec_id", "embedding", "cluster", "distance"]
    got = {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()}
    ids = [*range(90), 97, 98]
    assert got == {i: nearest(v, centroids.tolist()) for i, v in zip(ids, whole, strict=True)}


def test_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    start = vectors.first_vectors(table, 4, F.col("vec_id"), "embedding", 3, 256)
    centroids = clustering.fit(table, start)
    assert centroids.shape == (0, 3)
    assert clustering.assign(table, centroids).collect() == []


def test_the_query_equals_plain_python(spark, tmp_path):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "embeddings.parquet")).limit(150)
    source.unionByName(source.limit(2).selectExpr("vec_id + 1000000 AS vec_id", "null AS embedding", "label")).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    kept = {r.vec_id: [math.floor(256 * float(x)) for x in r.embedding]
            for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect() if usable(r.embedding, 64)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    centroids = plain_rounds(kept.values(), [kept[i] for i in first], 5)
    found = {i: nearest(v, centroids) for i, v in kept.items()}
    inertia = {k: sum(d for d, c in found.values() if c == k) for _, k in found.values()}
    expected = {
        (i, k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for i, (d, k) in found.items()}
    assert {tuple(r) for r in queries.vector_clusters(spark, str(tmp_path)).collect()} == expected
