"""Vector codes against plain rounds that compare every part with every entry."""

import hashlib
import math
import os

import numpy as np
import pytest

from tests.conftest import data_root
from tests.llm.test_clustering import UNUSABLE, nearest, plain_rounds, usable
from tillroll.llm import queries, vector_codes


def plain_codes(whole, parts, entries, rounds):
    """Codes and errors by id, and the codebooks; ``whole`` maps ids to whole components."""
    books, width = [], len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    for p in range(parts):
        books.append(plain_rounds([v[p] for v in cut.values()], [cut[i][p] for i in sorted(cut)[:entries]], rounds))
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([c for _, c in near], [d for d, _ in near]) for i, near in found.items()}, books


@pytest.mark.parametrize("rounds", [0, 1, 6, 40])
def test_equals_comparing_everything(spark, rounds):
    rng = np.random.default_rng(8)
    # Few different values, so that ties and equal entries occur.
    good = [[float(x) for x in row] for row in rng.integers(-3, 4, (120, 6)) / 2]
    rows = [(i, v, "x") for i, v in enumerate([*good, *([*v, 0.0, 0.0, 0.0] if v else v for v in UNUSABLE)])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, Codes string").repartition(3)
    coded, books = vector_codes.compress(table, 6, parts=3, entries=5, rounds=rounds, scale=2)
    assert coded.columns == ["vec_id", "codes", "distances"]
    whole = {i: [math.floor(2 * x) for x in v] for i, v in enumerate(good)}
    expected, expected_books = plain_codes(whole, 3, 5, rounds)
    assert books.tolist() == expected_books
    assert {r.vec_id: (r.codes, r.distances) for r in coded.collect()} == expected


def test_restored_vectors_are_the_entries():
    books = np.array([[[1, 2], [3, 4]], [[5, 6], [7, 8]]])
    assert vector_codes.restored(np.array([[0, 1], [1, 0]]), books, scale=2).tolist() == [[0.5, 1, 3.5, 4], [1.5, 2, 2.5, 3]]


def test_an_empty_table_and_uneven_parts(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    coded, books = vector_codes.compress(table, 8)
    assert (coded.collect(), books.shape) == ([], (8, 0, 1))
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(table, 9)


def test_the_query_equals_plain_python(spark, tmp_path):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "embeddings.parquet")).limit(150)
    source = source.selectExpr("vec_id", "if(vec_id % 7 = 0, null, embedding) AS embedding", "if(vec_id % 5 = 0, null, label) AS label")
    source.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = {r.vec_id: r for r in source.collect() if usable(r.embedding, 64)}
    found, books = plain_codes({i: [math.floor(4096 * float(x)) for x in r.embedding] for i, r in rows.items()}, 8, 16, 6)
    labels = {}
    for i, (_, away) in found.items():
        labels[rows[i].label] = labels.get(rows[i].label, 0) + sum(away)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = {(i, "".join(f"{c:02x}" for c in code), sum(away), labels[rows[i].label], digest) for i, (code, away) in found.items()}
    assert {tuple(r) for r in queries.compressed_vectors(spark, str(tmp_path)).collect()} == expected
