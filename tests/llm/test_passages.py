"""Repeated passages against a search of every window in every earlier document."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import passages


def expected(rows, size):
    result = []
    for doc, text in rows:
        words, gone = (text or "").split(), set()
        earlier = {tuple(w[i : i + size]) for d, t in rows if d is not None and (doc is None or d < doc)
                   for w in [(t or "").split()] for i in range(len(w) - size + 1)}
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in earlier:
                gone |= set(range(i, i + size))
        result.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(result, key=str)


def made_up():
    pick = random.Random(6)
    shared = [[pick.choice("abc") + str(pick.randrange(30)) for _ in range(pick.choice([4, 5, 20]))] for _ in range(6)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(pick.choice([0, 1, 3, 8])):
            words += pick.choice(shared) if pick.random() < 0.4 else [pick.choice("xyé") + str(pick.randrange(90)) for _ in range(9)]
        rows.append((pick.randrange(10_000) + i * 10_000, " ".join(words)))
    again = " ".join(shared[5]) * 3
    return rows + [(7, None), (8, ""), (9, "a b\tc"), (None, rows[5][1]), (None, again), (rows[9][0], rows[9][1]), (rows[9][0], again)]


# With few cells, nearly all windows reach the exact pass.
@pytest.mark.parametrize("cell_bits", [24, 6])
def test_equals_a_search_of_all_windows(spark, cell_bits):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {name: F.lit(1) for name in ("N", "runs", "runs_n", "Lengths", "order_id", "text_key")}).repartition(4)
    kept = passages.remove_repeats(docs, window_words=5, cell_bits=cell_bits)
    got = sorted(((r.doc_id, r.kept.n_words, r.kept.n_removed, r.kept.text) for r in kept.collect()), key=str)
    assert got == expected(rows, 5)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.remove_repeats(docs, cell_bits=10).collect() == []
