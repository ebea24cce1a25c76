"""Lines shared by many documents against a plain count of keys."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.llm import common_lines, queries

SPACE = " \t\n\x0b\x0c\r"


def plain(rows, documents, chars=1):
    """(id, lines, dropped lines, what stays) per row."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    found = {}
    for n, (_, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            found.setdefault(key(line), set()).add(n)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < chars or len(found[key(x)]) < documents]
        result.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(result, key=str)


@pytest.mark.parametrize("chars", [0, 1, 4])
def test_equals_a_plain_count(spark, chars):
    pick = random.Random(2)
    pool = ["Menu", " menu\t", "MENU\r", "", " ", "Été", "été", "a", "É ", "no", "All rights reserved", *(f"line {i}" for i in range(40))]
    rows = [(i, "\n".join(pick.choices(pool, k=pick.choice([1, 2, 9, 30])))) for i in range(40)]
    # Made up: null and empty texts, a repeated row, a repeated id, a null id, and a text with nothing but common lines.
    rows += [(50, None), (51, ""), (3, rows[3][1]), (3, "menu"), (None, "menu\nmenu"), (52, "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"Locator": F.lit(1), "lines": F.lit(2)}).repartition(4)
    kept = common_lines.drop_common_lines(docs, least_documents=4, least_chars=chars)
    assert kept.columns == ["doc_id", "text", "Locator", "lines", "kept"]
    assert sorted(((r.doc_id, *r.kept) for r in kept.collect()), key=str) == plain(rows, 4, chars)


def test_an_empty_table(spark):
    assert common_lines.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_the_query_equals_a_plain_count(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(doc, n, gone, hashlib.sha256(text.encode()).hexdigest()) for doc, n, gone, text in plain(rows, 10)]
    assert any(gone for _, _, gone, _ in expected)
    assert sorted(map(tuple, queries.documents_without_common_lines(spark, folder).collect()), key=str) == expected
