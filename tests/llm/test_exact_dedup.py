"""Exact duplicates against a grouping in plain Python."""

import re

from pyspark.sql import functions as F

from tillroll.llm import exact_dedup

ROWS = [
    (5, "one two"), (3, "one  two\n"), (9, "onetwo"), (2, "one  two "), (1, None), (4, ""), (8, " \t\r\x0b\x0c"), (7, "a b"),
    (6, "a b"), (10, "ab"), (11, "ab"), (12, "é🙂 é"), (13, "é🙂é"), (14, "x" * 50_000), (15, "x" * 50_000), (16, "One two"),
]


def expected(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    return {doc: (min(g)[1], len(g), doc == min(g)[1]) for g in groups.values() for _, doc in g}


def as_dict(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_groups_over_several_batches(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    assert as_dict(exact_dedup.duplicate_groups(docs, files_per_batch=2)) == expected(ROWS)


def test_texts_that_share_a_digest_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    weak = exact_dedup.duplicate_groups(docs, digest=lambda normal: F.substring(F.sha2(normal, 256), 1, 1))
    assert as_dict(weak) == expected(ROWS)


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    rows = [(1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, None), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (1, "a")]


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.without_duplicates(docs).collect() == []
