"""Token totals over inserts, deletes and revised counts."""

import os
from collections import Counter

import pytest

from tillroll.llm import bpe, queries
from tillroll.llm import token_rollup as rollup
from tillroll.sources.work import fresh_work_folder

COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"


def as_dict(df):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in df.collect()}


def test_batches_add_up_and_commit_once(spark):
    store = fresh_work_folder(spark, "rollup-test")
    none = spark.createDataFrame([], COUNTS)
    first = spark.createDataFrame(
        [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, "b", None, "v1", 7), (3, "b", None, "v1", 7), (4, "b", "de", "v1", None)],
        COUNTS)
    # 1 is revised, 2 deleted, one copy of 3 deleted, 5 inserted under another tokenizer version.
    second = spark.createDataFrame(
        [(1, "a", "en", "v1", 12), (3, "b", None, "v1", 7), (4, "b", "de", "v1", None), (5, "a", "en", "v2", 3)], COUNTS)
    assert as_dict(rollup.totals(spark, store)) == {}
    assert rollup.commit(rollup.changes_between(none, first), store, "day-1")
    assert as_dict(rollup.totals(spark, store)) == {("a", "en", "v1"): (2, 15), ("b", None, "v1"): (2, 14), ("b", "de", "v1"): (1, 0)}
    changes = rollup.changes_between(first, second)
    assert rollup.commit(changes, store, "day-2")
    want = {("a", "en", "v1"): (1, 12), ("b", None, "v1"): (1, 7), ("b", "de", "v1"): (1, 0), ("a", "en", "v2"): (1, 3)}
    assert as_dict(rollup.totals(spark, store)) == want
    assert not rollup.commit(changes, store, "day-2")
    assert as_dict(rollup.totals(spark, store)) == want


def test_a_table_taken_through_changes_ends_with_its_own_counts(spark, tmp_path, monkeypatch):
    docs = [(i if i % 9 else None, "ab"[i % 2], "en" if i % 3 else None, "some words, " * (i % 7)) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, source string, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    commit, signs, stored = rollup.commit, [], []

    def watched(changes, *args):
        signs.append({r.sign > 0 for r in changes.select("sign").distinct().collect()})
        stored.append(commit(changes, *args))
        return stored[-1]

    monkeypatch.setattr(rollup, "commit", watched)
    got = as_dict(queries.token_totals(spark, str(tmp_path)))
    encoding = bpe.Tokenizer.from_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)).encoding()
    documents, tokens = Counter(), Counter()
    for _, source, lang, text in docs:
        documents[source, lang, queries.RANK_FILE] += 1
        tokens[source, lang, queries.RANK_FILE] += len(encoding.encode_ordinary(text))
    assert got == {key: (documents[key], tokens[key]) for key in documents}
    assert stored == [True, True, True, False]
    assert signs[:3] == [{True}, {True, False}, {True}]


def test_a_batch_without_a_marker_does_not_count(spark):
    store = fresh_work_folder(spark, "rollup-test")
    partial = spark.createDataFrame([("a", "en", "v1", 1, 9)], rollup.DELTA_SCHEMA)
    partial.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/deltas/batch=x")
    assert as_dict(rollup.totals(spark, store)) == {}
    changes = rollup.changes_between(spark.createDataFrame([], COUNTS), spark.createDataFrame([(1, "a", "en", "v1", 2)], COUNTS))
    assert rollup.commit(changes, store, "x")
    assert as_dict(rollup.totals(spark, store)) == {("a", "en", "v1"): (1, 2)}


def test_a_batch_id_cannot_leave_the_store(spark):
    with pytest.raises(ValueError):
        rollup.commit(spark.createDataFrame([], COUNTS + ", sign int"), "store", "../x")
