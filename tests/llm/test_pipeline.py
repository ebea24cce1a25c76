"""The corpus pipeline on a small made-up corpus: what goes, what stays, and odd rows."""

import random

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(pick, n=80):
    return " ".join(pick.choice("bcdfg") + pick.choice("aeiou") + str(pick.randrange(60)) for _ in range(n))


def write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    pick = random.Random(5)
    # Made-up insults mark toxic texts.
    texts = {i: prose(pick) + (" stinkwit grumblehead bogface" if i % 4 == 0 else "") for i in range(200)}
    labels = [(i, 1, int(i % 4 == 0)) for i in texts]
    question = prose(pick, 14)
    texts |= {
        300: texts[1], 301: texts[1].replace(" ", "\n"), 302: texts[2].replace(" ", " new ", 1),
        303: f"{prose(pick)} {question.upper()}! {prose(pick)}", 304: None, 305: "", 306: "short text",
    }
    docs = [(i, text, None, "s", None) for i, text in texts.items()] + [(None, prose(pick), "en", None, 3)]
    write(spark, str(tmp_path), docs, labels, [(1, question), (2, None)])
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "n_tokens"]
    rows = {r.doc_id: r for r in found.collect()}
    toxic_left = [i for i in rows if i is not None and i < 200 and i % 4 == 0]
    clean_gone = [i for i in range(200) if i % 4 and i not in rows]
    assert len(toxic_left) <= 2 and len(clean_gone) <= 3
    assert {1, 300, 301} & set(rows) == {1} and 302 not in rows and 303 not in rows
    assert {304, 305} & set(rows) == {304} and None in rows and 306 in rows
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in rows.values())


def test_empty_tables(spark, tmp_path):
    write(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
