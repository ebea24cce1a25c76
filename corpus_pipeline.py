"""Prepare a corpus for training: drop toxic texts, copies, near copies and benchmark texts, then tokenise.

``STAGES`` are applied in order.  Each function takes (spark, docs, folder), where
``docs`` is what the stage before left of the documents and ``folder`` holds the
tables ``labels`` and ``benchmark``.  All but the last return documents with their
own columns; the last one adds the token ids and their count.  ``run`` stores each
stage's result under the session's checkpoint folder and reads it back, so a lost
executor never costs more than one stage.  It is deleted once the next one is there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontaminate, exact_dedup, near_duplicates, queries, toxicity
from tillroll.llm.tables import corpus_table, free_name, prepare_tasks, stored, successive_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, doesn't call toxic."""
    prepare_tasks(spark)
    model = queries.toxicity_model(docs, corpus_table(spark, folder, "labels"))
    score = free_name(docs.columns, "toxicity")
    return toxicity.score(docs, model, output=score).where(F.col(score) < queries.TOXIC_FROM).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare_tasks(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    prepare_tasks(spark)
    return decontaminate.without_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids (binary, four bytes each) and the number of tokens."""
    prepare_tasks(spark)
    tokenizer = bpe.Tokenizer.from_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    return bpe.encode(docs, tokenizer).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, (*early, (last, last_stage)) = corpus_table(spark, folder, "documents"), STAGES
    with successive_tables(spark, "pipeline") as keep:
        for _, stage in early:
            docs = keep(stage(spark, docs, folder))
        return stored(last_stage(spark, docs, folder), last)
