"""The corpus operators applied to a folder of tables, each (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    clustering,
    common_lines,
    decontaminate,
    exact_dedup,
    language_id,
    near_duplicates,
    passages,
    secrets,
    token_rollup,
    toxicity,
    url_filter,
    vector_codes,
    vectors,
)
from tillroll.llm.tables import corpus_table, prepare_tasks, stored
from tillroll.sources.work import fresh_work_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOXIC_FROM = 0.3
VECTOR_DIMS = 64
CLUSTERS = 40
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    prepare_tasks(spark)
    return corpus_table(spark, folder, "documents")


def _tokenizer(spark: SparkSession, tokenizer_dir: str | None) -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    tokenizer = _tokenizer(spark, tokenizer_dir)
    docs = _documents(spark, folder).select("doc_id", "text")
    return token_digests(bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer))


def token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version.

    A new store follows the table through changes as a living collection has
    them: a fourth of the documents arrives late, a fourth is first counted by an
    estimate and revised, and a fourth is withdrawn and comes back.  One batch is
    delivered twice.  In the end every document counts once, with its own tokens.
    """
    docs = _documents(spark, folder).select(
        "doc_id", "source", "lang", "text", (F.octet_length("text") / 4).cast("long").alias("estimate"))
    counts = stored(bpe.encode(docs, _tokenizer(spark, tokenizer_dir)).select(
        "doc_id", "source", "lang", "estimate", (F.octet_length("ids") / 4).cast("long").alias("tokens"),
    ), "token-counts").withColumn("tokenizer", F.lit(RANK_FILE))
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))
    states = [
        counts.where(F.lit(False)),
        counts.where(part != 3).withColumn("tokens", F.when(part == 1, F.col("estimate")).otherwise(F.col("tokens"))),
        counts.where(part != 0),
        counts,
    ]
    batches = [token_rollup.changes_between(before, after) for before, after in pairwise(states)]
    store = fresh_work_folder(spark, "token-totals")
    for number in (0, 1, 2, 1):
        token_rollup.commit(batches[number], store, f"batch-{number}")
    return token_rollup.totals(spark, store)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark items, which items those are, and where in the text."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = decontaminate.find_items(docs, corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size("found.hit_words").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
        F.array_join(F.transform("found.spans", lambda s: F.concat_ws(":", s["start"], s["end"])), ",").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    groups = near_duplicates.near_duplicate_groups(_documents(spark, folder))
    return groups.select("doc_id", "group_id", "group_size", "kept")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    groups = exact_dedup.duplicate_groups(_documents(spark, folder).select("doc_id", "text"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learnt from the documents that aren't held out; the prior is the share of toxic labels among them."""
    learnt_from = ~toxicity_held_out()
    known = labels.where(learnt_from)
    toxic, total = known.agg(F.count_if(F.col("toxic") == 1), F.count("toxic")).first()
    prior = min(max(toxic / total if total else 0.0, 0.01), 0.5)
    return toxicity.train(docs.select("doc_id", "text").where(learnt_from), known.where("toxic = 1"), prior)


def toxicity_held_out() -> Column:
    """A fourth of the documents, and those without an id, are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, and whether it is called toxic."""
    docs = _documents(spark, folder).select("doc_id", "text")
    model = toxicity_model(docs, corpus_table(spark, folder, "labels"))
    return toxicity.score(docs, model, output="score").select(
        "doc_id", toxicity_held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, counted by kind and listed by place."""
    found = secrets.find_secrets(_documents(spark, folder).select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language as its text shows it; a third of the documents is never learnt from."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, the rule that fits its URL, and whether to keep it."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "likelihood")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and a digest of the rest."""
    kept = passages.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    prepare_tasks(spark)
    return corpus_table(spark, folder, "embeddings")


def _numbers_sha256(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and squared distance, with the inertia of its cluster and of all."""
    embeddings = _vectors(spark, folder).select("vec_id", "embedding")
    # A hash of the ids picks the vectors to start from.
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    start = vectors.first_vectors(embeddings, CLUSTERS, by_hash, "embedding", VECTOR_DIMS, clustering.SCALE)
    centroids = clustering.fit(embeddings, start)
    assigned = stored(clustering.assign(embeddings, centroids).drop("embedding"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), _numbers_sha256(centroids[k])) for k in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document are found in many others, and a digest of the rest."""
    kept = common_lines.drop_common_lines(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code and error, and the error of all vectors with its label."""
    embeddings = _vectors(spark, folder).select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress(embeddings, VECTOR_DIMS)
    errors = coded.select(
        "vec_id", "label", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d).alias("error"))
    # Stored, so that Spark knows the size of this side and can send few labels to all tasks.
    by_label = stored(errors.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return errors.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(_numbers_sha256(books)).alias("codebooks_sha256"))
