"""Exact de-duplication as a stream with state that never expires.

Each row becomes a digest of its normalised text with its id, its length and a
locator, which tells where its full text is stored.  A streaming query keeps,
per digest, the number of rows and the row that stays.  The state lives in
RocksDB on each executor's disk, backed up to the checkpoint folder, so texts
that arrive years apart still meet and a restart goes on where it stopped.

A digest seen before is a hit, and the texts behind hits are then compared in
full.  Should different texts ever share a digest, they are grouped by the texts
themselves.  Everything is DataFrame functions; texts are never shuffled but for
those behind hits.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.llm.tables import free_name, from_files, located, stored
from tillroll.sources.work import fresh_work_folder

# Deleted before texts are compared: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
FILES_PER_BATCH = 1000
# Leading hex digits of a digest that tell where a hit may be: at most 16^5, about a million, values to broadcast.
PREFIX_DIGITS = 5

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Without it, every partition's state takes megabytes of disk ahead of need.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str | Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WHITE_SPACE, "")


def sha256(normal: Column) -> Column:
    return F.sha2(normal, 256)


def follow(rows: DataFrame, folder: str) -> StreamingQuery:
    """Start a streaming query over ``rows`` (digest, chars, doc_id, locator) that takes in what is there.

    Changed digests are written under ``folder``, one table per micro-batch, which
    a repeated batch replaces.  Start it again with the same folder to take in
    what has arrived since.
    """
    longest_first = F.struct(
        (-F.col("chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")
    state = rows.groupBy("digest").agg(F.count("*").alias("copies"), F.min(longest_first).alias("first"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch_id}")

    with _settings(rows.sparkSession, STATE_SETTINGS):
        return (
            state.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
        )


def groups(spark: SparkSession, folder: str) -> DataFrame:
    """The latest state (digest, copies, first) of every digest that the stream has written."""
    written = spark.read.parquet(f"{folder}/groups")
    return written.groupBy("digest").agg(
        F.max("copies").alias("copies"), F.max_by("first", "copies").alias("first"))


def duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", digest=sha256,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One row per document: doc_id, locator, digest, keep_id, group_size and kept.

    Texts are equal if they are after white space is deleted; null is an empty
    text.  The row with the longest original text stays, then the one with the
    smallest doc_id (rows without an id last), then the first by ``locator``, so
    exactly one row of a group is ``kept`` even where ids repeat.
    """
    spark, rows = docs.sparkSession, located(from_files(docs))
    normal = normalised(text)
    digests = rows.select(
        digest(normal).alias("digest"), F.coalesce(F.length(text), F.lit(0)).alias("chars"),
        F.col(doc_id).alias("doc_id"), "locator")
    folder = fresh_work_folder(spark, "duplicates")
    digests.write.parquet(f"{folder}/digests")
    arriving = spark.readStream.schema(digests.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/digests")
    follow(arriving, folder).awaitTermination()

    digests = spark.read.schema(digests.schema).parquet(f"{folder}/digests")
    firsts = groups(spark, folder)
    texts = rows.select(normal.alias("normal"), F.length(text).alias("chars"), F.col(doc_id).alias("doc_id"), "locator")
    shared = stored(_shared_digests(texts.withColumn("digest", digest(F.col("normal"))), firsts), "shared-digests")
    found = _placed(digests.join(firsts, "digest"))
    if shared.isEmpty():
        return found
    apart = texts.withColumn("digest", digest(F.col("normal"))).join(shared, "digest")
    return _placed_by_text(apart).unionByName(_placed(digests.join(firsts, "digest").join(shared, "digest", "left_anti")))


def without_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of equal texts, with its own columns."""
    docs = from_files(docs)
    place = free_name(docs.columns, "locator")
    kept = duplicate_groups(docs, **options).where("kept").select(F.col("locator").alias(place))
    return located(docs, place).join(kept, place, "left_semi").select(*docs.columns)


def _placed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id", "locator", "digest", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("locator") == F.col("first.locator")).alias("kept"))


def _shared_digests(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Digests of hits behind which the full texts differ.

    The smallest and the largest text of a digest are equal only if all are, and
    each task sends on no more than these two.
    """
    hits = firsts.where("copies > 1").select("digest")
    prefix = F.substring("digest", 1, PREFIX_DIGITS).alias("prefix")
    near_hits = texts.select("digest", "normal", prefix).join(F.broadcast(hits.select(prefix).distinct()), "prefix", "left_semi")
    return near_hits.groupBy("digest").agg(F.min("normal").alias("least"), F.max("normal").alias("most")).where(
        "least != most").select("digest")


def _placed_by_text(rows: DataFrame) -> DataFrame:
    """Groups by full text, for the digests that different texts share."""
    longest_first = F.struct(
        (-F.coalesce("chars", F.lit(0))).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")
    firsts = rows.groupBy("normal").agg(F.count("*").alias("copies"), F.min(longest_first).alias("first"))
    return _placed(rows.join(firsts, "normal"))


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    """Settings that hold while a streaming query starts, which keeps them for itself."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
