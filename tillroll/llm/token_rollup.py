"""Token totals kept up to date by signed changes instead of recounts.

A change says that a document's tokens now count (sign +1) or no longer count
(sign -1); a revised count is a pair of both.  A batch of changes is summed per
source, language and tokenizer version and stored once under its batch id.
Totals are the sum over the stored batches, so the order of batches doesn't
matter, and committing a batch again changes nothing.

A store is a folder on shared storage:

    deltas/batch=<id>/   summed changes of one committed batch
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes that turn one set of counts into another.

    Both hold (doc_id, source, lang, tokenizer, tokens).  A document only in
    ``after`` is inserted and one only in ``before`` deleted; one whose count,
    source or language differs is taken out as it was and put in as it is.
    Unchanged rows give no change.  Rows are compared as a multiset: nulls equal
    nulls, and a row held twice counts twice.
    """
    columns = ["doc_id", *KEYS, "tokens"]
    signed = before.select(*columns, F.lit(-1).alias("sign")).unionByName(after.select(*columns, F.lit(1).alias("sign")))
    return signed.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign != 0")


def summed(changes: DataFrame) -> DataFrame:
    """Changes (source, lang, tokenizer, tokens, sign) summed per key; a null count is 0 tokens."""
    return changes.groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.coalesce(F.sum(F.col("sign") * F.col("tokens")), F.lit(0)).cast("long").alias("tokens"),
    )


def commit(changes: DataFrame, store: str, batch_id: str) -> bool:
    """Store a batch of changes; False if it was committed before, which leaves the store as it is.

    A batch counts once its ``_SUCCESS`` marker exists.  A run that died before
    left no marker, and its partial files are overwritten.  One writer per batch
    id at a time.
    """
    if not batch_id.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"a batch id has letters, digits, - and _ only: {batch_id!r}")
    path = f"{store.rstrip('/')}/deltas/batch={batch_id}"
    if _exists(changes.sparkSession, f"{path}/_SUCCESS"):
        return False
    summed(changes).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches.

    Keys whose documents have all been taken out again have no row; an empty
    store has no rows.
    """
    deltas = f"{store.rstrip('/')}/deltas"
    committed = [p for p in _children(spark, deltas) if _exists(spark, f"{p}/_SUCCESS")]
    read = spark.read.schema(DELTA_SCHEMA)
    rows = read.parquet(*committed) if committed else spark.createDataFrame([], DELTA_SCHEMA)
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents != 0 or tokens != 0")


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def _children(spark: SparkSession, path: str) -> list[str]:
    files, target = _file_system(spark, path)
    return sorted(str(f.getPath()) for f in files.listStatus(target)) if files.exists(target) else []
