"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillroll
from tillroll.sources.shipping import ship_package
from tillroll.sources.work import fresh_work_folder, temporary_work_folder

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Plans that pass on each row they read once at most.
_ROW_BY_ROW = {"Project", "Filter", "SubqueryAlias"}


def corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def prepare_tasks(spark: SparkSession) -> None:
    """Make this package importable in tasks, and hand them texts about 4 MB at a time.

    Larger batches of long texts would fill the executors' memory.  A size that
    the session already sets is kept.
    """
    ship_package(spark, tillroll)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    This cuts the lineage: what reads the result survives lost executors
    without recomputing ``df``.
    """
    spark = df.sparkSession
    path = fresh_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def successive_tables(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``stored`` whose tables last until the next one is written, the last one until the end."""
    with ExitStack() as latest:
        def keep(df: DataFrame) -> DataFrame:
            with latest.pop_all():
                path = latest.enter_context(temporary_work_folder(spark, purpose))
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield keep


def free_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until it clashes with no column (names ignore case)."""
    lower = {name.lower() for name in taken}
    while wanted.lower() in lower:
        wanted += "_"
    return wanted


def from_files(df: DataFrame) -> DataFrame:
    """``df`` if each of its rows is a row of a Parquet file, else a stored copy, so that ``located`` works on it."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in _ROW_BY_ROW:
        plan = plan.children().head()
    return df if plan.nodeName() == "LogicalRelation" else stored(df, "rows")


def located(df: DataFrame, name: str = "locator") -> DataFrame:
    """``df`` with a column that tells where each row is stored: its file and its place there.

    That identifies rows whose own keys are null or repeated, and stays the same
    when tasks run again.
    """
    return df.withColumn(name, _place(df))


def _place(df: DataFrame) -> Column:
    source = df.metadataColumn("_metadata")
    return F.concat_ws("#", source["file_path"], source["row_index"])
