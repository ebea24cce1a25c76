"""Working folders for checkpoints, stream progress and landed tables.

Jobs that cut lineage or keep progress write under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is shared storage all
executors can reach.  Library code never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class NoCheckpointFolder(RuntimeError):
    """The session names no checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str | None:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the session names none, a folder under the session's warehouse
    location (``spark.sql.warehouse.dir``, the storage its tables live in) is
    used and set as the checkpoint folder, with a warning.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise NoCheckpointFolder(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
            )
        folder = f"{warehouse.rstrip('/')}/_checkpoints"
        warnings.warn(f"spark.checkpoint.dir is not set; using {folder}", stacklevel=2)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint folder for one run of a job."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillroll-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new working folder and read back, for tables that several steps read."""
    folder = fresh_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new working folder that is deleted at the end, for tables that no result reads later."""
    folder = fresh_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        target = spark._jvm.org.apache.hadoop.fs.Path(folder)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
