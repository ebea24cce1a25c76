"""Spark settings the jobs are designed around, applied only where unset.

* Adaptive execution re-plans at each shuffle: it coalesces small partitions,
  splits skewed join partitions (a hot invoice or record key) and turns a join
  into a broadcast when a side proves small at run time.
* The streaming feed keeps its de-duplication state in RocksDB, on local disk
  of each executor and checkpointed with the query, so state larger than memory
  is fine.
* Large shuffles start with many partitions and let adaptive execution merge
  them towards the advisory size.
* Checkpoint files (the value counts of exact quartiles) are removed once the
  data they hold is no longer referenced.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder_with_defaults(builder: SparkSession.Builder, conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """Add the recommended settings to a session builder; ``conf`` entries win."""
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder


def get_session(app_name: str = "tillroll") -> SparkSession:
    """The active session, or a new one with the recommended settings where they are unset.

    Settings given through spark-submit or ``spark-defaults.conf`` are kept.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    given = dict(SparkConf().getAll())
    return builder_with_defaults(SparkSession.builder.appName(app_name), given).getOrCreate()
