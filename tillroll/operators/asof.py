"""As-of join: for each event, what was in force at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_latest(events: DataFrame, states: DataFrame, key: str, time: str, state: Column, output: str) -> DataFrame:
    """Add to each event the latest state of its key that isn't later than the event; null if there is none.

    ``key`` and ``time`` name columns of both inputs.  Of several states at the
    same time, the greatest ``state`` counts.  Events and states without a key or a
    time match nothing.

    Rows meet per key and calendar day, with what the key's earlier days left in
    force put in front, so even a key with most of all rows is spread over many
    tasks.  No pair of an event and a state is ever formed.
    """
    own, day = events.columns, F.to_date(time)
    changes = states.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(F.max(state).alias("_state"))
    changes = changes.select(F.col(key).alias("_key"), F.col(time).alias("_time"), day.alias("_day"), "_state")
    happened = events.select(F.col(key).alias("_key"), F.col(time).alias("_time"), day.alias("_day"), F.struct(*own).alias("_event"))

    # One row per key and day, with the day's last state.
    last = F.max(F.when(F.col("_state").isNotNull(), F.struct("_time", "_state")))
    days = changes.unionByName(happened.drop("_event"), allowMissingColumns=True).groupBy("_key", "_day").agg(last.alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).where("_before is not null and _key is not null")
    carried = carried.select("_key", F.col("_before._time").alias("_time"), "_day", F.col("_before._state").alias("_state"))

    rows = changes.unionByName(carried).unionByName(happened, allowMissingColumns=True)
    # States come before events of the same time.
    in_order = Window.partitionBy("_key", "_day").orderBy("_time", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_state", F.last("_state", ignorenulls=True).over(in_order)).where("_event is not null").select(
        "_event.*", F.when(F.col("_time").isNotNull(), F.col("_state")).alias(output))
