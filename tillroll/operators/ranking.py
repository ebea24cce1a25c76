"""Grouped totals, arg-max per group, top-k and positions.

Every ranking breaks ties on its keys in ascending binary order, so results
are repeatable whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null grouping key: a null country or supplier is no group."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def best_per_group(
    df: DataFrame, groups: Sequence[str], measure: str, keys: Sequence[str]
) -> DataFrame:
    """One row per group: the ``keys`` with the largest ``measure``, ties to the smallest keys.

    A single aggregate of ``min(struct(-measure, keys))``: it combines
    map-side, so a group holding a third of all rows never lands whole in one
    task.  ``measure`` must be numeric and non-null.
    """
    best = F.min(F.struct((-F.col(measure)).alias("_neg"), *[F.col(k) for k in keys]))
    return df.groupBy(*groups).agg(best.alias("_best")).select(
        *[F.col(g) for g in groups],
        *[F.col(f"_best.{k}").alias(k) for k in keys],
        (-F.col("_best._neg")).alias(measure),
    )


def best_row(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """The single row with the largest ``measure``, ties to the smallest keys; no row when empty.

    Planned as a distributed top-1 (each partition keeps its best row).
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc() for k in keys]).limit(1)


def top_rows(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``keys`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in keys]).limit(k)


def _order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc(), *[F.col(c).asc() for c in keys]]


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    measure: str,
    keys: Sequence[str],
    k: int,
    position: str = "Position",
) -> DataFrame:
    """Up to ``k`` rows per group, numbered 1..k by ``measure`` descending, ties by ``keys``.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*_order(measure, keys))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def positions(
    df: DataFrame,
    measure: str,
    keys: Sequence[str],
    groups: Sequence[str] = (),
    position: str = "Position",
) -> DataFrame:
    """Number rows 1, 2, ... by ``measure`` descending within ``groups``, ties by ``keys``.

    Without groups this is a single ordered pass, meant for results already
    reduced to a bounded number of rows (one per continent, say).
    """
    w = Window.partitionBy(*groups).orderBy(*_order(measure, keys)) if groups else Window.orderBy(
        *_order(measure, keys)
    )
    return df.withColumn(position, F.row_number().over(w))
