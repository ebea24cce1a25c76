"""Table profiles: shape, numeric summaries with exact quartiles, text summaries.

Text profiles unpivot the profiled columns into (ColumnName, Value) rows and
aggregate per column.  Numeric ones need a plain aggregate, and order only the
values near a quartile: see ``profile_numeric``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import to_epoch_millis
from tillroll.sources.work import require_checkpoint_dir, temporary_work_folder

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000


def long_values(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """(ColumnName, Value) for every non-null value of the given expressions."""
    pairs = [F.struct(F.lit(name).alias("ColumnName"), expr.alias("Value")) for name, expr in columns.items()]
    return (
        df.select(F.explode(F.array(*pairs)).alias("kv"))
        .select("kv.ColumnName", "kv.Value")
        .where(F.col("Value").isNotNull())
    )


def every_column(profile: DataFrame, names: Sequence[str]) -> DataFrame:
    """``profile`` (ColumnName, ...) with a row for each of ``names``; one without values has a Count of 0."""
    rows = profile.sparkSession.createDataFrame([(name,) for name in names], "ColumnName string")
    full = rows.join(profile, "ColumnName", "left")
    if "Count" not in profile.columns:
        return full
    return full.withColumn("Count", F.coalesce("Count", F.lit(0).cast("bigint")))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: Position, ColumnName, DataType, NonNullCount, TotalRows."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("Position"),
            F.lit(f.name).alias("ColumnName"),
            F.lit(f.dataType.simpleString()).alias("DataType"),
            F.col(f"_nn{i}").alias("NonNullCount"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), F.col("_rows").alias("TotalRows")).select(
        "e.Position", "e.ColumnName", "e.DataType", "e.NonNullCount", "TotalRows"
    )


def value_counts(values: DataFrame, partitions: int | None = None) -> DataFrame:
    """(ColumnName, Value, cnt, part): distinct values with their counts, in value ranges.

    Counting combines map-side, so repeated values cost nothing past the
    first task.  The distinct values are range-partitioned by (column, value)
    and checkpointed to the session's checkpoint folder, which fixes the range
    (``part``) of every value and lets several summaries read one stored table
    instead of recomputing the input.
    """
    spark = values.sparkSession
    require_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.groupBy("ColumnName", "Value").agg(F.count(F.lit(1)).alias("cnt"))
    return (
        distinct.repartitionByRange(parts, "ColumnName", "Value")
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def quartile_positions(count: int, probs: Sequence[float] = QUARTILES) -> list[tuple[float, int, int, float]]:
    """(p, lower rank, upper rank, share of the upper) of each quantile of ``count`` sorted values."""
    positions = [(count - 1) * float(p) for p in probs] if count else []
    return [(float(p), math.floor(x), math.ceil(x), x - math.floor(x)) for p, x in zip(probs, positions)]


def _locate_ranks(ranges: list, wanted: Mapping[str, Sequence[tuple]]) -> list[tuple]:
    """(ColumnName, part, rank, start) for each wanted rank: the value range that holds it, and where that starts.

    ``ranges`` holds (ColumnName, part, rcnt, rmin) rows, at most ranges x columns of them.
    """
    located = set()
    for column, positions in wanted.items():
        start = 0
        for r in sorted((r for r in ranges if r.ColumnName == column), key=lambda r: r.rmin):
            located |= {
                (column, r.part, rank, start)
                for _, lo, hi, _ in positions for rank in (lo, hi) if start <= rank < start + r.rcnt
            }
            start += r.rcnt
    return sorted(located)


def exact_quantiles(
    counted: DataFrame, probs: Sequence[float] = QUARTILES, wanted: Mapping[str, Sequence[tuple]] | None = None
) -> DataFrame:
    """Exact, linearly interpolated quantiles per column from ``value_counts`` output.

    The value at position (n - 1) p of the sorted values, counting from 0,
    interpolated between its neighbours: 1, 2, 3, 4 give 1.75, 2.5, 3.25.

    Distributed selection instead of one task per column: counts are summed
    per value range, a summary of at most ranges x columns rows, from which
    the ranks each quantile needs and the ranges holding them follow.  Only
    those ranges are then walked in value order, each the size of one shuffle
    partition.  ``wanted`` gives other ranks per column, as ``quartile_positions``
    does.  Returns (ColumnName, p, Value).
    """
    spark = counted.sparkSession
    ranges = (
        counted.groupBy("ColumnName", "part")
        .agg(F.sum("cnt").alias("rcnt"), F.min("Value").alias("rmin"))
        .collect()
    )
    if wanted is None:
        counts: dict[str, int] = {}
        for r in ranges:
            counts[r.ColumnName] = counts.get(r.ColumnName, 0) + r.rcnt
        wanted = {column: quartile_positions(n, probs) for column, n in counts.items()}
    targets = [(column, *position) for column, positions in wanted.items() for position in positions]
    located = _locate_ranks(ranges, wanted)
    target_df = spark.createDataFrame(targets, "ColumnName string, p double, lo long, hi long, frac double")
    if not located:
        return target_df.select("ColumnName", "p", F.lit(None).cast("double").alias("Value")).limit(0)
    # Both tables are bounded by columns x wanted ranks, not by the data.
    located_df = spark.createDataFrame(located, "ColumnName string, part int, rank long, start long")
    chosen = F.broadcast(located_df.select("ColumnName", "part").distinct())
    in_order = Window.partitionBy("ColumnName", "part").orderBy("Value")
    walked = counted.join(chosen, on=["ColumnName", "part"]).withColumn(
        "upto", F.sum("cnt").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    at_rank = walked.join(F.broadcast(located_df), on=["ColumnName", "part"]).where(
        (F.col("rank") - F.col("start") < F.col("upto"))
        & (F.col("rank") - F.col("start") >= F.col("upto") - F.col("cnt"))
    ).select("ColumnName", "rank", "Value")
    lo = at_rank.select("ColumnName", F.col("rank").alias("lo"), F.col("Value").alias("vlo"))
    hi = at_rank.select("ColumnName", F.col("rank").alias("hi"), F.col("Value").alias("vhi"))
    return (
        F.broadcast(target_df)
        .join(lo, on=["ColumnName", "lo"])
        .join(hi, on=["ColumnName", "hi"])
        .select("ColumnName", "p", (F.col("vlo") + (F.col("vhi") - F.col("vlo")) * F.col("frac")).alias("Value"))
    )


def numeric_profile_columns(processed: DataFrame) -> dict[str, Column]:
    """The processed table's numeric and time columns as doubles (time in epoch seconds)."""
    return {
        "Quantity": F.col("Quantity").cast("double"),
        "UnitPrice": F.col("UnitPrice").cast("double"),
        "CustomerID": F.col("CustomerID").cast("double"),
        "TotalAmount": F.col("TotalAmount").cast("double"),
        "Hour": F.col("Hour").cast("double"),
        "InvoiceDate": to_epoch_millis("InvoiceDate").cast("double") / F.lit(1000.0),
    }


def profile_numeric(df: DataFrame, columns: Mapping[str, Column], no_deviation: Sequence[str] = ()) -> DataFrame:
    """Count, Mean, StdDev (sample), Min, Q1, Median, Q3, Max per column over non-null values.

    The profiled columns are stored once.  One aggregate gives all but the
    quartiles, and from a sketch, bounds within which each quartile must lie.
    Only values inside these bounds are then counted and ordered.
    """
    with temporary_work_folder(df.sparkSession, "profile") as path:
        return _profile_stored(df, columns, no_deviation, path)


def _profile_stored(df: DataFrame, columns: Mapping[str, Column], no_deviation: Sequence[str], path: str) -> DataFrame:
    spark, names = df.sparkSession, list(columns)
    df.select(*(columns[name].cast("double").alias(f"c{i}") for i, name in enumerate(names))).write.parquet(path)
    values = spark.read.schema(", ".join(f"c{i} double" for i in range(len(names)))).parquet(path)

    # The sketch's ranks are off by 1 / SKETCH_ACCURACY of the count at most.
    slack = 2 / SKETCH_ACCURACY
    edges = [min(max(p + side * slack, 0.0), 1.0) for p in QUARTILES for side in (-1, 1)]
    summary = values.agg(*(
        F.struct(
            F.count(f"c{i}").alias("n"), F.avg(f"c{i}").alias("mean"), F.stddev_samp(f"c{i}").alias("deviation"),
            F.min(f"c{i}").alias("least"), F.max(f"c{i}").alias("most"),
            F.percentile_approx(f"c{i}", edges, SKETCH_ACCURACY).alias("edges")).alias(f"c{i}")
        for i in range(len(names)))).first()
    bounds = {}
    for i in range(len(names)):
        s = summary[i]
        for k, position in enumerate(quartile_positions(s.n)):
            # Of few values, a bound could cut off the neighbour to interpolate with.
            narrow = s.n > 2 * SKETCH_ACCURACY
            bounds[f"{i}:{k}"] = (i, position, *(s.edges[2 * k : 2 * k + 2] if narrow else (s.least, s.most)))
    quartiles: dict[tuple[int, float], float] = {}
    if bounds:
        below = values.agg(*(F.count_if(F.col(f"c{i}") < low).alias(key) for key, (i, _, low, _) in bounds.items())).first()
        inside = {key: F.when(F.col(f"c{i}").between(low, high), F.col(f"c{i}")) for key, (i, _, low, high) in bounds.items()}
        wanted = {
            key: [(p, lo - below[key], hi - below[key], share)] for key, (_, (p, lo, hi, share), _, _) in bounds.items()}
        found = exact_quantiles(value_counts(long_values(values, inside)), wanted=wanted).collect()
        quartiles = {(bounds[r.ColumnName][0], r.p): r.Value for r in found}
    rows = [
        (name, s.n, s.mean, None if name in no_deviation else s.deviation, s.least,
         *(quartiles.get((i, p)) for p in QUARTILES), s.most)
        for i, (name, s) in enumerate(zip(names, summary, strict=True))
    ]
    kinds = ", ".join(f"{c} double" for c in ("Mean", "StdDev", "Min", "Q1", "Median", "Q3", "Max"))
    return spark.createDataFrame(rows, f"ColumnName string, Count long, {kinds}")


def approx_quartiles(df: DataFrame, columns: Mapping[str, Column], accuracy: int = 10_000) -> DataFrame:
    """Q1, Median and Q3 per column from a bounded-size sketch (rank error about n / accuracy)."""
    values = long_values(df, columns)
    q = F.percentile_approx("Value", list(QUARTILES), accuracy)
    profile = values.groupBy("ColumnName").agg(q.alias("q")).select(
        "ColumnName", F.col("q")[0].alias("Q1"), F.col("q")[1].alias("Median"), F.col("q")[2].alias("Q3")
    )
    return every_column(profile, list(columns))


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, Unique, Top (most frequent, ties to the smallest) and Freq per text column."""
    values = long_values(df, {c: F.col(c).cast("string") for c in columns})
    counted = values.groupBy("ColumnName", "Value").agg(F.count(F.lit(1)).alias("cnt"))
    profile = counted.groupBy("ColumnName").agg(
        F.sum("cnt").cast("bigint").alias("Count"),
        F.count(F.lit(1)).alias("Unique"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("Value").alias("v"))).alias("top"),
    ).select("ColumnName", "Count", "Unique", F.col("top.v").alias("Top"), (-F.col("top.neg")).alias("Freq"))
    return every_column(profile, columns).withColumn("Unique", F.coalesce("Unique", F.lit(0).cast("bigint")))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact numbers of distinct non-null countries and descriptions."""
    return df.agg(
        F.count_distinct("Country").alias("Countries"), F.count_distinct("Description").alias("Descriptions")
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the same counts (relative standard deviation ``rsd``)."""
    return df.agg(
        F.approx_count_distinct("Country", rsd).alias("Countries"),
        F.approx_count_distinct("Description", rsd).alias("Descriptions"),
    )


PREVIEW_ORDER = (
    "InvoiceDate", "InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "CustomerID", "Country",
)


def preview(df: DataFrame, n: int = 5, order: Sequence[str] = PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` rows in a fixed order (nulls first): a distributed top-n, not a sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
