"""Vectors as whole numbers, for exact sums and distances that no machine rounds differently.

A component x becomes floor(scale * x).  Its size is bounded so that squared
distances, even multiplied by the number of components, fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillroll.llm.tables import free_name


def largest_component(dims: int) -> int:
    return 2**30 // max(dims, 1)


def whole_rows(column: pa.Array, dims: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Which rows hold a usable vector, and those vectors, a row each.

    Unusable are null vectors, those of any other length than ``dims``, and those
    with a component that is null, not finite or beyond ``largest_component``.
    """
    right_length = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False)
    values = column.filter(right_length).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    whole = np.floor(values.reshape(-1, dims) * scale)
    usable = (np.abs(whole) <= largest_component(dims)).all(axis=1)  # false for NaN
    mask = right_length.to_numpy(zero_copy_only=False).copy()
    mask[mask] = usable
    return pa.array(mask), whole[usable].astype(np.int64)


def list_column(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(rows.ravel()))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of lists, all ``width`` long, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def with_columns(batch: pa.RecordBatch, added: list[pa.Array]) -> pa.RecordBatch:
    columns = [*batch.columns, *added]
    return pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])


def whole_vectors(vectors: DataFrame, vector: str, dims: int, scale: int, output: str) -> DataFrame:
    """The rows with usable vectors; the list of whole components ``output`` takes the place of ``vector``."""
    place, others = vectors.columns.index(vector), [c for c in vectors.columns if c != vector]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = whole_rows(batch.column(place), dims, scale)
            kept = batch.filter(usable)
            yield with_columns(kept.select([i for i in range(kept.num_columns) if i != place]), [list_column(rows)])

    fields = [vectors.schema[c] for c in others]
    return vectors.mapInArrow(run, StructType([*fields, StructField(output, ArrayType(LongType()))]))


def first_vectors(vectors: DataFrame, count: int, order: Column, vector: str, dims: int, scale: int) -> np.ndarray:
    """The ``count`` usable vectors that come first by ``order`` (nulls last, ties by components), a row each."""
    place, whole = free_name(vectors.columns, "place"), free_name(vectors.columns, "whole")
    found = whole_vectors(vectors.select(order.alias(place), vector), vector, dims, scale, whole)
    rows = found.orderBy(found[place].asc_nulls_last(), whole).limit(count).collect()
    return np.array([row[whole] for row in rows], np.int64).reshape(-1, dims)
