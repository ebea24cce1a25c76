"""Compress vectors to short codes with a codebook per part, learnt by active-entry Lloyd rounds.

A vector is cut into equal parts, and each part is stored as the number of the
nearest entry in its position's codebook.  A round replaces every entry by the
mean of its parts and assigns the parts again.  Parts whose entry stayed where it
was keep their exact distance: they are compared only with the entries that moved.
All other parts are compared with the whole codebook.  Late rounds move few
entries, and the result is that of comparing everything every time.

Codes and distances travel with the vectors from round to round in a table on
shared storage, so a lost executor costs no more than its share of one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillroll.llm.tables import free_name, stored, successive_tables
from tillroll.llm.vectors import first_vectors, list_column, matrix, whole_vectors, with_columns

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096


def reassign(parts: np.ndarray, code: np.ndarray, distance: np.ndarray, book: np.ndarray, moved: np.ndarray) -> tuple:
    """New codes and squared distances of ``parts`` (a row each) after the ``moved`` entries of ``book`` changed.

    Of equally near entries the lowest is taken.
    """
    code, distance = code.copy(), distance.copy()
    active, changed = moved[code], np.flatnonzero(moved)
    for rows, entries in ((np.flatnonzero(active), np.arange(len(book))), (np.flatnonzero(~active), changed)):
        if not len(rows) or not len(entries):
            continue
        # One entry at a time keeps memory at the size of the parts.
        nearest, least = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        for entry in entries:
            away = ((parts[rows] - book[entry]) ** 2).sum(axis=1)
            nearer = away < least
            nearest[nearer], least[nearer] = entry, away[nearer]
        if entries is changed:
            better = (least < distance[rows]) | ((least == distance[rows]) & (nearest < code[rows]))
            rows, nearest, least = rows[better], nearest[better], least[better]
        code[rows], distance[rows] = nearest, least
    return code, distance


def compress(vectors: DataFrame, dims: int, order: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE, codes: str = "codes",
             distances: str = "distances") -> tuple[DataFrame, np.ndarray]:
    """The rows with usable vectors and their codes, and the codebooks (part, entry, component).

    ``codes`` lists an entry number per part, ``distances`` the parts' squared
    distances from their entries.  Codebooks start as the parts of the vectors
    that come first by ``order`` (there are fewer entries if there are fewer
    vectors).  Vectors that can't be used (see ``vectors.whole_rows``) are left out.

    The other columns take the place of the vector and are rewritten each round, so
    pass only those you need.  Columns named like the new ones are replaced.
    """
    if dims % parts:
        raise ValueError(f"{dims} components can't be cut into {parts} equal parts")
    vectors = vectors.drop(*(c for c in (codes, distances) if c not in (vector, order)))
    own = [c for c in vectors.columns if c != vector]
    whole, code, away = (free_name(own, name) for name in ("whole", "code", "away"))
    start = first_vectors(vectors, entries, F.col(order), vector, dims, scale)
    books = start.reshape(len(start), parts, dims // parts).transpose(1, 0, 2)
    zeros = F.array_repeat(F.lit(0).cast("long"), parts)
    with successive_tables(vectors.sparkSession, "vector-codes") as keep:
        # All entries count as moved at first, so codes and distances may be anything.
        state = whole_vectors(vectors, vector, dims, scale, whole).withColumns({code: zeros, away: zeros})
        moved = np.ones(books.shape[:2], bool)
        for _ in range(rounds):
            state = keep(_reassigned(state, books, moved))
            after = _means(state.select(whole, code), books)
            moved = (after != books).any(axis=2)
            if not moved.any():
                break
            books = after
        state = _reassigned(state, books, moved) if moved.any() else state
        return stored(state.select(*own, F.col(code).alias(codes), F.col(away).alias(distances)), "vector-codes"), books


def _reassigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state``, whose last three columns are components, codes and distances, after entries moved."""
    parts, _, width = books.shape
    shared = state.sparkSession.sparkContext.broadcast((books, moved))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            rows = matrix(batch.column(batch.num_columns - 3), parts * width)
            code, away = (matrix(batch.column(batch.num_columns - k), parts).copy() for k in (2, 1))
            for p in range(parts):
                code[:, p], away[:, p] = reassign(
                    rows[:, p * width : (p + 1) * width], code[:, p], away[:, p], books[p], moved[p])
            yield with_columns(batch.select(range(batch.num_columns - 2)), [list_column(code), list_column(away)])

    numbers = [StructField(name, ArrayType(LongType())) for name in state.columns[-2:]]
    return state.mapInArrow(run, StructType([*state.schema.fields[:-2], *numbers]))


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks of the floored means of each entry's parts; entries without parts stay.

    Tasks add up their parts; only the sums, as many as the codebooks have numbers, meet.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), parts * width).reshape(-1, width)
            slot = (matrix(batch.column(1), parts) + np.arange(parts) * entries).ravel()
            if len(rows):
                order = np.argsort(slot, kind="stable")
                found, first = np.unique(slot[order], return_index=True)
                total[found, :-1] += np.add.reduceat(rows[order], first)
                total[found, -1] += np.diff(np.r_[first, len(slot)])
        slot, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (slot, place, total[slot, place]))], names=["slot", "place", "total"])

    partial = assigned.mapInArrow(run, "slot long, place long, total long")
    sums = partial.groupBy("slot", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = np.zeros((parts * entries, width + 1), dtype=object)
    for slot, place, value in sums.collect():
        total[slot, place] = int(value)
    old = books.reshape(-1, width)
    means = [row[:-1] // row[-1] if row[-1] else before for row, before in zip(total, old, strict=True)]
    return np.array(means, np.int64).reshape(books.shape)


def restored(codes: np.ndarray, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vectors that codes (a row each) stand for, with components of the original size."""
    return books[np.arange(len(books)), codes].reshape(len(codes), books.shape[0] * books.shape[2]) / scale
