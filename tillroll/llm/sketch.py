"""Count-min sketches over hashes in texts, merged into bits that tell what may occur more than once.

A sketch counts hashes in two rows of cells and can overestimate a count but never
underestimate it.  Only "once" and "more often" matter here, so a cell takes two
bits while sketches are merged and one bit in the result: 64 MB in all, however
large the corpus, so it may be sent to every task.  A fuller sketch holds more
single hashes for repeated ones, and never the other way round.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Count-min rows, cells in each, and cells in a slice, as powers of two.
ROWS, CELL_BITS, SLICE_BITS = 2, 28, 22
# A task sends its sketch on after so many hashes, which bounds its memory.
HASHES_PER_SKETCH = 8_000_000


def _cells(hashes: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    return (hashes >> np.uint64((64 - cell_bits) if row else 0)).astype(np.uint32) & np.uint32((1 << cell_bits) - 1)


def _as_gaps(cells: np.ndarray) -> bytes:
    """Sorted distinct cells as the gaps between them, a byte each; 255 stands for "and on"."""
    gaps = np.diff(cells.astype(np.int64), prepend=0)
    coded = np.full((gaps // 255 + 1).sum(), 255, np.uint8)
    coded[np.cumsum(gaps // 255 + 1) - 1] = gaps % 255
    return zlib.compress(coded.tobytes(), 1)


def _as_bits(gaps: bytes, size: int) -> np.ndarray:
    coded = np.frombuffer(zlib.decompress(gaps), np.uint8)
    marks = np.zeros(size, bool)
    marks[np.cumsum(coded, dtype=np.int64)[coded < 255]] = True
    return np.packbits(marks)


def repeated_cells(texts: DataFrame, hashes_of: Callable[[str | None], np.ndarray], cell_bits: int = CELL_BITS) -> list[np.ndarray]:
    """For each row of the sketch over ``texts`` (text), a bit per cell: set if it counted two hashes or more.

    ``hashes_of`` gives a text's distinct hashes, so what repeats within one text counts once.
    """
    slice_bits = min(SLICE_BITS, cell_bits)
    size, slices = 1 << slice_bits, 1 << cell_bits - slice_bits

    def sketch(hashes: list[np.ndarray]) -> pd.DataFrame:
        joined, parts = np.concatenate(hashes), []
        for row in range(ROWS):
            cells = np.sort(_cells(joined, row, cell_bits))
            edges = np.searchsorted(cells, np.arange(slices + 1, dtype=np.int64) << slice_bits)
            for k in range(slices):
                inside = cells[edges[k] : edges[k + 1]] & np.uint32(size - 1)
                if len(inside):
                    again = inside[1:][inside[1:] == inside[:-1]]
                    parts.append((row * slices + k, _as_gaps(np.unique(inside)), _as_gaps(np.unique(again))))
        return pd.DataFrame(parts, columns=["part", "once", "often"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            for text in batch["text"]:
                hashes = hashes_of(text)
                held.append(hashes)
                n += len(hashes)
                if n >= HASHES_PER_SKETCH:
                    yield sketch(held)
                    held, n = [], 0
        if n:
            yield sketch(held)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, once, often in batch.itertuples(index=False):
                once, often = _as_bits(once, size), _as_bits(often, size)
                if part in merged:
                    seen, seen_often = merged[part]
                    once, often = seen | once, seen_often | often | (seen & once)
                merged[part] = once, often
        for part, (_, often) in merged.items():
            yield pd.DataFrame({"part": [part], "often": [zlib.compress(often.tobytes(), 1)]})

    merged = texts.mapInPandas(count, "part int, once binary, often binary").repartition("part").mapInPandas(
        merge, "part int, often binary")
    bits = np.zeros((ROWS * slices, size // 8), np.uint8)
    for part, often in merged.toLocalIterator():
        bits[part] = np.frombuffer(zlib.decompress(often), np.uint8)
    return list(bits.reshape(ROWS, -1))


def may_repeat(hashes: np.ndarray, bits: list[np.ndarray], cell_bits: int = CELL_BITS) -> np.ndarray:
    """Which hashes may occur in more than one text; false only where that's certain."""
    found = np.arange(len(hashes))
    for row, marks in enumerate(bits):
        # Looking up cells costs most, so what one row rules out isn't looked up in the next.
        cells = _cells(hashes[found], row, cell_bits)
        found = found[(marks[cells >> np.uint32(3)] >> (7 - (cells & np.uint32(7))).astype(np.uint8) & 1).astype(bool)]
    result = np.zeros(len(hashes), bool)
    result[found] = True
    return result
