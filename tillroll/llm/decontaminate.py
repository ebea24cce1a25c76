"""Find benchmark questions and answers inside documents with an Aho-Corasick automaton.

Texts are compared as words: A-Z in lower case, and every other ASCII character
that is no letter or digit separates words.  A window, a run of ``window_words``
words of a benchmark item, counts wherever it occurs; an item of fewer words
counts as a whole.

Patterns for all windows would take ten times the benchmark's text, so one
automaton holds short pieces instead, spaced so that every window contains one.
A document passes through it once.  Around each piece found, the document's words
are compared with the item's, which tells exactly which windows occur.  Their
places are mapped back to code points of the original text.

The benchmark goes to every task, so its size is checked: the automaton and what
belongs to it take some ten times its text.  A benchmark beyond ``block_bytes`` is
dealt into blocks, and the documents pass through one block after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillroll.llm.tables import stored
from tillroll.llm.words import folded_words

WINDOW_WORDS = 10
BLOCK_BYTES = 24_000_000
# Comparisons around pieces that are made at once.
PAIRS_AT_ONCE = 100_000

# Words: digits, letters and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("hit_words", ArrayType(LongType())),
    StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
])

# Stands between items, so that no comparison runs on from one into the next; 0 is a word of no item.
_BORDER = -1


class Matcher:
    """The windows of some benchmark items, ready to be found in texts."""

    def __init__(self, items: tuple[tuple[str | None, str | None], ...], window_words: int) -> None:
        self.window, self.piece = window_words, (window_words + 1) // 2
        self.reach = window_words - self.piece
        self.ids = [item for item, _ in items]
        self.numbers: dict[bytes, int] = {}
        border = np.full(max(window_words, 1), _BORDER, np.int32)
        parts, starts, sizes, at = [border], [], [], len(border)
        for _, text in items:
            words = folded_words(text)
            parts += [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int32), border]
            starts.append(at)
            sizes.append(len(words))
            at += len(words) + len(border)
        self.words, self.starts = np.concatenate(parts), np.array(starts, np.int64)
        # A word is written as two characters from two alphabets, which keeps the automaton's nodes small.
        self.base = int(len(self.numbers) ** 0.5) + 1
        self.short = np.array(sizes, np.int64) < window_words
        self._index(starts, sizes)

    def _written(self, words: np.ndarray) -> str:
        return np.stack([words // self.base, self.base + words % self.base], axis=-1).astype("<u4").tobytes().decode("utf-32-le")

    def _index(self, starts: list[int], sizes: list[int]) -> None:
        """Put the pieces into the automaton and note where each one stands."""
        self.automaton, lengths, pattern, place = ahocorasick.Automaton(), [], [], []
        for start, size in zip(starts, sizes, strict=True):
            length = size if size < self.window else self.piece
            written = self._written(self.words[start : start + size])
            for offset in range(0, size - length + 1, self.reach + 1) if size else ():
                key = written[2 * offset : 2 * (offset + length)]
                number = self.automaton.get(key, len(lengths))
                if number == len(lengths):
                    self.automaton.add_word(key, number)
                    lengths.append(length)
                pattern.append(number)
                place.append(start + offset)
        self.automaton.make_automaton()
        order = np.argsort(np.array(pattern, np.int64), kind="stable")
        self.lengths, self.places = np.array(lengths, np.int64), np.array(place, np.int64)[order]
        self.first = np.r_[0, np.cumsum(np.bincount(np.array(pattern, np.int64), minlength=len(lengths)))]

    def scan(self, text: str | None) -> tuple[int, list[int], set]:
        """Word count, positions of words inside windows, and the ids of the items that hold these."""
        found = folded_words(text)
        n = len(found)
        if not n or not len(self.automaton):
            return n, [], set()
        words = np.array([self.numbers.get(w, 0) for w in found], np.int32)
        matches = np.array(list(self.automaton.iter(self._written(words))), np.int64).reshape(-1, 2)
        if not len(matches):
            return n, [], set()
        start = (matches[:, 0] + 1) // 2 - self.lengths[matches[:, 1]]
        padded = np.r_[np.zeros(self.reach, np.int32), words, np.zeros(self.reach, np.int32)]
        many = self.first[matches[:, 1] + 1] - self.first[matches[:, 1]]
        cuts = np.flatnonzero(np.diff(np.cumsum(many) // PAIRS_AT_ONCE)) + 1
        change, items = np.zeros(n + 1, np.int64), set()
        for chosen in np.split(np.arange(len(matches)), cuts):
            # Each piece found, with each of its places in the benchmark.
            row = np.repeat(chosen, many[chosen])
            nth = np.arange(len(row)) - np.repeat(np.cumsum(many[chosen]) - many[chosen], many[chosen])
            place = self.places[self.first[matches[row, 1]] + nth]
            item = np.searchsorted(self.starts, place, side="right") - 1
            left, right = self._extended(padded, start[row], place)
            whole = self.short[item]
            left, right = np.where(whole, 0, left), np.where(whole, self.lengths[matches[row, 1]], self.piece + right)
            inside = whole | (left + right >= self.window)
            np.add.at(change, start[row][inside] - left[inside], 1)
            np.add.at(change, start[row][inside] + right[inside], -1)
            items |= {self.ids[i] for i in np.unique(item[inside])}
        return n, np.flatnonzero(np.cumsum(change)[:-1]).tolist(), items

    def _extended(self, padded: np.ndarray, start: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before and after a piece are equal in the text and the item, up to ``reach`` each."""
        steps = np.arange(1, self.reach + 1)
        before = padded[start[:, None] + self.reach - steps] == self.words[place[:, None] - steps]
        last = self.piece - 1
        # A piece at the end of a text may be a shorter item, whose comparison isn't used.
        after_text = np.minimum(start[:, None] + self.reach + last + steps, len(padded) - 1)
        after = padded[after_text] == self.words[np.minimum(place[:, None] + last + steps, len(self.words) - 1)]
        return (np.logical_and.accumulate(side, axis=1).sum(axis=1) for side in (before, after))


@lru_cache(maxsize=1)
def _matcher(items: tuple[tuple[str | None, str | None], ...], window_words: int) -> Matcher:
    return Matcher(items, window_words)


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", output: str = "found", window_words: int = WINDOW_WORDS,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add a struct ``output``: n_words, hit_words, items and spans.

    ``hit_words`` are the positions of words inside any matching window, and
    ``items`` the sorted ids, as text, of the items matched.  ``spans`` tells where
    each run of such words starts and ends (exclusive) in the text, in code points.
    Null texts, on either side, have no words and match nothing.  A matching item
    without an id marks its words but isn't listed.  Repeated items count once.
    """
    texts = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where(
        "text is not null").distinct()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    found = docs.drop(output)
    schema = StructType([*found.schema.fields, StructField(output, FOUND)])
    for block in range(blocks):
        of_block = texts if blocks == 1 else texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        items = tuple(sorted(((r.item, r.text) for r in of_block.collect()), key=str))
        shared = docs.sparkSession.sparkContext.broadcast(items)
        found = found.mapInPandas(_finder(shared, text, output, window_words), schema)
        if block < blocks - 1:
            # One pass at a time, so that no task holds two blocks.
            found = stored(found, "benchmark-block")
            shared.destroy()
    return found


def _finder(shared, text: str, output: str, window_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _matcher(shared.value, window_words)
        for batch in batches:
            # What earlier blocks found, if any, is added to.
            before = batch[output] if output in batch else [None] * len(batch)
            results = []
            for value, old in zip(batch[text], before, strict=True):
                n_words, hits, items = matcher.scan(value)
                items.discard(None)
                if old is not None:
                    hits, items = sorted({*hits, *old["hit_words"]}), items | {*old["items"]}
                spans = [{"start": a, "end": b} for a, b in original_spans(value, hits)] if hits else []
                results.append({"n_words": n_words, "hit_words": hits, "items": sorted(items), "spans": spans})
            yield batch.assign(**{output: results})

    return run


def original_spans(text: str, hit_words: list[int]) -> list[tuple[int, int]]:
    """Start and end (exclusive), in code points of the original text, of each run of hit words."""
    wanted, spans, last = set(hit_words), [], None
    for i, word in enumerate(WORD.finditer(text)):
        if i in wanted:
            if last == i - 1:
                spans[-1] = (spans[-1][0], word.end())
            else:
                spans.append(word.span())
            last = i
    return spans


def is_contaminated(found: str = "found") -> Column:
    return F.size(f"{found}.hit_words") > 0


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return find_items(docs, benchmark, output="benchmark_found", **options).where(
        ~is_contaminated("benchmark_found")).select(*docs.columns)
