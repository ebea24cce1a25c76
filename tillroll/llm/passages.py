"""Remove passages that an earlier document already holds, found by a count-min prefilter.

A window is a run of 13 words.  The first pass counts windows in count-min
sketches, one per task, and merges them.  A sketch may overestimate how often a
window occurs but never underestimates it.  The second pass groups exactly only
the windows estimated to occur twice or more, so none that repeats is lost.

A fuller sketch lets more single windows through, which the exact pass then drops.
Before that pass, each batch of texts settles its own repeats: of a window it
holds often, only the earliest document's goes on, so a passage found in a third
of all documents doesn't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.llm.sketch import CELL_BITS, may_repeat, repeated_cells
from tillroll.llm.tables import free_name
from tillroll.llm.words import combined, mixed, plain_words

WINDOW_WORDS = 13
BUCKETS_PER_PARTITION = 8
_MULTIPLIERS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_LAST = np.iinfo(np.int64).max


def _word_hashes(text: str | None) -> np.ndarray:
    """Two independent hashes per word, a row each."""
    digests = b"".join(map(xxhash.xxh3_128_digest, plain_words(text)))
    return np.ascontiguousarray(np.frombuffer(digests, np.uint64).reshape(-1, 2).T)


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts in one document; both inputs sorted."""
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)])
    return first, np.diff(np.r_[first, len(doc)])


def _candidates(batch: pd.DataFrame, bits: list[np.ndarray], window_words: int, cell_bits: int, buckets: int) -> pd.DataFrame:
    """Windows of a batch that may repeat elsewhere (n = 0), and runs of n windows found to repeat within it.

    A row holds all of one bucket as arrays, which take half the space of single rows.
    """
    one, two, doc, start = [], [], [], []
    for i, text in enumerate(batch["text"]):
        hashes, others = _word_hashes(text)
        windows = combined(hashes, window_words, _MULTIPLIERS[0])
        places = np.flatnonzero(may_repeat(windows, bits, cell_bits))
        one.append(windows[places])
        two.append(combined(others, window_words, _MULTIPLIERS[1])[places])
        doc.append(np.full(len(places), i))
        start.append(places)
    one, two, doc, start = map(np.concatenate, (one, two, doc, start))
    ids, keys = batch["doc_id"].to_numpy(np.int64), batch["text_key"].to_numpy(np.int32)
    order = np.lexsort((ids[doc], two, one))
    one, two, doc, start = one[order], two[order], doc[order], start[order]
    heads = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])][: len(one)]
    earliest = ids[doc][np.maximum.accumulate(np.where(heads, np.arange(len(one)), 0))]
    known = ids[doc] > earliest
    again, at = doc[known], start[known]
    order = np.lexsort((at, again))
    again, at = again[order], at[order]
    first, length = _runs(again, at) if len(again) else (np.empty(0, np.int64),) * 2
    place = np.r_[doc[~known], again[first]]
    columns = {
        # Runs already known have no window to group by; their places spread them.
        "one": np.r_[one[~known], mixed((at[first] + (again[first] << 32)).view(np.uint64))].view(np.int64),
        "two": np.r_[two[~known], np.zeros(len(first), np.uint64)].astype(np.uint32).view(np.int32),
        "doc_id": ids[place], "text_key": keys[place], "start": np.r_[start[~known], at[first]].astype(np.int32),
        "n": np.r_[np.zeros((~known).sum(), np.int32), length.astype(np.int32)]}
    bucket = columns["one"] % buckets
    order = np.lexsort((columns["start"], place, bucket))
    found, edges = np.unique(bucket[order], return_index=True)
    return pd.DataFrame({"bucket": found} | {k: np.split(v[order], edges[1:]) if len(found) else [] for k, v in columns.items()})


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", output: str = "kept",
                   window_words: int = WINDOW_WORDS, cell_bits: int = CELL_BITS) -> DataFrame:
    """Add the struct ``output``: n_words, n_removed and text, the words that stay, joined by one space.

    Words are what stands between ASCII white space.  A word goes if any window
    over it also starts in a document with a smaller id; windows are judged on the
    input.  ``doc_id`` is a whole number; rows without one come after all others,
    and rows with equal ids don't affect each other.  Null texts have no words.
    """
    id_name, key_name, runs_name, lengths_name = (free_name(docs.columns, x) for x in ("order_id", "text_key", "runs", "lengths"))
    docs = docs.drop(output)
    keyed = docs.withColumns({
        id_name: F.coalesce(F.col(doc_id).cast("long"), F.lit(int(_LAST))), key_name: F.hash(F.col(text))})
    texts = keyed.select(F.col(id_name).alias("doc_id"), F.col(key_name).alias("text_key"), F.col(text).alias("text"))

    def windows_of(value: str | None) -> np.ndarray:
        return np.unique(combined(_word_hashes(value)[0], window_words, _MULTIPLIERS[0]))

    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(texts.select("text"), windows_of, cell_bits))

    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _candidates(batch, shared.value, window_words, cell_bits, buckets)

    columns = {"one": "long", "two": "int", "doc_id": "long", "text_key": "int", "start": "int", "n": "int"}
    packed = texts.mapInPandas(find, ", ".join(["bucket int", *(f"{k} array<{v}>" for k, v in columns.items())]))
    windows = packed.repartition("bucket").select("bucket", F.inline(F.arrays_zip(*columns)))
    # Dealt out by bucket already, so grouping moves nothing again.
    earliest = F.min("doc_id").over(Window.partitionBy("bucket", "one", "two"))
    repeats = windows.withColumn("earliest", earliest).where("n > 0 or doc_id > earliest")
    runs = repeats.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", F.greatest("n", F.lit(1)).alias("n"))).alias("r"))
    runs = runs.select(
        F.col("doc_id").alias(id_name), F.col("text_key").alias(key_name),
        F.col("r.start").alias(runs_name), F.col("r.n").alias(lengths_name))
    joined, own = keyed.join(runs, [id_name, key_name], "left"), docs.columns

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for value, starts, lengths in zip(batch[text], batch[runs_name], batch[lengths_name], strict=True):
                words = plain_words(value)
                stay = words if starts is None else _uncovered(words, starts, lengths, window_words)
                results.append({
                    "n_words": len(words), "n_removed": len(words) - len(stay), "text": b" ".join(stay).decode("utf-8")})
            yield batch[own].assign(**{output: results})

    kept = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])
    return joined.mapInPandas(cut, StructType([*docs.schema.fields, StructField(output, kept)]))


def _uncovered(words: list[bytes], starts: np.ndarray, lengths: np.ndarray, window_words: int) -> list[bytes]:
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths + window_words - 1, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
