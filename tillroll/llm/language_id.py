"""Language identification by how briefly each language's model can encode a text.

For every language, a tree of byte contexts, up to three bytes deep, counts which
byte follows.  A byte is coded in the longest context known.  One never seen there
costs an escape, with a probability of q / (n + q) after n bytes of q kinds, and
is then coded in the next shorter context, at last as one of 256 equal bytes
(prediction by partial matching; no exclusions).  The counts are frozen after
training, so a text's code length is exact and the same on every machine.

All costs are worked out ahead in one table, so that a task looks up each byte of
a text once for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

DEPTH = 3
# Bounds of the training sample and of the model.
DOCS_PER_LANGUAGE = 1500
MOST_CONTEXTS = 20_000
SLICE_BYTES = 1 << 18
UNKNOWN = "und"


def _bytes_of(text: str) -> np.ndarray:
    """The lower-cased text in UTF-8 behind as many zeros as a context is deep."""
    return np.frombuffer(bytes(DEPTH) + text.lower().encode("utf-8", "replace"), np.uint8)


def _grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ones before it, the last one lowest, as one number."""
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        grams = grams << 8 | data[k : len(data) - DEPTH + k]
    return grams


@dataclass
class LanguageModel:
    """Code lengths in bits by context and byte, a column per language.

    ``symbols`` numbers the 256 byte values, 0 for those never seen.  ``contexts``
    gives, for any three symbols, the row block of the longest context known.
    """

    languages: list[str]
    symbols: np.ndarray
    contexts: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's model needs for the text."""
        data = self.symbols[_bytes_of(text)]
        size, total = int(self.symbols.max()) + 1, np.zeros(len(self.languages))
        for start in range(0, len(data) - DEPTH, SLICE_BYTES):
            part = data[start : start + SLICE_BYTES + DEPTH]
            context = (part[:-3] * size + part[1:-2]) * size + part[2:-1]
            total += self.bits[self.contexts[context] * size + part[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, all being equally likely beforehand."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def build(languages: list[str], grams: np.ndarray, language: np.ndarray, counts: np.ndarray,
          most_contexts: int = MOST_CONTEXTS) -> LanguageModel:
    """Work out all code lengths from counted grams (of any order) and the number of each one's language."""
    parts = np.stack([grams >> 8 * (DEPTH - k) & 255 for k in range(DEPTH + 1)])
    seen = np.unique(parts[-1])
    symbols = np.zeros(256, np.int64)
    # Zero bytes stand for the start of a text in contexts, so they need a number as well.
    seen = np.union1d(seen, [0])
    symbols[seen] = np.arange(1, len(seen) + 1)
    size, parts = len(seen) + 1, symbols[parts]

    def escape(count):
        kinds, total = (count > 0).sum(axis=1, keepdims=True), count.sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(total > 0, -np.log2(kinds / (total + kinds)), 0), -np.log2(count / (total + kinds))

    def coded(context_rows, n_rows, shorter):
        """Bits for each context, byte and language, given those of the contexts one byte shorter."""
        count = np.zeros((n_rows, size, len(languages)))
        inside = context_rows >= 0
        np.add.at(count, (context_rows[inside], parts[-1][inside], language[inside]), counts[inside])
        cost_of_escape, own = escape(count)
        return np.where(count > 0, own, cost_of_escape + shorter).astype(np.float32)

    blocks = [coded(np.zeros(len(grams), np.int64), 1, np.full((1, size, len(languages)), 8.0))]
    lookup = np.zeros(1, np.int64)
    used = 1
    # The most frequent contexts of two and three bytes stay; one as frequent as the last to go, goes too.
    long_totals = []
    codes = [np.zeros(len(grams), np.int64)]
    for k in range(1, DEPTH + 1):
        codes.append(codes[-1] + parts[DEPTH - k] * size ** (k - 1))
        if k > 1:
            long_totals.append(np.bincount(np.unique(codes[k], return_inverse=True)[1], weights=counts))
    totals = np.sort(np.concatenate(long_totals))[::-1]
    least = totals[most_contexts] if len(totals) > most_contexts else 0
    for k in range(1, DEPTH + 1):
        distinct, place = np.unique(codes[k], return_inverse=True)
        kept = np.bincount(place, weights=counts, minlength=len(distinct)) > (least if k > 1 else 0)
        row = np.where(kept, np.cumsum(kept) - 1, -1)
        # Any context starts out as the one without its first byte.
        shorter = lookup[distinct[kept] % size ** (k - 1)]
        blocks.append(coded(row[place], int(kept.sum()), np.concatenate(blocks)[shorter]))
        lookup = np.tile(lookup, size)
        lookup[distinct[kept]] = used + row[kept]
        used += int(kept.sum())
    return LanguageModel(languages, symbols, lookup.astype(np.int32), np.concatenate(blocks).reshape(-1, len(languages)))


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, most_contexts: int = MOST_CONTEXTS) -> LanguageModel:
    """Fit a model on ``docs`` (doc_id, text, lang); rows without a language or an id are left out.

    Of a language with more than ``docs_per_language`` documents about that many are
    used, chosen by a hash of their ids.  Tasks count; the driver gets distinct runs
    of four bytes.
    """
    known = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang", "text")
    # One row per language, all of which the model holds anyway.
    share = known.groupBy(F.col("lang").alias("of")).agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    sample = known.join(F.broadcast(share), F.col("lang") == F.col("of")).where((place < F.col("share")) & F.col("text").isNotNull())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = np.unique(np.concatenate([_grams(_bytes_of(x)) for x in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counted = sample.select("lang", "text").mapInPandas(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    number = counted["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    return build(languages, counted["gram"].to_numpy(), number, counted["n"].to_numpy(), most_contexts)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
             probability: str = "score") -> DataFrame:
    """Add each text's language and the probability given to it.

    Null texts and those without a letter get ``und`` and 0.  All other columns stay.
    """
    kept = docs.drop(language, probability)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(x if isinstance(x, str) else None) for x in batch[text]]
            yield batch.assign(**{language: [x for x, _ in found], probability: [p for _, p in found]})

    return kept.mapInPandas(run, StructType([
        *kept.schema.fields, StructField(language, StringType()), StructField(probability, DoubleType())]))
