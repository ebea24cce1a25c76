"""Toxicity scores learnt from confirmed toxic examples and unlabelled texts.

Confirmed clean texts aren't needed.  An unlabelled text is toxic with the class
prior's probability, so the risk of calling unlabelled texts clean, less the
prior's share of calling toxic ones clean, estimates the risk on clean texts.
That estimate can't truly be negative; a step that would push it below zero, and
so fit single examples, is undone instead (non-negative positive-unlabelled
learning).

Features are words and word beginnings that occur at least 1, 2, 4 or 8 times.
Those that set toxic texts apart from the rest most clearly are chosen by Spark;
a logistic model over them is fitted in numpy and scores texts inside tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.llm.tables import stored
from tillroll.llm.words import folded_words

# Bounds of the training sample, in documents.
MOST_TOXIC, MOST_UNLABELLED = 4000, 8000
MOST_FEATURES = 1500
LEVELS = (1, 2, 4, 8)
BEGINNINGS = (5, 6, 7)


def _parts(word: bytes) -> list[bytes]:
    letters = word.decode("utf-8", "replace")
    return [word] + [letters[:k].encode() + b"*" for k in BEGINNINGS if len(letters) > k]


def feature_counts(text: str | None) -> Counter:
    """How often each word and each beginning of a longer word occurs."""
    counts: Counter = Counter()
    for word, n in Counter(folded_words(text.lower() if text else None)).items():
        for part in _parts(word):
            counts[part] += n
    return counts


@dataclass
class ToxicityModel:
    """Weights by feature (word or beginning, and least count), and a bias."""

    weights: dict[bytes, list[tuple[int, float]]]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of being toxic; null and empty texts get that of a text without any feature."""
        counts: Counter = Counter()
        for word, n in Counter(folded_words(text.lower() if text else None)).items():
            for part in _parts(word):
                if part in self.weights:
                    counts[part] += n
        total = self.bias + sum(w for part, n in counts.items() for level, w in self.weights[part] if n >= level)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05,
                decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model by non-negative positive-unlabelled learning.

    Both inputs hold a row of 0 and 1 per text, as floats.  ``prior`` is the share
    of toxic texts among the unlabelled.
    """
    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def slopes(errors, x):
        """Mean slope per feature and, last, of the bias."""
        return np.append(errors @ x, errors.sum()) / len(x)

    w = np.zeros(toxic.shape[1] + 1, np.float32)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = toxic @ w[:-1] + w[-1], unlabelled @ w[:-1] + w[-1]
        on_clean = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean_slope = slopes(sigmoid(zu), unlabelled) - prior * slopes(sigmoid(zp), toxic)
        toxic_slope = prior * slopes(sigmoid(zp) - 1, toxic)
        slope = toxic_slope + clean_slope if on_clean >= 0 else -clean_slope
        slope[:-1] += decay * w[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float, most_toxic: int = MOST_TOXIC,
          most_unlabelled: int = MOST_UNLABELLED) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text), of which ``toxic_ids`` (doc_id) are confirmed toxic.

    At most ``most_toxic`` confirmed and ``most_unlabelled`` other documents are
    used, chosen by a hash of their ids.  Rows without an id aren't used.
    Without any toxic example, every text scores the prior.
    """
    def some(ids: DataFrame, most: int) -> DataFrame:
        return ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    chosen = some(toxic_ids, most_toxic).withColumn("toxic", F.lit(1)).unionByName(
        some(docs, most_unlabelled).withColumn("toxic", F.lit(0)))
    # Bounded by the two limits above.
    sample = stored(docs.join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    bias = float(np.log(prior / (1 - prior)))
    if not n_toxic or not n_other:
        return ToxicityModel({}, bias)
    features = _telling_features(sample, n_toxic, n_other)
    if not features:
        return ToxicityModel({}, bias)
    rows = _present(sample, features).toPandas()

    def matrix(toxic: int) -> np.ndarray:
        present = rows.loc[rows["toxic"] == toxic, "features"]
        filled = np.zeros((len(present), len(features)), np.float32)
        for i, found in enumerate(present):
            filled[i, found] = 1
        return filled

    weights, bias = fit_weights(matrix(1), matrix(0), prior)
    by_part: dict[bytes, list[tuple[int, float]]] = {}
    for (part, level), weight in zip(features, weights, strict=True):
        by_part.setdefault(part, []).append((level, float(weight)))
    return ToxicityModel(by_part, bias)


def _telling_features(sample: DataFrame, n_toxic: int, n_other: int) -> list[tuple[bytes, int]]:
    """Features in clearly more toxic than other texts, the clearest first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                texts[toxic].update((part, level) for part, n in feature_counts(text).items() for level in LEVELS if n >= level)
            keys = list(texts[0] | texts[1])
            yield pd.DataFrame({
                "part": [part for part, _ in keys], "level": [level for _, level in keys],
                "in_toxic": [texts[1][k] for k in keys], "in_other": [texts[0][k] for k in keys]})

    counted = sample.mapInPandas(run, "part binary, level int, in_toxic long, in_other long").groupBy("part", "level").agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
    share, other = F.col("in_toxic") / n_toxic, F.col("in_other") / n_other
    pooled = (F.col("in_toxic") + F.col("in_other") + 1) / (n_toxic + n_other + 2)
    clearness = (share - other) / F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other))
    best = counted.where("in_toxic >= 3").withColumn("clearness", clearness).where("clearness > 4").orderBy(
        F.desc("clearness"), "part", "level").limit(MOST_FEATURES)
    return [(bytes(r.part), r.level) for r in best.collect()]


def _present(sample: DataFrame, features: list[tuple[bytes, int]]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                counts = feature_counts(text)
                found.append([i for i, (part, level) in enumerate(features) if counts.get(part, 0) >= level])
            yield pd.DataFrame({"toxic": batch["toxic"], "features": found})

    return sample.mapInPandas(run, "toxic int, features array<int>")


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add each text's probability of being toxic.  All columns stay; ``output`` replaces a column of that name."""
    kept = docs.drop(output)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{output: [shared.value.score(x if isinstance(x, str) else None) for x in batch[text]]})

    return kept.mapInPandas(run, StructType([*kept.schema.fields, StructField(output, DoubleType())]))
