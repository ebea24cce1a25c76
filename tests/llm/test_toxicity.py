"""Toxicity learnt from toxic and unlabelled texts, checked on held-out texts.  The insults are made up."""

import math
import random

import numpy as np

from tillroll.llm import toxicity


def made_up(pick, toxic):
    words = [pick.choice("bcdfg") + pick.choice("aeiou") + str(pick.randrange(40)) for _ in range(pick.choice([15, 60, 200]))]
    if toxic:
        for _ in range(4):
            words[pick.randrange(len(words))] = pick.choice(["grumblehead", "Stinkwit", "grumbletoes", "bogface"])
    return " ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    pick = random.Random(4)
    known = [(i, made_up(pick, i % 5 == 0), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame(
        [(i, text) for i, text, _ in known] + [(None, "grumblehead"), (700, None)], "doc_id long, text string")
    # Only half of the toxic texts are confirmed.
    confirmed = spark.createDataFrame([(i,) for i, _, toxic in known if toxic and i % 2] + [(700,), (None,)], "doc_id long")
    model = toxicity.train(docs, confirmed, prior=0.2)
    fresh = [(i, made_up(pick, i % 5 == 0), "x") for i in range(300)] + [(1000, None, "x"), (1005, "", "x")]
    found = {r.doc_id: r.toxicity for r in toxicity.score(
        spark.createDataFrame(fresh, "doc_id long, text string, TOXICITY string"), model).collect()}
    assert sum((found[i] >= 0.3) == (i % 5 == 0) for i in range(300)) >= 290
    assert 0 <= found[1000] == found[1005] < 0.3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert abs(toxicity.train(docs, docs.limit(0), prior=0.1).score("a text") - 0.1) < 1e-6


def test_weights_lower_the_risk_of_the_definition():
    rng = np.random.default_rng(3)
    prior, clean = 0.3, rng.random((140, 4)) < [0.1, 0.2, 0.5, 0.5]
    toxic, hidden = (rng.random((n, 4)) < [0.8, 0.6, 0.5, 0.5] for n in (80, 60))
    unlabelled = np.concatenate([clean, hidden])

    def risk(weights, bias):
        """Non-negative risk: toxic texts called clean, and unlabelled ones called toxic less the toxic among them."""
        def mean_loss(rows, sign):
            return sum(math.log1p(math.exp(-sign * (sum(w for w, x in zip(weights, row) if x) + bias))) for row in rows) / len(rows)

        return prior * mean_loss(toxic, 1) + max(0.0, mean_loss(unlabelled, -1) - prior * mean_loss(toxic, -1))

    weights, bias = toxicity.fit_weights(toxic.astype(np.float32), unlabelled.astype(np.float32), prior, decay=0.0)
    best = risk(weights, bias)
    assert best < risk([0] * 4, math.log(prior / (1 - prior))) - 0.05
    # No small step in any direction gets lower.
    for _ in range(40):
        step = rng.normal(size=5) * 0.3
        assert risk(weights + step[:4], bias + step[4]) > best - 1e-3
