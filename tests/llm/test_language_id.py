"""Language identification: code lengths against a plain definition, and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import language_id


def plain_code_length(training, text):
    """Bits for ``text`` by the definition, with a dictionary per context."""
    follows = defaultdict(Counter)
    for sample in training:
        data = b"\0\0\0" + sample.lower().encode()
        for i in range(3, len(data)):
            for k in range(4):
                follows[data[i - k : i]][data[i]] += 1
    data, bits = b"\0\0\0" + text.lower().encode(), 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            seen = follows.get(data[i - k : i])
            if seen and seen[data[i]]:
                bits -= math.log2(seen[data[i]] / (seen.total() + len(seen)))
                break
            if seen:
                bits -= math.log2(len(seen) / (seen.total() + len(seen)))
        else:
            bits += 8
    return bits


SYLLABLES = {"aa": ["ka", "to", "mi", "é"], "bb": ["sch", "ung", "to", "ei"], "cc": ["zza", "lo", "mi", "gn"]}


def made_up(pick, lang, words):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    return [(i, made_up(pick, lang := pick.choice(list(SYLLABLES)), pick.choice([4, 30])), lang) for i in range(150)]


def test_code_lengths_are_those_of_the_definition(spark, rows):
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    for text in ["kato mié", "SCHUNG 99 ei", "漢字 lo", "x"]:
        want = [plain_code_length([t for _, t, lang in rows if lang == x], text) for x in model.languages]
        assert np.allclose(model.code_lengths(text), want, rtol=1e-5)


def test_held_out_texts_and_odd_rows(spark, rows):
    docs = spark.createDataFrame([*rows, (900, "ka", None), (901, None, "aa"), (None, "ka", "bb")], "doc_id long, text string, lang string")
    model = language_id.train(docs, docs_per_language=20, most_contexts=40)
    pick = random.Random(8)
    fresh = [(i, made_up(pick, lang, 8), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    found = language_id.identify(spark.createDataFrame(fresh, "doc_id long, text string, score string"), model).collect()
    assert sum(r.lang_pred == fresh[r.doc_id][2] for r in found) >= 58
    assert all(0 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "n long, text string")
    assert [(r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()] == [("und", 0.0)] * 3


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.train(none).predict("some text") == ("und", 0.0)
