"""Near-duplicate groups against a comparison of all pairs, and BagMinHash against exact similarities."""

import random
from collections import Counter

import numpy as np

from tillroll.llm.bagminhash import signature
from tillroll.llm.near_duplicates import near_duplicate_groups, similarity, without_near_duplicates
from tillroll.llm.queries import near_duplicate_documents
from tillroll.llm.words import mixed


def shingles(text):
    words = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    size = min(5, len(words))
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else Counter()


def exact(a, b):
    x, y = shingles(a), shingles(b)
    return sum((x & y).values()) / sum((x | y).values()) if x and y else 0.0


def groups_by_all_pairs(texts):
    root = {i: i for i, _ in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in texts:
        for j, b in texts:
            if i < j and exact(a, b) >= 0.8:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in texts}


def made_up(pick, n):
    return [pick.choice("abcdefghij") + str(pick.randrange(60)) for _ in range(n)]


def corpus():
    pick = random.Random(11)
    texts = []
    for _ in range(12):
        words = made_up(pick, pick.choice([30, 120, 300]))
        for _ in range(pick.choice([1, 1, 4, 9])):
            texts.append(" ".join(words))
            # Each version changes the one before, so that the ends of a chain may differ by more.
            words = [w if pick.random() > 0.008 else "new" + str(pick.randrange(99)) for w in words]
    texts += ["Same, text!", "same text", None, None, "", "?!", "one", "line again and again here " * 40, "line again and again here " * 36]
    pick.shuffle(texts)
    return list(enumerate(texts))


def test_groups_are_those_of_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    want = groups_by_all_pairs(texts)
    assert {i: r.group_id for i, r in got.items()} == want
    assert all(r.kept == (i == want[i]) and r.group_size == list(want.values()).count(want[i]) for i, r in got.items())
    assert all(abs(similarity(a, b) - exact(a, b)) < 1e-9 for _, a in texts[:20] for _, b in texts[:20])


def test_all_that_is_told_of_a_document_follows_from_its_group(spark, tmp_path):
    words = made_up(random.Random(3), 90)
    texts = [(i, " ".join([*words[:-1], f"end{i}"])) for i in range(6)] + [(6, "other words stand here")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = near_duplicate_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    want = groups_by_all_pairs(texts)
    sizes = Counter(want.values())
    assert [r.asDict() for r in got] == [
        {"doc_id": i, "group_id": want[i], "group_size": sizes[want[i]], "kept": i == want[i]} for i, _ in texts]


def test_repeated_and_missing_ids_and_clashing_columns(spark):
    text = " ".join(made_up(random.Random(1), 40))
    rows = [(None, text, "a"), (4, text, "b"), (4, text, "b"), (None, None, "c"), (7, "other words stand here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, locator string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, [rows[1], rows[3], rows[4]]))
    assert without_near_duplicates(docs.limit(0)).collect() == []


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(5)
    elements = mixed(np.arange(400, dtype=np.uint64))
    for spread in (2, 9, 70):
        a, b = pick.integers(0, spread, 400), pick.integers(0, spread, 400)
        b[:250] = a[:250]
        want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        x, y = (signature(elements[w > 0], w[w > 0], 4096) for w in (a, b))
        assert abs((x == y).mean() - want) < 0.035
