"""Benchmark windows in documents, against a search of every window in every text."""

import random

import pytest

from tillroll.llm import decontaminate

WORDS = ["alpha", "Beta", "été", "x1", "9", "漢", "ALPHA", "b"]


def brute_force(docs, items, size):
    def words(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return decontaminate.WORD.findall(lowered)

    result = {}
    for doc, text in docs:
        own, hits, ids = words(text), set(), set()
        for item, question in items:
            q = words(question)
            k = min(size, len(q))
            for i in range(len(q) - k + 1 if k else 0):
                for j in range(len(own) - k + 1):
                    if own[j : j + k] == q[i : i + k]:
                        hits |= set(range(j, j + k))
                        ids.add(str(item))
        result[doc] = (len(own), sorted(hits), sorted(ids))
    return result


def made_up(pick, n):
    return "".join(pick.choice(WORDS) + pick.choice([" ", ", ", "--", "\n"]) for _ in range(n))


def check(spark, docs, items, **options):
    found = decontaminate.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        window_words=3, **options)
    got = {r.doc_id: (r.found.n_words, r.found.hit_words, r.found.items) for r in found.collect()}
    assert got == brute_force(docs, items, 3)


def test_equals_a_search_of_all_windows_in_one_block_and_in_several(spark):
    pick = random.Random(3)
    docs = [(i, made_up(pick, pick.choice([0, 2, 12, 60]))) for i in range(40)] + [(90, None), (91, "")]
    items = [(i, made_up(pick, pick.choice([1, 2, 3, 5]))) for i in range(12)] + [(50, None), (51, "?!"), (3, "alpha beta été")]
    check(spark, docs, items)
    check(spark, docs, items, block_bytes=40)


@pytest.mark.parametrize("window", [1, 2, 4, 5, 10])
def test_windows_of_any_length(monkeypatch, window):
    monkeypatch.setattr(decontaminate, "PAIRS_AT_ONCE", 7)
    pick = random.Random(window)
    items = [(i, made_up(pick, pick.choice([1, 3, 9, 10, 11, 25]))) for i in range(30)]
    matcher = decontaminate.Matcher(tuple(items), window)
    for i in range(150):
        # Made up: pieces of items, so that windows of every length occur, cut short and at both ends.
        parts = [decontaminate.WORD.findall(pick.choice(items)[1]) for _ in range(pick.choice([1, 2, 4]))]
        text = " ".join(w for p in parts for a in [pick.randrange(len(p))] for w in p[a : a + pick.choice([1, 4, 9, 10, 12, 30])])
        n, hits, ids = matcher.scan(text)
        assert (n, hits, sorted(map(str, ids))) == brute_force([(i, text)], items, window)[i]


def test_empty_tables(spark):
    check(spark, [], [(1, "a b c")])
    check(spark, [(1, "a b c")], [])


def test_spans_lie_in_the_original_text():
    text = "Éa — One, TWO three.  four"
    spans = decontaminate.original_spans(text, [2, 3, 5])
    assert [text[a:b] for a, b in spans] == ["One, TWO", "four"]
    assert decontaminate.WORD.findall("éa — one") == ["éa", "—", "one"]


def test_clean_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "one two three four", "k"), (2, "one two", None)], "doc_id long, text string, found string")
    items = spark.createDataFrame([("q", "One two three")], "item_id string, text string")
    kept = decontaminate.without_contaminated(docs, items, window_words=3).collect()
    assert [tuple(r) for r in kept] == [(2, "one two", None)]


def test_results_tell_where_in_the_original_text(spark):
    text = "Well: ONE -- two, Three! And one two three."
    docs = spark.createDataFrame([(1, text), (2, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "One two three")], "item_id string, text string")
    found = {r.doc_id: [text[s.start : s.end] for s in r.found.spans] for r in decontaminate.find_items(docs, items, window_words=3).collect()}
    assert found == {1: ["ONE -- two, Three", "one two three"], 2: []}
