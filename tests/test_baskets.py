"""Bundles and purchase sequences against counting every set and sequence in plain Python."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import lines_df, ts
from tillroll.operators import baskets
from tillroll.plans import planning


def bundles(rows, support):
    sold = {}
    for r in rows:
        if r.InvoiceNo is not None and (r.Quantity or 0) > 0:
            sold.setdefault(r.InvoiceNo, set()).add(r.StockCode)
    common = {code for code, n in Counter(c for s in sold.values() for c in s).items() if n / len(sold) >= support}
    found, size = {}, 3
    while more := {k: n for k, n in Counter(
            k for s in sold.values() for k in combinations(sorted(s & common), size)).items() if n / len(sold) >= support}:
        found, size = found | more, size + 1
    return {(" + ".join(k), len(k), n, n / len(sold)) for k, n in found.items()}


def sequences(rows, support):
    days = {}
    for r in rows:
        if r.CustomerID is not None and (r.Quantity or 0) > 0:
            days.setdefault(r.CustomerID, {}).setdefault(r.InvoiceDate.date(), set()).add(r.StockCode)
    history = [[found[day] for day in sorted(found)] for found in days.values()]

    def follows(bought, codes):
        left = iter(bought)
        return all(any(code in day for day in left) for code in codes)

    def often(candidates):
        counts = {codes: sum(follows(h, codes) for h in history) for codes in candidates}
        return {codes: n for codes, n in counts.items() if n / len(history) >= support}

    level = often({(code,) for h in history for day in h for code in day})
    single, result = list(level), set()
    while level:
        longer = often({(*codes, code) for codes in level for (code,) in single})
        result |= {(" > ".join(c), len(c), n, n / len(history), n / level[c[:-1]]) for c, n in longer.items()}
        level = longer
    return result


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_folder, odd_folder):
    return small_folder if request.param == "small" else odd_folder


def test_the_tables_give_what_counting_gives(spark, folder):
    rows = spark.read.parquet(f"{folder}/counter_lines.parquet").collect()
    found = {tuple(r) for r in planning.product_bundles(spark, folder).collect()}
    assert found and found == bundles(rows, 0.003)
    found = {tuple(r) for r in planning.next_purchases(spark, folder).collect()}
    assert found == sequences(rows, 0.1)


def made_up(spark, sales):
    return lines_df(spark, [(i, code, "X", n, ts(f"2011-01-{day:02} 10:00"), 1.0, who, "Peru") for who, day, i, code, n in sales])


def test_repeated_products_and_support_at_the_limit(spark):
    lines = made_up(spark, [
        (1, 1, "1", "A", 1), (1, 1, "1", "B", 1), (1, 1, "1", "C", 1), (1, 2, "2", "A", 1), (1, 3, "3", "A", 1), (2, 1, "4", "A", 1),
        (2, 5, "5", "A", 1), (2, 5, "5", "B", 1), (2, 5, "5", "C", 2), (2, 6, "6", "A", -1), (None, 7, None, "A", 1), (3, 8, "7", "Z", 1)])
    assert [tuple(r) for r in baskets.product_bundles(lines, 2 / 6).collect()] == [("A + B + C", 3, 2, 2 / 6)]
    assert baskets.product_bundles(lines, 0.34).collect() == []
    got = {(r.Sequence, r.Customers, r.Confidence) for r in baskets.next_purchases(lines, 1 / 3).collect()}
    assert {("A > A", 2, 1.0), ("A > A > A", 1, 0.5), ("A > B", 1, 0.5), ("B > A > A", 1, 1.0)} <= got
    assert not any(s.startswith(("Z", "B > B")) for s, _, _ in got)


def test_an_empty_table(spark):
    for report in (baskets.product_bundles, baskets.next_purchases):
        assert report(made_up(spark, [])).collect() == []


def test_only_products_that_can_be_in_a_bundle_are_searched(spark):
    # Made-up baskets: A, B and C are bought together twice, the others once.
    rows = [("1", list("ABCX")), ("2", list("ABCY")), ("3", list("AWZ")), ("4", list("BZ"))]
    linked = baskets.linked_baskets(spark.createDataFrame(rows, "InvoiceNo string, items array<string>"), 2)
    assert {(r.InvoiceNo, "".join(sorted(r["items"]))) for r in linked.collect()} == {("1", "ABC"), ("2", "ABC")}
