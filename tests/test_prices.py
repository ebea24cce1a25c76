"""Price changes against all possible courses of prices, and the as-of join against DuckDB's."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tests.helpers import lines_df, ts
from tillroll.operators.asof import attach_latest
from tillroll.operators.prices import usual_prices
from tillroll.plans import prices as plans
from tillroll.operators import prices


def cheapest_course(paid, change_cost):
    """Every course of prices is tried; the higher one wins where equally cheap ones first differ."""
    def cost(usual):
        return sum(a != b for a, b in zip(usual, paid)) + change_cost * sum(a != b for a, b in zip(usual, usual[1:]))

    return min(product(sorted(set(paid), reverse=True), repeat=len(paid)), key=cost)


def test_usual_prices_are_the_cheapest_course():
    rng = np.random.default_rng(4)
    for _ in range(150):
        paid, cost = rng.integers(1, 4, rng.integers(1, 8)), int(rng.integers(0, 4))
        assert tuple(usual_prices(paid, cost)) == cheapest_course(paid.tolist(), cost)


def sold(day, price, n=1, code="A", quantity=1):
    return [(f"{day}-{price}-{i}", code, "X", quantity, ts(f"2011-01-{day:02} 10:00"), price, None, None) for i in range(n)]


def test_offers_change_nothing_and_lasting_prices_do(spark):
    # Made up: 2.0 until the 12th with two discounted days, then 3.0; a tie between 3.0 and 1.0 on the 14th.
    rows = [r for day in range(1, 13) for r in sold(day, 1.5 if day in (4, 5) else 2.0, 2)]
    rows += [r for day in range(13, 21) for r in sold(day, 3.0, 2)] + sold(14, 1.0, 2) + sold(15, 9.0, 5, quantity=-1)
    rows += sold(2, 1.5) * 5  # copies count once
    rows += sold(3, 4.0, code="B") + sold(4, 0.0, code="B") + sold(5, None, code="B")
    got = [tuple(r) for r in prices.price_changes(lines_df(spark, rows)).collect()]
    assert got == [("A", ts("2011-01-13").date(), 2.0, 3.0, 1.0)]
    assert prices.price_changes(lines_df(spark, [])).collect() == []


def test_changes_chain_up_on_the_tables(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        found = plans.price_changes(spark, folder).orderBy("StockCode", "ChangeDate").collect()
        assert found and len({(r.StockCode, r.ChangeDate) for r in found}) == len(found)
        for a, b in zip(found, found[1:]):
            assert a.StockCode != b.StockCode or a.NewPrice == b.OldPrice
        daily = {(r.StockCode, r.Day): r.Price for r in prices.daily_prices(spark.read.parquet(f"{folder}/counter_lines.parquet")).collect()}
        # A lower price starts on a day when it was paid, and a higher one on the day after the old price was last paid.
        for r in found:
            if r.NewPrice < r.OldPrice:
                assert daily[r.StockCode, r.ChangeDate] == r.NewPrice
            else:
                assert daily[r.StockCode, max(d for code, d in daily if code == r.StockCode and d < r.ChangeDate)] == r.OldPrice


def test_web_prices_equal_the_sql(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        assert_same_rows(plans.web_price_check(spark, folder), duck_for(folder), plans.WEB_PRICE_CHECK_SQL)


def test_latest_states_at_any_distance(spark):
    events = spark.createDataFrame(
        [(1, "a", ts("2011-01-05 10:00")), (2, "a", ts("2011-01-05 09:59")), (3, "a", ts("2011-03-01 00:00")), (4, "b", ts("2011-03-01 00:00")),
         (5, None, ts("2011-03-01 00:00")), (6, "a", None), (7, "a", ts("2010-01-01 00:00"))], "id int, k string, t timestamp_ntz")
    states = spark.createDataFrame(
        [("a", ts("2011-01-05 10:00"), 1), ("a", ts("2011-01-05 10:00"), 3), ("a", ts("2011-01-04 23:00"), 9), ("a", ts("2011-01-07 00:00"), 4),
         (None, ts("2011-01-01 00:00"), 5), ("a", None, 6)], "k string, t timestamp_ntz, v int")
    got = {r.id: r.latest for r in attach_latest(events, states, "k", "t", F.col("v"), "latest").collect()}
    assert got == {1: 3, 2: 9, 3: 4, 4: None, 5: None, 6: None, 7: None}
