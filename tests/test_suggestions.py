"""Product suggestions: what may be suggested, what the backtest may see, and how often it is right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_df, ts
from tillroll.operators import suggestions
from tillroll.plans import planning


def made_up(spark, sales):
    return lines_df(spark, [("1", code, "X", n, ts(f"{day} 10:00"), 1.0, who, "Peru") for who, day, code, n in sales])


def owned(rows):
    found = {}
    for r in rows:
        if r.CustomerID is not None and (r.Quantity or 0) > 0:
            found.setdefault(r.CustomerID, set()).add(r.StockCode)
    return found


@pytest.mark.parametrize("table", ["small", "odd"])
def test_every_customer_gets_ten_new_products_of_each_run(spark, table, request):
    folder = request.getfixturevalue(f"{table}_folder")
    lines = spark.read.parquet(f"{folder}/counter_lines.parquet")
    latest = max(r.InvoiceDate for r in lines.where("CustomerID is not null and Quantity > 0").collect())
    got = {}
    for r in planning.product_suggestions(spark, folder).collect():
        got.setdefault(r.Run, {}).setdefault(r.CustomerID, {})[r.Rank] = r.StockCode
    for run, days in (("current", 0), ("backtest", 90)):
        bought = owned(r for r in lines.collect() if (latest - r.InvoiceDate).total_seconds() >= days * 86400)
        products = set().union(*bought.values())
        assert got[run].keys() == bought.keys()
        for customer, ranks in got[run].items():
            assert sorted(ranks) == list(range(1, 1 + min(10, len(products - bought[customer]))))
            assert len(set(ranks.values())) == len(ranks) and set(ranks.values()) <= products - bought[customer]


def test_suggestions_beat_the_most_bought_products(spark, small_folder):
    hits = {r.Method: r.Hits for r in planning.suggestion_hits(spark, small_folder).collect()}
    assert hits["by taste"] >= 1.5 * hits["most bought"] > 0


def test_later_purchases_and_the_order_of_rows_change_nothing(spark, small_folder):
    bought = suggestions.first_purchases(spark.read.parquet(f"{small_folder}/counter_lines.parquet"))
    earlier = suggestions.earlier_purchases(bought)
    latest = bought.join(earlier, ["CustomerID", "StockCode"], "left_anti").select(*bought.columns).orderBy("Last", ascending=False).limit(1)
    limit = bought.selectExpr("max(Last)").first()[0]
    latest = latest.withColumns({"First": F.lit(limit), "Last": F.lit(limit)}).select(*(F.col(c).cast(t) for c, t in bought.dtypes))
    again = suggestions.earlier_purchases(earlier.unionByName(latest).repartition(5, "StockCode"))
    one, other = (sorted(map(tuple, suggestions.suggested_products(b).collect())) for b in (earlier, again))
    assert one and one == other


def test_most_bought_products_and_hits(spark):
    bought = suggestions.first_purchases(made_up(spark, [
        (1, "2011-01-01", "A", 1), (1, "2011-01-01", "A", 2), (2, "2011-01-01", "A", 1), (2, "2011-01-02", "B", 1), (3, "2011-01-02", "C", 1),
        (3, "2011-01-03", "B", 1), (4, "2011-01-03", "D", -1), (None, "2011-01-03", "E", 1), (1, "2011-06-01", "B", 1), (5, "2011-06-01", "A", 1)]))
    earlier = suggestions.earlier_purchases(bought)
    most = suggestions.most_bought_products(earlier, 1)
    assert {tuple(r) for r in most.collect()} == {(1, 1, "B"), (2, 1, "C"), (3, 1, "A")}
    hits = {r.Method: tuple(r)[1:] for r in suggestions.suggestion_hits(bought, earlier, most.where("CustomerID = 2")).collect()}
    assert hits == {"by taste": (1, 1, 0), "most bought": (3, 4, 1)}


def test_products_in_several_blocks(spark, small_folder, monkeypatch):
    bought = suggestions.first_purchases(spark.read.parquet(f"{small_folder}/counter_lines.parquet"))
    whole = sorted(map(tuple, suggestions.most_bought_products(bought).collect()))
    monkeypatch.setattr(suggestions, "PRODUCTS_AT_ONCE", 150)
    assert sorted(map(tuple, suggestions.most_bought_products(bought).collect())) == whole


def test_nothing_to_suggest(spark):
    assert suggestions.suggested_products(suggestions.first_purchases(made_up(spark, []))).collect() == []
    assert suggestions.earlier_purchases(suggestions.first_purchases(made_up(spark, []))).collect() == []
    only = suggestions.first_purchases(made_up(spark, [(1, "2011-01-01", "A", 1)]))
    assert suggestions.suggested_products(only).collect() == []
