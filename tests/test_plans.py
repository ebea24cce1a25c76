"""The physical plans keep work on the JVM, push filters to the scan and bound broadcasts."""

from __future__ import annotations

import contextlib
import io

from tillroll.plans import cleaning, continents, dashboard, sales


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, tiny_folder):
    plan = plan_of(sales.country_sales(spark, tiny_folder))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    for condition in ("IsNotNull(CustomerID)", "IsNotNull(Quantity)", "IsNotNull(Country)", "Or(IsNull(InvoiceNo),Not(StringStartsWith(InvoiceNo,C)))"):
        assert condition in pushed


def test_cancellation_and_quantity_filters_reach_the_scan(spark, tiny_folder):
    cancelled = plan_of(sales.monthly_cancellations(spark, tiny_folder))
    assert "StringStartsWith(InvoiceNo,C)" in cancelled
    assert "GreaterThan(Quantity,0)" in plan_of(dashboard.gross_continent_sales(spark, tiny_folder))


def test_lookup_size_decides_how_it_is_joined(spark, tiny_folder):
    assert "BroadcastHashJoin" in plan_of(continents.continent_sales(spark, tiny_folder))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_of(continents.continent_sales(spark, tiny_folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_top_k_is_not_a_full_sort(spark, tiny_folder):
    assert "TakeOrderedAndProject" in plan_of(sales.top_countries(spark, tiny_folder))
    assert "WindowGroupLimit" in plan_of(sales.top_products_by_country(spark, tiny_folder))


def test_whole_row_distinct_combines_before_the_shuffle(spark, tiny_folder):
    plan = plan_of(sales.country_sales(spark, tiny_folder))
    # A partial and a final aggregate on all eight columns around one exchange.
    assert plan.count("Keys [8]") == 2
    assert "hashpartitioning(Quantity" in plan


def test_copies_are_looked_for_after_the_shuffle(spark, tiny_folder):
    tree = plan_of(cleaning.duplicate_line_groups(spark, tiny_folder)).split("\n\n")[0]
    assert tree.rindex("HashAggregate") < tree.index("Exchange")
