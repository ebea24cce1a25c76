"""Edge cases of the cleaning and reporting rules, on rows built in the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import continents_df, lines_df, links_df, ts
from tillroll.functions import (
    from_epoch_millis,
    normalize_description,
    sales_label,
    to_epoch_millis,
)
from tillroll.operators import cancellations, cleaning, gross, profiling, reports

T = ts("2011-03-01 09:00")


def line(inv="1", code="A", desc="X", qty=1, when=T, price=1.0, cust=1, country="France"):
    """A made-up invoice line for the tests."""
    return (inv, code, desc, qty, when, price, cust, country)


def test_fill_after_distinct_keeps_both_rows(spark):
    df = lines_df(spark, [line(desc=None), line(desc="Unknown")])
    out = cleaning.valid_lines(df).collect()
    assert [r.Description for r in out] == ["Unknown", "Unknown"]


def test_cancellation_is_case_sensitive_and_untrimmed(spark):
    df = lines_df(spark, [line(inv="C1"), line(inv="c1"), line(inv=" C1"), line(inv=None)])
    split = {r.InvoiceNo: r.Side for r in cleaning.split_lines(df).collect()}
    assert split == {"C1": "cancelled", "c1": "valid", " C1": "valid", None: "valid"}


def test_two_definitions_of_a_sale(spark):
    anonymous = line(inv="10", cust=None, qty=3)
    negative = line(inv="11", qty=-2)
    df = lines_df(spark, [anonymous, negative])
    valid = {r.InvoiceNo for r in cleaning.valid_lines(df).collect()}
    gross_lines = {r.InvoiceNo for r in gross.positive_lines(cleaning.distinct_lines(df)).collect()}
    assert valid == {"11"} and gross_lines == {"10"}


def test_unmapped_country_kept_in_country_sales_only(spark):
    df = cleaning.processed_lines(lines_df(spark, [line(country="Atlantis"), line(inv="2", country="France")]))
    lookup = continents_df(spark, [("France", "Europe")])
    assert {r.Country for r in reports.country_sales(df).collect()} == {"Atlantis", "France"}
    assert [r.Continent for r in reports.continent_sales(df, lookup).collect()] == ["Europe"]


def test_all_null_prices_total_zero(spark):
    df = cleaning.processed_lines(lines_df(spark, [line(price=None), line(inv="2", price=None)]))
    assert reports.country_sales(df).first().TotalAmount == 0.0


def test_line_counts_skip_null_invoices(spark):
    df = cleaning.processed_lines(
        lines_df(spark, [line(inv="1", code="a"), line(inv="1", code="b"), line(inv="1", code="c"), line(inv=None)])
    )
    assert reports.monthly_stats(df).first().TransactionCount == 3


def test_ties_go_to_smallest_key_and_empty_gives_no_row(spark):
    rows = [line(when=ts("2011-03-01 08:10")), line(inv="2", when=ts("2011-03-01 09:10"), country="Spain")]
    df = cleaning.processed_lines(lines_df(spark, rows))
    assert reports.busiest_hour(df).first().Hour == 8
    assert reports.best_product_in_country(df, "Germany").count() == 0


def test_repeated_supplier_rows_credit_each(spark):
    df = cleaning.processed_lines(lines_df(spark, [line(inv="7", qty=10, price=1.0)]))
    links = links_df(spark, [("7", "F1"), ("7", "F2")])
    got = {r.Fournisseur: r.TotalAmount for r in reports.supplier_ranking(df, links).collect()}
    assert got == {"F1": 10.0, "F2": 10.0}
    distinct = cleaning.distinct_lines(lines_df(spark, [line(inv="7", qty=10, price=1.0)]))
    lookup = continents_df(spark, [("France", "Europe")])
    assert gross.gross_continent_sales(distinct, lookup, links).first().TotalSales == 20.0


def test_null_keys_never_match(spark):
    df = cleaning.processed_lines(lines_df(spark, [line(inv=None)]))
    links = links_df(spark, [(None, "F1")])
    out = reports.valid_lines_with_suppliers(df, links).collect()
    assert len(out) == 1 and out[0].Fournisseur is None


def test_trimmed_and_stored_supplier_keys(spark):
    df = lines_df(spark, [line(inv="7")])
    links = links_df(spark, [("7 ", "F1")])
    trimmed = reports.valid_lines_with_suppliers(cleaning.processed_lines(df), links).first()
    stored = gross.enriched_lines(cleaning.distinct_lines(df), continents_df(spark, []), links).first()
    assert trimmed.Fournisseur == "F1" and stored.Fournisseur is None


def test_continent_order_and_ranking(spark):
    df = cleaning.processed_lines(
        lines_df(spark, [line(country="Kenya", qty=1), line(inv="2", country="France", qty=9)])
    )
    lookup = continents_df(spark, [("Kenya", "Africa"), ("France", "Europe")])
    assert [r.Continent for r in reports.continent_sales(df, lookup).collect()] == ["Africa", "Europe"]
    distinct = cleaning.distinct_lines(lines_df(spark, [line(country="Kenya", qty=1), line(inv="2", country="France", qty=9)]))
    ranked = gross.continent_ranking(distinct, lookup, links_df(spark, []))
    assert [(r.Continent, r.Position) for r in ranked.collect()] == [("Europe", 1), ("Africa", 2)]


def test_monthly_series_fills_gaps(spark):
    rows = [line(when=ts("2012-01-15 10:00")), line(inv="2", when=ts("2012-03-02 10:00"))]
    distinct = cleaning.distinct_lines(lines_df(spark, rows))
    series = gross.gross_monthly_series(distinct, links_df(spark, [])).collect()
    assert [(r.InvoiceDate, r.TotalSales) for r in series] == [
        (dt.date(2012, 1, 31), 1.0),
        (dt.date(2012, 2, 29), 0.0),
        (dt.date(2012, 3, 31), 1.0),
    ]
    assert reports.monthly_stats(cleaning.processed_lines(lines_df(spark, rows))).count() == 2


def test_description_normalisation(spark):
    df = spark.createDataFrame([("\ta  b ",), ("  crème ",), (None,)], "d string")
    got = [r[0] for r in df.select(normalize_description("d")).collect()]
    assert got == ["A  B", "CRÈME", None]


def test_exact_totals_do_not_depend_on_partitions(spark):
    df = cleaning.processed_lines(
        lines_df(spark, [line(price=0.1), line(inv="2", price=0.2)]).repartition(2)
    )
    assert reports.country_sales(df).first().TotalAmount == 0.3


def test_profile_of_more_values_than_a_sketch_holds(spark):
    values = np.random.default_rng(3).gamma(2.0, 50.0, 70_001).round(1)
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(5)
    got = profiling.profile_numeric(df, {"v": F.col("v"), "few": F.when(F.col("v") < 1, F.col("v"))}).collect()
    for row, sample in zip(got, (values, values[values < 1]), strict=True):
        assert row.Count == len(sample)
        want = [sample.mean(), sample.std(ddof=1), sample.min(), *np.quantile(sample, [0.25, 0.5, 0.75]), sample.max()]
        assert tuple(row)[2:] == pytest.approx(want)


def test_epoch_millis_both_ways(spark):
    df = spark.createDataFrame([(1291191960000,)], "ms long")
    row = df.select(from_epoch_millis("ms").alias("t")).select("t", to_epoch_millis("t").alias("back")).first()
    assert row.t == dt.datetime(2010, 12, 1, 8, 26) and row.back == 1291191960000


def test_sales_labels(spark):
    values = [-5000.0, 999.99, 1000.0, 1250.0, 999999.0, 1000000.0, 1004999.9999, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(sales_label("v")).collect()]
    assert got == ["-5000.00 €", "999.99 €", "1.0K €", "1.3K €", "1000.0K €", "1.00M €", "1.00M €", "0.00 €"]


def _quartiles(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    counted = profiling.value_counts(profiling.long_values(df, {"v": F.col("v")}), partitions=3)
    return {r.p: r.Value for r in profiling.exact_quantiles(counted).collect()}


def test_exact_quartiles_interpolate(spark):
    assert _quartiles(spark, [1, 2, 3, 4]) == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_exact_quartiles_match_brute_force(spark, values):
    got = _quartiles(spark, values)
    want = np.percentile(np.array(values, dtype=float), [25, 50, 75])
    assert [got[0.25], got[0.5], got[0.75]] == pytest.approx(list(want))


def test_cleaning_audit_balances(spark):
    rows = [line(), line(), line(inv="C2"), line(inv="3", cust=None), line(inv="4", qty=None)]
    audit = cleaning.cleaning_audit(lines_df(spark, rows)).first()
    assert tuple(audit) == (5, 1, 2, 1, 1)
    assert audit.RawRows == audit.DuplicateRows + audit.IncompleteRows + audit.ValidRows + audit.CancelledRows


def test_runs_are_repeatable(spark):
    rows = [line(inv=str(i), qty=i, price=0.1 * i) for i in range(1, 30)]
    a = reports.country_sales(cleaning.processed_lines(lines_df(spark, rows))).collect()
    b = reports.country_sales(cleaning.processed_lines(lines_df(spark, rows).repartition(5))).collect()
    assert a == b


def test_parse_invoice_dates(spark):
    from tillroll.functions import parse_invoice_dates

    df = spark.createDataFrame([("2010-12-01 08:26",), ("2010-12-01T08:26:00",)], "s string")
    got = [r[0] for r in df.select(parse_invoice_dates("s")).collect()]
    assert got == [dt.datetime(2010, 12, 1, 8, 26)] * 2
    other = spark.createDataFrame([("01/12/2010 08:26",)], "s string")
    assert other.select(parse_invoice_dates("s", "dd/MM/yyyy HH:mm")).first()[0] == dt.datetime(2010, 12, 1, 8, 26)


def test_cancellations_take_units_from_the_latest_sale_that_has_them(spark):
    def day(d):
        return ts(f"2011-03-{d:02} 09:00")

    rows = [
        line(inv="1", qty=5, when=day(1)), line(inv="2", qty=3, when=day(2), price=2.0), line(inv=None, qty=3, when=day(2)),
        line(inv="9", qty=50, when=day(9)), line(inv="3", qty=9, when=day(1), cust=2),
        # Equal days: the missing number comes first.  Then invoice 2 has too little left for 3, and 1 has 5.
        line(inv="C4", qty=-2, when=day(3)), line(inv="C5", qty=-2, when=day(4)), line(inv="C6", qty=-3, when=day(5)),
        line(inv="C6", qty=-3, when=day(5)), line(inv="C7", qty=-3, when=day(6)), line(inv="C8", qty=-1, cust=3),
        line(inv="C8", qty=1), line(inv="C8", qty=-1, cust=None),
    ]
    got = {r.InvoiceNo: (r.SaleInvoiceNo, r.SaleDate, r.SalePrice) for r in cancellations.match_cancellations(lines_df(spark, rows)).collect()}
    assert got == {
        "C4": (None, day(2), 1.0), "C5": ("2", day(2), 2.0), "C6": ("1", day(1), 1.0), "C7": (None, None, None), "C8": (None, None, None)}
    assert cancellations.match_cancellations(lines_df(spark, [])).collect() == []


def test_cancellations_are_served_before_later_lines_are_read():
    def batch(*quantities, hour):
        return pd.DataFrame({
            "InvoiceNo": [str(q) for q in quantities], "StockCode": "A", "CustomerID": 1, "Quantity": quantities,
            "InvoiceDate": pd.Timestamp(f"2011-03-01 {hour:02}:00"), "UnitPrice": 1.0})

    read = []

    def batches():
        for hour, quantities in enumerate([(5, 4), (-3, -3), (9, -9, -1, -2)]):
            read.append(hour)
            yield batch(*quantities, hour=hour)

    got = []
    for matched in cancellations._match(batches()):
        got.append((len(read), [None if pd.isna(n) else n for n in matched["SaleInvoiceNo"]]))
    assert got == [(1, []), (2, ["4", "5"]), (3, ["9", "4", "5"])]


def test_no_sale_is_reversed_beyond_its_quantity(spark, small_folder):
    lines = spark.read.parquet(f"{small_folder}/invoice_lines.parquet")
    matched = cancellations.match_cancellations(lines)
    keys = ["SaleInvoiceNo", "StockCode", "CustomerID", "SaleDate", "SalePrice"]
    taken = matched.where("SaleDate is not null").groupBy(*keys).agg(F.sum("Quantity").alias("taken"))
    sold = cleaning.distinct_lines(lines).where("Quantity > 0").groupBy(
        F.col("InvoiceNo").alias("SaleInvoiceNo"), "StockCode", "CustomerID", F.col("InvoiceDate").alias("SaleDate"),
        F.col("UnitPrice").alias("SalePrice")).agg(F.sum("Quantity").alias("sold"))
    assert taken.count() > 50
    assert taken.join(sold, keys, "left").where("sold is null or -taken > sold").count() == 0


@pytest.mark.parametrize("dealt", [cleaning.distinct_whole_lines, cleaning.distinct_lines_by_invoice, cleaning.by_invoice_time])
def test_no_task_gets_most_of_a_large_table(spark, monkeypatch, dealt):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10, raising=False)
    lines = dealt(lines_df(spark, [line(inv=str(n)) for n in range(2000)]))
    per_task = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2000 and max(per_task) < 50
