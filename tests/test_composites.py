"""Queries without a SQL statement: checked against exact answers and their parts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.helpers import continents_df, lines_df, links_df, ts
from tillroll.operators import cleaning, profiling
from tillroll.plans import batch, dashboard, dashboard_run, notebook, sales
from tillroll.sources import tables


def test_approximate_distinct_counts_within_five_percent(spark, small_folder):
    approx = notebook.approx_distinct_counts(spark, small_folder).first()
    exact = notebook.distinct_counts(spark, small_folder).first()
    for a, e in zip(approx, exact):
        assert abs(a - e) <= 0.05 * e


def test_approximate_quartiles_within_one_percent_of_rank(spark, small_folder):
    processed = cleaning.processed_lines(tables.invoice_lines(spark, small_folder))
    approx = {r.ColumnName: r for r in notebook.approx_quartiles(spark, small_folder).collect()}
    for column in ("Quantity", "UnitPrice", "CustomerID", "TotalAmount", "Hour"):
        values = sorted(v[0] for v in processed.select(column).where(f"{column} IS NOT NULL").collect())
        n = len(values)
        for p, got in ((0.25, approx[column].Q1), (0.5, approx[column].Median), (0.75, approx[column].Q3)):
            target = math.ceil(p * n)
            lo, hi = max(1, target - math.ceil(0.01 * n)), min(n, target + math.ceil(0.01 * n))
            assert values[lo - 1] <= got <= values[hi - 1], (column, p)


def _section(rows, section):
    return {(r.Key, r.Measure): (r.Value, r.Text) for r in rows if r.Section == section}


def test_dashboard_views_equal_the_single_reports(spark, tiny_folder):
    rows = dashboard_run.dashboard_views(spark, tiny_folder).collect()
    continents = _section(rows, "continent_totals")
    for r in dashboard.gross_continent_sales(spark, tiny_folder).collect():
        assert continents[(r.Continent, "TotalSales")][0] == pytest.approx(r.TotalSales)
        assert continents[(r.Continent, "FormattedSales")][1] == r.FormattedSales
    monthly = _section(rows, "monthly_series")
    series = dashboard.gross_monthly_series(spark, tiny_folder).collect()
    assert len([k for k in monthly if k[1] == "TotalSales"]) == len(series)


def test_notebook_matches_the_single_reports(spark, tiny_folder):
    rows = dashboard_run.notebook_analysis(spark, tiny_folder).collect()
    top = _section(rows, "top_countries")
    for r in sales.top_countries(spark, tiny_folder).collect():
        assert top[(r.Country, "TotalAmount")][0] == pytest.approx(r.TotalAmount)
    counts = _section(rows, "distinct_counts")
    exact = notebook.distinct_counts(spark, tiny_folder).first()
    assert counts[(None, "Countries")][0] == exact.Countries


def test_batch_results_match_the_single_reports(spark, tiny_folder):
    rows = batch.batch_results(spark, tiny_folder).collect()
    by_result = {}
    for r in rows:
        by_result.setdefault(r.Result, {})[r.Key] = (r.Amount, r.Lines)
    assert set(by_result) >= {
        "cleaned_data", "country_sales", "monthly_stats", "best_product_in_france", "busiest_transaction_hour",
        "supplier_sales", "uk_2011_supplier_sales", "continent_sales", "continent_with_most_cancellations",
    }
    for r in sales.country_sales(spark, tiny_folder).collect():
        assert by_result["country_sales"][r.Country][0] == pytest.approx(r.TotalAmount)
    hour = sales.busiest_hour(spark, tiny_folder).first()
    assert by_result["busiest_transaction_hour"][str(hour.Hour)][1] == hour.LineCount
    assert by_result["cleaned_data"][None][1] == sales.valid_lines(spark, tiny_folder).count()


def test_exact_profile_quartiles_on_real_columns(spark, tiny_folder):
    processed = cleaning.processed_lines(tables.invoice_lines(spark, tiny_folder))
    cols = profiling.numeric_profile_columns(processed)
    got = {r.ColumnName: r for r in profiling.profile_numeric(processed, cols, ["InvoiceDate"]).collect()}
    values = np.array([v[0] for v in processed.select("Quantity").collect()], dtype=float)
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (got["Quantity"].Q1, got["Quantity"].Median, got["Quantity"].Q3) == pytest.approx((q1, med, q3))
    assert got["Quantity"].StdDev == pytest.approx(values.std(ddof=1))


def test_export_of_a_large_table_is_written_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 40, raising=False)
    rows = [(str(n), "A", "X", 1, ts("2011-03-01 09:00"), 1.0, 1, "France") for n in range(2000)]  # made up for the test
    links, continents = links_df(spark, [("7", "F1"), ("7", "F2")]), continents_df(spark, [("France", "Europe")])
    exports = batch.store_exports(spark, lines_df(spark, rows), links, continents, f"{tmp_path}/out", f"{tmp_path}/work")
    export = spark.read.json(exports.enriched_path)
    assert export.count() == 2001 and len(export.inputFiles()) > 40


def test_batch_exports_shuffle_the_lines_once(spark, monkeypatch, tmp_path):
    deal, dealt = cleaning.dealt, []
    monkeypatch.setattr(cleaning, "dealt", lambda lines, *keys: dealt.append(keys) or deal(lines, *keys))
    at = ts("2011-03-01 09:00")
    rows = [(no, "A", "X", 1, at, 1.0, 1, "France") for no in ("1", "1", "2", "3", "C4", None, None)]  # made up for the test
    links = links_df(spark, [("1", "F1"), ("1", "F1"), ("1", None), ("2", None), ("C4", "F2"), ("C4", "F3"), (None, "F4")])
    continents = continents_df(spark, [("France", "Europe"), ("France", "Elsewhere")])
    exports = batch.store_exports(spark, lines_df(spark, rows), links, continents, f"{tmp_path}/out", f"{tmp_path}/work")
    assert len(dealt) == 1
    assert sorted(str(r.InvoiceNo) for r in exports.processed.collect()) == ["1", "2", "3", "None"]
    assert [r.InvoiceNo for r in exports.cancelled.collect()] == ["C4"]
    export = [(str(r.InvoiceNo), str(r.Fournisseur), r.Continent) for r in spark.read.json(exports.enriched_path).collect()]
    suppliers = [("1", "F1"), ("1", "F1"), ("1", "None"), ("2", "None"), ("3", "None"), ("C4", "F2"), ("C4", "F3"), ("None", "None")]
    assert sorted(export) == sorted((*s, c) for s in suppliers for c in ("Europe", "Elsewhere"))
