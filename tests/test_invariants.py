"""Invariants across reports, on the small tables and the odd-rows tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, enrichment, gross, reports
from tillroll.plans import dashboard, sales
from tillroll.sources import tables


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request, tiny_folder, odd_folder):
    return tiny_folder if request.param == "tiny" else odd_folder


def test_distinct_is_idempotent(spark, folder):
    once = cleaning.distinct_lines(tables.invoice_lines(spark, folder))
    assert cleaning.distinct_lines(once).count() == once.count()


def test_monthly_series_sums_to_all_gross_sales(spark, folder):
    series = dashboard.gross_monthly_series(spark, folder).agg(F.sum("TotalSales")).first()[0]
    lines = dashboard.gross_sales_lines(spark, folder).agg(F.sum("TotalSales")).first()[0]
    assert series == pytest.approx(lines, rel=1e-9)


def test_country_totals_add_up_to_all_valid_revenue(spark, folder):
    valid = sales.valid_lines(spark, folder)
    by_country = reports.country_sales(valid).agg(F.sum("TotalAmount")).first()[0] or 0.0
    no_country = valid.where("Country IS NULL").agg(F.sum("TotalAmount")).first()[0] or 0.0
    total = valid.agg(F.sum("TotalAmount")).first()[0] or 0.0
    assert by_country + no_country == pytest.approx(total, rel=1e-9)


def test_gross_lines_repeat_once_per_supplier_row(spark, folder):
    distinct = cleaning.distinct_lines(tables.invoice_lines(spark, folder))
    links = tables.supplier_links(spark, folder)
    lines = gross.gross_sales_lines(distinct, tables.country_continents(spark, folder), links)
    positive = gross.positive_lines(distinct)
    copies = positive.join(enrichment.supplier_copies(links), "InvoiceNo", "left").agg(
        F.sum(F.coalesce("Copies", F.lit(1)))
    ).first()[0]
    assert lines.count() == copies
