"""Every report on the small made-up shop, against rows worked out by hand."""

from __future__ import annotations

import pytest

from tests.helpers import ts
from tests.shop import write_shop
from tillroll.plans import continents, notebook


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    write_shop(spark, folder)
    return folder


SALES = {
    # The copy of an invoice line counts once; a return lowers revenue; the line without a price adds nothing.
    "country_sales": [("Chile", 15.0), ("Norway", -20.0), ("United Kingdom", 6.0)],
    "top_countries": [("Chile", 15.0), ("United Kingdom", 6.0), ("Norway", -20.0)],
    "monthly_stats": [("2011-02", 45.0, 3), ("2011-03", -50.0, 3), ("2011-05", 6.0, 2)],
    # Both hours have four lines; the earlier one wins.
    "hourly_line_counts": [(10, 4), (14, 4)],
    "busiest_hour": [(10, 4)],
    "busiest_hour_by_country": [("Chile", 10, 1), ("Norway", 10, 2), ("United Kingdom", 14, 2)],
    "country_monthly_sales": [
        ("Chile", "2011-02", 5.0, 1), ("Chile", "2011-03", 10.0, 1), ("Norway", "2011-02", 40.0, 2),
        ("Norway", "2011-03", -60.0, 1), ("United Kingdom", "2011-05", 6.0, 2)],
    # The two British names tie at 3; a space sorts first.
    "best_product_by_country": [("Chile", "Unknown", 10.0), ("Norway", "TIN KETTLE", 10.0), ("United Kingdom", " glass jar", 3.0)],
    "top_products_by_country": [
        ("Chile", 1, "Unknown", 10.0), ("Chile", 2, "TIN KETTLE", 5.0), ("Norway", 1, "TIN KETTLE", 10.0),
        ("Norway", 2, "WOOL RUG", -30.0), ("United Kingdom", 1, " glass jar", 3.0), ("United Kingdom", 2, "GLASS JAR", 3.0)],
    "cancellation_share_by_country": [("Chile", 2, 1, 1 / 3), ("Norway", 3, 1, 0.25), ("United Kingdom", 2, 0, 0.0)],
    "returns_by_product": [("40102", 1, 2, 60.0)],
    "return_rate_by_product": [("40101", 6, 1, 1 / 6), ("40102", 1, 2, 2.0), ("40103", 22, 6, 6 / 22), ("40104", 3, 0, 0.0)],
    "monthly_cancellations": [("2011-03", 1, 1), ("2011-05", 1, 6)],
    "customer_sales": [
        (501, 1, 2, 40.0, ts("2011-02-03 10:15"), ts("2011-02-03 10:15")), (502, 2, 2, 15.0, ts("2011-02-20 14:05"), ts("2011-03-01 10:40")),
        (503, 2, 2, -60.0, ts("2011-03-05 14:30"), ts("2011-03-06 10:00")), (504, 2, 2, 6.0, ts("2011-05-01 14:10"), ts("2011-05-02 14:20"))],
    "invoice_sizes": [
        (" 900008", 1, 6, 3.0, ts("2011-05-01 14:10")), ("900001", 2, 5, 40.0, ts("2011-02-03 10:15")),
        ("900002", 1, 2, 5.0, ts("2011-02-20 14:05")), ("900003", 1, 10, 10.0, ts("2011-03-01 10:40")),
        ("900005", 1, -2, -60.0, ts("2011-03-05 14:30")), ("900006", 1, 3, 0.0, ts("2011-03-06 10:00")),
        ("900009", 1, 6, 3.0, ts("2011-05-02 14:20"))],
    # Of the two customers of February, one buys again in March.
    "customer_cohorts": [("2011-02", 0, 2), ("2011-02", 1, 1), ("2011-03", 0, 1), ("2011-05", 0, 1)],
}
CONTINENTS = {
    "continent_sales": [("Europe", -14.0), ("South America", 15.0)],
    "continent_monthly_sales": [
        ("Europe", "2011-02", 40.0), ("Europe", "2011-03", -60.0), ("Europe", "2011-05", 6.0),
        ("South America", "2011-02", 5.0), ("South America", "2011-03", 10.0)],
    "continent_cancellations": [("Europe", 1), ("South America", 1)],
    "most_cancelling_continent": [("Europe", 1)],
    "unmapped_countries": [],
}
DASHBOARD = {
    # 900001 counts for both suppliers and 900009 twice for one; " 900008" matches no supplier row as written.
    "gross_continent_sales": [("Europe", 99.0, "99.00 €"), ("South America", 15.0, "15.00 €")],
    "continent_ranking": [("Europe", 99.0, 1), ("South America", 15.0, 2)],
    "continent_markers": [
        ("Europe", 99.0, 54.0, 15.0, 5.0, "Europe: 99.00 €"), ("South America", 15.0, 0.0, 0.0, 5.0, "South America: 15.00 €")],
    "gross_vs_valid_by_continent": [("Europe", -14.0, 99.0), ("South America", 15.0, 15.0)],
    "gross_product_sales": [
        ("40101", "TIN KETTLE", 25.0), ("40102", "WOOL RUG", 60.0), ("40103", "GLASS JAR", 9.0), ("40104", "PAPER STAR", 10.0)],
    "top_products": [
        ("40102", "WOOL RUG", 60.0, "60.00 €"), ("40101", "TIN KETTLE", 25.0, "25.00 €"),
        ("40104", "PAPER STAR", 10.0, "10.00 €"), ("40103", "GLASS JAR", 9.0, "9.00 €")],
}
NOTEBOOK = {
    "monthly_revenue": [("2011-02", 45.0), ("2011-03", -50.0), ("2011-05", 6.0)],
    "distinct_counts": [(3, 6)],
    "profile_text": [
        ("Country", 7, 3, "Norway", 3), ("Description", 8, 6, "TIN KETTLE", 2), ("InvoiceNo", 8, 7, "900001", 2),
        ("StockCode", 8, 4, "40103", 3), ("YearMonth", 8, 3, "2011-02", 3)],
}
CLEANING = {
    "cleaning_audit": [(12, 1, 1, 8, 2)],
    "duplicate_line_groups": [("900001", "40102", "WOOL RUG", 1, ts("2011-02-03 10:15"), 30.0, 501, "Norway", 2)],
}


def _plain(row) -> bool:
    return all(isinstance(x, (int, float, str)) for x in row) and not any(isinstance(x, str) for x in row)


def test_profiles_and_preview(spark, shop):
    profile = {r.ColumnName: r for r in notebook.profile_numeric(spark, shop).collect()}
    # Quantities: -2, 1, 2, 3, 4, 6, 6, 10.
    quantity = profile["Quantity"]
    assert tuple(quantity)[1:3] + tuple(quantity)[4:] == (8, 3.75, -2.0, 1.75, 3.5, 6.0, 10.0)
    assert quantity.StdDev == pytest.approx((93.5 / 7) ** 0.5)
    assert len(profile) == 6 and profile["UnitPrice"].Count == 7
    overview = {r.ColumnName: (r.NonNullCount, r.TotalRows) for r in notebook.table_overview(spark, shop).collect()}
    assert len(overview) == 11 and overview["Country"] == overview["UnitPrice"] == (7, 8) and overview["Hour"] == (8, 8)
    assert [r.InvoiceNo for r in notebook.preview(spark, shop).collect()] == ["900001", "900001", "900002", "900003", "900005"]
