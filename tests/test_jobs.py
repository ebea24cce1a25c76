"""The batch jobs end to end on the small made-up shop, and what stops them."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.shop import CONTINENTS, LINES, LINKS, POINTS, write_shop
from tests.test_io import _workbook
from tillroll import __main__ as command
from tillroll import schemas
from tillroll.plans import sales
from tillroll.plans.batch import BatchJobError, run_batch
from tillroll.plans.report_tables import refresh_report_tables
from tillroll.schemas import MissingColumnsError


@pytest.fixture
def shop(spark, tmp_path):
    write_shop(spark, str(tmp_path / "shop"))
    return str(tmp_path / "shop")


def paths(folder):
    return [f"{folder}/{name}.parquet" for name in ("invoice_lines", "supplier_links", "country_continents")]


def test_a_column_that_goes_missing_later_fails_the_read(spark, tmp_path, shop):
    assert len(sales.country_sales(spark, shop).collect()) == 3
    lines = spark.createDataFrame(LINES, schemas.INVOICE_LINES).drop("CustomerID")
    lines.write.mode("overwrite").parquet(f"{shop}/invoice_lines.parquet")
    with pytest.raises(MissingColumnsError):
        sales.country_sales(spark, shop)


def test_the_batch_job_stores_all_reports_and_a_broken_input_stops_it(spark, tmp_path, shop):
    out = str(tmp_path / "out")
    run_batch(spark, *paths(shop), out)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/reports/supplier_sales").collect()] == [("F2", 50.0), ("F1", 45.0), ("F3", 9.0)]
    assert spark.read.parquet(f"{out}/reports/continent_with_most_cancellations").first().Continent == "Europe"
    spark.createDataFrame([("900001", 1)], "InvoiceNo string, Other int").write.mode("overwrite").parquet(paths(shop)[1])
    with pytest.raises(BatchJobError):
        run_batch(spark, *paths(shop), out)


@pytest.fixture
def delivered(spark, tmp_path):
    """The shop's lines as two workbooks, and its supplier links as a CSV file with a remark."""
    folder = tmp_path / "files"
    folder.mkdir()

    def cell(value):
        return (value - dt.datetime(1899, 12, 30)).total_seconds() / 86_400 if hasattr(value, "year") else value

    rows = [[cell(v) for v in row] for row in LINES]
    _workbook(folder / "a.xlsx", rows[:5])
    _workbook(folder / "b.xlsx", rows[5:])
    # Made-up remarks with a comma, quotes and a line break.
    text = "".join(f'"say ""hi"",\nbye","{invoice}",{supplier or ""}\r\n' for invoice, supplier in LINKS)
    (folder / "links.csv").write_bytes(b"Remarque,InvoiceNo,Fournisseur\r\n" + text.encode())
    spark.createDataFrame(CONTINENTS, schemas.COUNTRY_CONTINENTS).write.parquet(str(tmp_path / "continents"))
    return folder


def test_batch_from_delivered_files_then_refreshed_tables(spark, tmp_path, delivered):
    out = str(tmp_path / "out")
    command.main(["batch-files", str(delivered), str(tmp_path / "continents"), out])
    stored = spark.read.parquet(f"{out}/reports").collect()
    got = {(r.Report, r.Key): (r.TotalAmount, r.Lines) for r in stored}
    assert got[("country_sales", "Norway")] == (-20.0, 3) and got[("monthly_stats", "2011-03")] == (-50.0, 3)
    assert {k: v for (report, k), v in got.items() if report == "supplier_sales"} == {"F1": (45.0, 3), "F2": (50.0, 3), "F3": (9.0, 3)}
    assert got[("uk_2011_supplier_sales", "F3")] == (9.0, 3) and got[("continent_sales", "Europe")] == (-14.0, 5)
    assert got[("busiest_transaction_hour", "10")] == (50.0, 4) and got[("continent_with_most_cancellations", "Europe")] == (-2.5, 1)

    points = spark.createDataFrame(POINTS, schemas.CONTINENT_POINTS)
    exports = f"{out}/processed", f"{out}/enriched"
    rows = {tuple(r) for r in refresh_report_tables(spark, *exports, points, f"{out}/tables").collect()}
    assert {("continent_sales", "Europe", None, 99.0), ("top_products", "40102", "WOOL RUG", 60.0), ("sales_over_time", "2011-04-30", None, 0.0),
            ("monthly_revenue", "2011-03", None, -50.0), ("top_countries", "Chile", None, 15.0)} <= rows
    assert len(rows) == 2 + 4 + 4 + 3 + 3
    assert spark.read.parquet(f"{out}/tables/continent_markers").count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh_report_tables(spark, f"{out}/none", exports[1], points, f"{out}/tables")


def test_an_unreadable_date_stops_the_run(spark, tmp_path, delivered):
    _workbook(delivered / "c.xlsx", [["1", "A", "X", 1, "someday", 1.0, 5, "Chile"]])
    with pytest.raises(BatchJobError, match="someday"):
        command.main(["batch-files", str(delivered), str(tmp_path / "continents"), str(tmp_path / "out")])


def test_an_unreadable_file_stops_the_run(spark, tmp_path, delivered):
    # Deliberately corrupted bytes, made up for the test.
    (delivered / "c.xlsx").write_bytes(b"no workbook")
    with pytest.raises(BatchJobError, match="c.xlsx"):
        command.main(["batch-files", str(delivered), str(tmp_path / "continents"), str(tmp_path / "out")])
