"""Visits and prompt cancellations from the streamed feed, in one go and over restarts."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tests.helpers import ts
from tillroll import schemas
from tillroll.streaming import web_customers


@pytest.mark.parametrize("name", ["web_shop_visits", "web_shop_prompt_cancellations"])
def test_equals_its_sql(spark, small_folder, odd_folder, name):
    for folder in (small_folder, odd_folder):
        assert_same_rows(getattr(web_customers, name)(spark, folder), duck_for(folder), getattr(web_customers, f"{name.upper()}_SQL"))


def record(feed_id, received, invoice, at, code="A", customer="7.0"):
    millis = int((ts(at) - ts("1970-01-01")).total_seconds() * 1000)
    return (feed_id, ts(received), invoice, code, None, "1", millis, "2.5", customer, "Peru")


def test_a_restart_goes_on_where_the_last_run_stopped(spark, tmp_path):
    source, visits, cancellations = (str(tmp_path / name) for name in ("feed", "visits", "cancellations"))

    def deliver(*rows):
        spark.createDataFrame(list(rows), schemas.LINE_FEED).coalesce(1).write.mode("append").parquet(source)
        web_customers.follow_visits(spark, source, visits, max_files_per_trigger=1).awaitTermination()
        web_customers.follow_prompt_cancellations(spark, source, cancellations, max_files_per_trigger=1).awaitTermination()

    # Made up.  The cancellation comes first; its sale and a copy of it come in later runs.
    deliver(record(1, "2011-01-09 10:00", "C2", "2011-01-09 10:00"), record(2, "2011-01-09 11:00", "3", "2011-01-09 10:30"))
    assert web_customers.prompt_cancellations(spark, cancellations).collect() == []
    assert web_customers.visits(spark, visits).count() == 2
    # Late: this record joins both visits.
    deliver(record(3, "2011-01-10 08:00", "1", "2011-01-09 10:00"), record(4, "2011-01-10 08:00", "4", "2011-01-09 10:01"))
    deliver(record(5, "2011-01-11 08:00", "1", "2011-01-09 10:00"), record(6, "2011-01-11 08:00", "C2", "2011-01-09 10:00"))
    assert [tuple(r) for r in web_customers.visits(spark, visits).collect()] == [
        (7, ts("2011-01-09 10:00"), ts("2011-01-09 10:30"), 4, 4)]
    assert [tuple(r) for r in web_customers.prompt_cancellations(spark, cancellations).collect()] == [
        (1, 3, 7, "A", ts("2011-01-09 10:00"), ts("2011-01-09 10:00"))]


def test_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], schemas.LINE_FEED).write.parquet(str(tmp_path / "line_feed.parquet"))
    for report in (web_customers.web_shop_visits, web_customers.web_shop_prompt_cancellations):
        assert report(spark, str(tmp_path)).collect() == []
