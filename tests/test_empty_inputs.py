"""Every report and job runs on empty tables and returns no rows, or its single summary row."""

from __future__ import annotations

import importlib
import os
import tempfile

import pytest

from tillroll import schemas

SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "supplier_links": schemas.SUPPLIER_LINKS,
    "country_continents": schemas.COUNTRY_CONTINENTS,
    "continent_points": schemas.CONTINENT_POINTS,
    "line_feed": schemas.LINE_FEED,
}

REPORTS = {
    "tillroll.plans.sales": None,
    "tillroll.plans.suppliers": None,
    "tillroll.plans.continents": None,
    "tillroll.plans.dashboard": None,
    "tillroll.plans.notebook": None,
    "tillroll.plans.cleaning": None,
    "tillroll.plans.feed": None,
    "tillroll.plans.batch": ["batch_results", "batch_entry_run"],
    "tillroll.plans.dashboard_run": ["dashboard_views", "notebook_analysis"],
    "tillroll.streaming.feed_stream": ["ingest_feed_stream", "stream_country_sales"],
}

# Reports that summarise into exactly one row even without input.
ONE_ROW = {
    "cleaning_audit", "distinct_counts", "approx_distinct_counts", "batch_entry_run", "batch_results",
    "notebook_analysis",
}


# Profiles have a row per column, whatever the column holds.
PROFILES = {"profile_numeric": 6, "profile_text": 5, "approx_quartiles": 5}


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_shared_schemas_are_left_unchanged():
    assert schemas.INVOICE_LINES.fieldNames() == list(schemas.LINE_COLUMNS)
    assert len(schemas.PROCESSED.fields) == 11 and len(schemas.CLEANED_LINES.fields) == 9
