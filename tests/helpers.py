"""Small DataFrames built inside tests."""

from __future__ import annotations

import datetime as dt

from tillroll import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def lines_df(spark, rows):
    """Invoice lines from tuples in declared column order."""
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def links_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SUPPLIER_LINKS)


def continents_df(spark, rows):
    return spark.createDataFrame(rows, schemas.COUNTRY_CONTINENTS)
