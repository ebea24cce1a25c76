"""Linking cancelled invoice lines to the sales they reverse."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tillroll
from tillroll.functions import invoice_month, money_total, not_cancelled, starts_cancelled, to_money
from tillroll.operators.cleaning import complete_lines, distinct_whole_lines, processed_from_distinct, with_amount
from tillroll.sources.shipping import ship_package

MATCHED = (
    "InvoiceNo string, StockCode string, CustomerID bigint, Quantity bigint, InvoiceDate timestamp_ntz, "
    "UnitPrice double, SaleInvoiceNo string, SaleDate timestamp_ntz, SalePrice double"
)
_NO_DATE = np.iinfo("int64").min
_COLUMNS = ["InvoiceNo", "StockCode", "CustomerID", "Quantity", "InvoiceDate", "UnitPrice"]


def match_cancellations(lines: DataFrame) -> DataFrame:
    """One row per cancelled line, with its price and the sale it reverses or nulls.

    Per customer and product, cancelled lines are served by time, then invoice
    number, quantity and price.  Each takes its units from the latest sale before
    it that has that many left, so no sale is reversed beyond its quantity.  That
    order makes it a sequential job for each customer's purchases of one product;
    only products that the customer cancelled at all are gathered.  They pass by
    in order of time, and only sales with units left are held.
    """
    kept = complete_lines(distinct_whole_lines(lines)).select(*_COLUMNS)
    cancelled = kept.where(starts_cancelled() & (F.col("Quantity") < 0))
    sales = kept.where(not_cancelled() & (F.col("Quantity") > 0))
    reversed_at_all = cancelled.select("CustomerID", "StockCode").distinct()
    events = cancelled.unionByName(sales.join(reversed_at_all, ["CustomerID", "StockCode"], "left_semi"))
    ship_package(lines.sparkSession, tillroll)
    in_turn = events.repartition("CustomerID", "StockCode").sortWithinPartitions(
        "CustomerID", "StockCode", "InvoiceDate", F.col("Quantity") < 0, "InvoiceNo", "Quantity", "UnitPrice")
    return in_turn.mapInPandas(_match, MATCHED)


def _nulls_first(value) -> tuple:
    return (0,) if pd.isna(value) else (1, value)


def _match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Serve the cancelled lines as they come; a group may go on in the next batch."""
    group, left = None, {}
    for batch in batches:
        dates = batch["InvoiceDate"].to_numpy("datetime64[us]").astype("int64")
        served, found = [], []
        for i, (row, date) in enumerate(zip(batch.itertuples(index=False), dates.tolist(), strict=True)):
            key = row.CustomerID, _nulls_first(row.StockCode)
            if key != group:
                group, left = key, {}
            if row.Quantity < 0:
                served.append(i)
                found.append(_take(left, -row.Quantity))
            elif date != _NO_DATE:
                # The smallest is the latest sale, and of equal times the first invoice and price.
                heappush(left.setdefault(row.Quantity, []), (-date, _nulls_first(row.InvoiceNo), _nulls_first(row.UnitPrice)))
        sales = [sale or (-_NO_DATE, (0,), (0,)) for sale in found]
        yield batch.iloc[served][_COLUMNS].reset_index(drop=True).assign(
            SaleInvoiceNo=pd.Series([invoice[-1] if invoice[0] else None for _, invoice, _ in sales], dtype=object),
            SaleDate=np.array([-date for date, _, _ in sales], dtype="int64").view("datetime64[us]"),
            SalePrice=pd.Series([price[-1] if price[0] else None for _, _, price in sales], dtype="float64"))


def _take(left: dict[int, list[tuple]], units: int) -> tuple | None:
    """Take units from the latest sale that has that many; ``left`` holds a heap of sales per number of units left."""
    best = min(((sales[0], has) for has, sales in left.items() if has >= units), default=None)
    if best is None:
        return None
    sale, has = best
    heappop(left[has])
    if not left[has]:
        del left[has]
    if has > units:
        heappush(left.setdefault(has - units, []), sale)
    return sale


def net_sales_by_month(lines: DataFrame) -> DataFrame:
    """Revenue per month of valid lines, less the cancelled lines that reverse a sale of that month."""
    valid = processed_from_distinct(distinct_whole_lines(lines)).select("YearMonth", F.col("TotalAmount").alias("Sold"))
    reversed_sales = with_amount(match_cancellations(lines)).where("SaleDate is not null").select(
        invoice_month("SaleDate").alias("YearMonth"), F.col("TotalAmount").alias("Taken"))
    months = valid.unionByName(reversed_sales, allowMissingColumns=True).groupBy("YearMonth").agg(
        money_total("Sold").alias("Revenue"), (-money_total("Taken")).alias("Reversed"))
    return months.select("YearMonth", to_money("Revenue").alias("Revenue"), to_money("Reversed").alias("Reversed"),
                         to_money(F.col("Revenue") - F.col("Reversed")).alias("NetRevenue"))
