"""Unit prices over time: changes of the usual price, and web-shop prices beside the order desk's."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

import tillroll
from tillroll.functions import from_epoch_millis, read_number
from tillroll.operators.asof import attach_latest
from tillroll.operators.cleaning import distinct_lines
from tillroll.operators.feed import first_deliveries
from tillroll.sources.shipping import ship_package

CHANGE_COST = 5
_ANY_PRICE = DecimalType(38, 18)


def daily_prices(lines: DataFrame) -> DataFrame:
    """(StockCode, Day, Price): each day's most frequent price, of equally frequent ones the highest."""
    sold = distinct_lines(lines).where("Quantity > 0 and UnitPrice > 0")
    counted = sold.groupBy("StockCode", F.to_date("InvoiceDate").alias("Day"), "UnitPrice").agg(F.count("*").alias("Lines"))
    return counted.groupBy("StockCode", "Day").agg(F.max(F.struct("Lines", "UnitPrice")).alias("Top")).select(
        "StockCode", "Day", F.col("Top.UnitPrice").alias("Price"))


def usual_prices(prices: np.ndarray, change_cost: int = CHANGE_COST) -> np.ndarray:
    """The usual price on each day, given the prices paid in order of time.

    It costs 1 for each day that differs and ``change_cost`` for each change, and
    the cheapest course wins.  Of equally cheap ones it is the one that is higher
    where they first differ.
    """
    # A change amid days of one price never wins, so each run of equal prices is one step.
    first = np.flatnonzero(np.r_[True, prices[1:] != prices[:-1]])
    days = np.diff(np.r_[first, len(prices)])
    levels, paid = np.unique(prices[first], return_inverse=True)
    # From the last run back: the cost of the days to come for each price that may be usual now.
    costs = np.zeros((len(first) + 1, len(levels)), np.int64)
    for run in range(len(first) - 1, -1, -1):
        ahead = costs[run + 1]
        costs[run] = np.minimum(ahead, ahead.min() + change_cost) + days[run]
        costs[run, paid[run]] -= days[run]
    usual, change = np.empty(len(first), np.int64), np.zeros(len(levels), np.int64)
    for run in range(len(first)):
        total = costs[run] + change
        usual[run] = len(levels) - 1 - total[::-1].argmin()
        change = np.where(np.arange(len(levels)) == usual[run], 0, change_cost)
    return levels[np.repeat(usual, days)]


def price_changes(lines: DataFrame, change_cost: int = CHANGE_COST) -> DataFrame:
    """One row per change of a product's usual price; discounts of a few days change nothing.

    A product reaches its task as one row per day with sales, however many lines it has.
    """
    def changes(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("Day")
        usual = usual_prices(days["Price"].to_numpy(), change_cost)
        at = np.flatnonzero(usual[1:] != usual[:-1]) + 1
        return pd.DataFrame({
            "StockCode": days["StockCode"].iloc[at], "ChangeDate": days["Day"].iloc[at], "OldPrice": usual[at - 1],
            "NewPrice": usual[at], "Difference": usual[at] - usual[at - 1]})

    ship_package(lines.sparkSession, tillroll)
    return daily_prices(lines).groupBy("StockCode").applyInPandas(
        changes, "StockCode string, ChangeDate date, OldPrice double, NewPrice double, Difference double")


def web_price_check(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Each web-shop price beside the one that the order desk last took for the product before that moment."""
    web = first_deliveries(feed).select(
        "feed_id", "StockCode", from_epoch_millis("InvoiceDate").alias("InvoiceDate"),
        read_number("UnitPrice", _ANY_PRICE).cast("double").alias("UnitPrice")).where("UnitPrice is not null and InvoiceDate is not null")
    desk = lines.where("Quantity > 0 and UnitPrice > 0")
    checked = attach_latest(
        web, desk, "StockCode", "InvoiceDate", F.struct(F.col("UnitPrice").alias("Price"), F.col("InvoiceDate").alias("Date")), "Desk")
    return checked.select(
        *web.columns, F.col("Desk.Price").alias("DeskPrice"), F.col("Desk.Date").alias("DeskDate"),
        (F.col("UnitPrice") - F.col("Desk.Price")).alias("Difference"))
