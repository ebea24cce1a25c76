"""What customers do in the web shop, followed while the feed runs: visits, and sales cancelled soon after.

Both streams write each micro-batch to a folder named after it, so a restart
rewrites a batch instead of adding it twice, and a report reads what is there.

* **Visits.**  A batch adds the new records' times, redelivered copies left out.
  The report finds where a customer's visits begin, so records that arrive late
  may extend, join or add visits.
* **Prompt cancellations** are a join of the stream with itself.  A sale and its
  cancellation meet as soon as both are there.  Records wait in the state store
  for as long as a partner may still arrive: ``within_days`` and ``most_late_days``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import from_epoch_millis, is_cancelled, read_whole_number, to_epoch_micros
from tillroll.operators.asof import attach_latest
from tillroll.schemas import FEED_CONTENT_COLUMNS
from tillroll.sources import tables
from tillroll.sources.work import fresh_work_folder
from tillroll.streaming.feed_stream import feed_stream, first_delivery_updates, new_records, read_parts

VISIT_GAP_MINUTES = 30
WITHIN_DAYS = 30
MOST_LATE_DAYS = 60

_TIMES = "CustomerID bigint, InvoiceDate timestamp_ntz, InvoiceNo string, Records bigint"
_PAIRS = (
    "CancelContent string, SaleContent string, CancelReceived timestamp, SaleReceived timestamp, CancelFeedId bigint, "
    "SaleFeedId bigint, CustomerID bigint, StockCode string, CancelDate timestamp_ntz, SaleDate timestamp_ntz"
)


def _customer_records(feed: DataFrame) -> DataFrame:
    """Records with a readable customer and time; both typed."""
    return feed.withColumns({
        "CustomerID": read_whole_number("CustomerID"), "InvoiceDate": from_epoch_millis("InvoiceDate"),
    }).where("CustomerID is not null and InvoiceDate is not null")


def _start(stream: DataFrame, mode: str, target: str, batch_rows: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Write ``batch_rows`` of each micro-batch below ``target`` until everything there is read."""
    root = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_rows(batch).write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")

    return stream.writeStream.outputMode(mode).foreachBatch(write).option(
        "checkpointLocation", f"{root}/_progress").trigger(availableNow=True).start()


def follow_visits(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add the times of all records not read before to ``target``."""
    def times(updates: DataFrame) -> DataFrame:
        return _customer_records(new_records(updates)).groupBy("CustomerID", "InvoiceDate", "InvoiceNo").agg(F.count("*").alias("Records"))

    return _start(first_delivery_updates(feed_stream(spark, source, max_files_per_trigger)), "update", target, times)


def visits(spark: SparkSession, target: str, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits so far; one ends where the customer's next record follows ``gap_minutes`` later or more."""
    times = read_parts(spark, f"{target.rstrip('/')}/rows", _TIMES)
    moments = times.select("CustomerID", "InvoiceDate").distinct()
    # In force from just after it, a moment is the one before the next.
    passed = moments.select("CustomerID", F.expr("InvoiceDate + INTERVAL 1 MICROSECOND").alias("InvoiceDate"), F.col("InvoiceDate").alias("At"))
    follows = attach_latest(moments, passed, "CustomerID", "InvoiceDate", F.col("At"), "Before")
    quiet = F.timestamp_diff("MICROSECOND", F.col("Before"), F.col("InvoiceDate")) >= gap_minutes * 60_000_000
    begins = follows.where(F.col("Before").isNull() | quiet)
    return attach_latest(times, begins, "CustomerID", "InvoiceDate", F.col("InvoiceDate"), "VisitStart").groupBy("CustomerID", "VisitStart").agg(
        F.max("InvoiceDate").alias("VisitEnd"), F.count_distinct("InvoiceNo").alias("Invoices"), F.sum("Records").alias("Records"))


def follow_prompt_cancellations(spark: SparkSession, source: str, target: str, within_days: int = WITHIN_DAYS,
                                most_late_days: int = MOST_LATE_DAYS, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add pairs of a cancellation and a sale up to ``within_days`` older to ``target``, as soon as both have arrived.

    A record that arrives more than ``most_late_days`` after its sale may find its
    partner gone.
    """
    def side(name: str, cancelled: bool) -> DataFrame:
        feed = feed_stream(spark, source, max_files_per_trigger)
        # Copies of a record share this; columns are named in the text, so a null isn't taken for its neighbour's value.
        content = F.md5(F.to_json(F.struct(*FEED_CONTENT_COLUMNS)))
        return _customer_records(feed.withColumn("Content", content)).where(is_cancelled() == cancelled).select(
            F.col("Content").alias(f"{name}Content"), F.timestamp_micros(to_epoch_micros("received_at")).alias(f"{name}Received"), F.col("feed_id").alias(f"{name}FeedId"),
            F.col("CustomerID").alias(f"{name}CustomerID"), F.col("StockCode").alias(f"{name}StockCode"),
            F.col("InvoiceDate").alias(f"{name}Date")).withWatermark(f"{name}Received", "1 day")

    pairs = side("Cancel", True).join(side("Sale", False), F.expr(f"""
        CancelCustomerID = SaleCustomerID AND CancelStockCode = SaleStockCode
        AND SaleDate BETWEEN CancelDate - INTERVAL {within_days} DAYS AND CancelDate
        AND SaleReceived >= CancelReceived - INTERVAL {within_days + most_late_days} DAYS
        AND SaleReceived <= CancelReceived + INTERVAL {most_late_days} DAYS"""))
    found = pairs.withColumnsRenamed({"CancelCustomerID": "CustomerID", "CancelStockCode": "StockCode"}).drop("SaleCustomerID", "SaleStockCode")
    return _start(found, "append", target, lambda batch: batch)


def prompt_cancellations(spark: SparkSession, target: str) -> DataFrame:
    """Cancellations with a sale so far, each with the latest such sale; copies count as the first one delivered."""
    pairs = read_parts(spark, f"{target.rstrip('/')}/rows", _PAIRS)
    first = pairs.groupBy("CancelContent", "SaleContent", "CustomerID", "StockCode", "CancelDate", "SaleDate").agg(
        F.min(F.struct("CancelReceived", "CancelFeedId")).alias("Cancel"), F.min(F.struct("SaleReceived", "SaleFeedId")).alias("Sale"))
    latest = F.max(F.struct("SaleDate", (-F.col("Sale.SaleFeedId")).alias("Order")))
    return first.groupBy("CancelContent", "CustomerID", "StockCode", "CancelDate").agg(
        F.min("Cancel").alias("Cancel"), latest.alias("Latest")).select(
        "Cancel.CancelFeedId", (-F.col("Latest.Order")).alias("SaleFeedId"), "CustomerID", "StockCode", "CancelDate", "Latest.SaleDate")


def _finished(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def web_shop_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's visits to the web shop, once the folder's feed is read."""
    target = fresh_work_folder(spark, "visits")
    _finished(follow_visits(spark, tables.table_path(folder, "line_feed"), target))
    return visits(spark, target)


def web_shop_prompt_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Web-shop sales that the same customer cancelled within 30 days, once the folder's feed is read."""
    target = fresh_work_folder(spark, "prompt-cancellations")
    _finished(follow_prompt_cancellations(spark, tables.table_path(folder, "line_feed"), target))
    return prompt_cancellations(spark, target)


def _records_sql() -> str:
    from tillroll.plans.feed import _FIRST_CTE, _ts, _whole

    return _FIRST_CTE + f""",
records AS (
    SELECT feed_id, InvoiceNo, StockCode, {_whole('CustomerID')} AS CustomerID, {_ts('InvoiceDate')} AS InvoiceDate FROM first
    WHERE {_whole('CustomerID')} IS NOT NULL AND InvoiceDate IS NOT NULL)"""


WEB_SHOP_VISITS_SQL = _records_sql() + f""",
flagged AS (
    SELECT *, coalesce(InvoiceDate - lag(InvoiceDate) OVER one >= INTERVAL {VISIT_GAP_MINUTES} MINUTES, true) AS starts
    FROM records WINDOW one AS (PARTITION BY CustomerID ORDER BY InvoiceDate)),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate, NOT starts ROWS UNBOUNDED PRECEDING) AS visit
    FROM flagged)
SELECT CustomerID, min(InvoiceDate) AS VisitStart, max(InvoiceDate) AS VisitEnd, count(DISTINCT InvoiceNo) AS Invoices, count(*) AS Records
FROM numbered GROUP BY CustomerID, visit
"""

WEB_SHOP_PROMPT_CANCELLATIONS_SQL = _records_sql() + f"""
SELECT c.feed_id AS CancelFeedId, arg_min(s.feed_id, (-epoch_us(s.InvoiceDate), s.feed_id)) AS SaleFeedId, c.CustomerID, c.StockCode,
       c.InvoiceDate AS CancelDate, max(s.InvoiceDate) AS SaleDate
FROM records c JOIN records s ON s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode
     AND s.InvoiceDate BETWEEN c.InvoiceDate - INTERVAL {WITHIN_DAYS} DAYS AND c.InvoiceDate
WHERE starts_with(c.InvoiceNo, 'C') AND NOT starts_with(s.InvoiceNo, 'C')
GROUP BY ALL
"""
