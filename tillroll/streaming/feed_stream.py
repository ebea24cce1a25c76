"""Streaming ingest of the web-shop line feed.

The feed is read as a stream of Parquet files in arrival order.  One query
does all of the work:

* **Redelivered copies count once.**  A streaming aggregate keyed by the
  record content keeps, per record, its earliest delivery
  (by ``received_at``, then ``feed_id``) and the micro-batch times at which
  the record was first and last seen.  The state lives in the state store
  (use the RocksDB provider for large feeds), so the check costs one keyed
  lookup per incoming record, not a scan of everything landed so far.  In
  update mode a batch emits only records it touched; a record is new exactly
  when it was first seen in this batch.
* **Each micro-batch lands exactly once.**  ``foreachBatch`` writes the new
  records, the quarantined values and per-batch partial totals into folders
  named after the batch id, replacing whatever a crashed attempt of the same
  batch left.  A restart replays the batch from the same offsets and the same
  state version, so it rewrites identical rows.
* **Running reports** are sums of the per-batch partial totals: revenue per
  country, revenue and record count per sale month, revenue per continent.
  Late records count like any other; nothing is dropped by a watermark.

The result does not depend on batch sizes as long as records arrive in
``received_at`` order, as the feed delivers them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.functions import money_total, month_label, month_start, to_money
from tillroll.operators import enrichment, feed, ranking
from tillroll.sources import tables
from tillroll.sources.work import fresh_work_folder

RECORDS = "records"
QUARANTINE = "quarantine"
BY_COUNTRY = "running_country"
BY_MONTH = "running_month"
BY_CONTINENT = "running_continent"


@dataclass
class FeedIngest:
    """Folders of one ingest: landed records, quarantine, running totals and progress."""

    target: str
    checkpoint: str

    def path(self, name: str) -> str:
        return f"{self.target.rstrip('/')}/{name}"


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files: every file in the ``source`` folder.

    When ``source`` is a single file, the stream watches its folder for that
    file name only.
    """
    reader = spark.readStream.schema(schemas.LINE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def first_delivery_updates(stream: DataFrame) -> DataFrame:
    """Per record content: earliest delivery and the batch times it was first and last seen."""
    return (
        stream.withColumn("seen_at", F.current_timestamp())
        .groupBy(*schemas.FEED_CONTENT_COLUMNS)
        .agg(
            F.min(feed.delivery()).alias("first"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )


def new_records(updates: DataFrame) -> DataFrame:
    """Records of an update batch that were first seen in that batch, as raw feed rows."""
    return updates.where(F.col("first_seen") == F.col("last_seen")).select(
        *feed.delivery_columns("first"), *schemas.FEED_CONTENT_COLUMNS
    )


def _valid_amounts(typed: DataFrame) -> DataFrame:
    return feed.valid_records(typed)


def batch_totals(typed: DataFrame, continents: DataFrame) -> dict[str, DataFrame]:
    """Partial totals of one batch's new, typed records."""
    valid = _valid_amounts(typed)
    by_country = (
        ranking.non_null_keys(valid, ["Country"])
        .groupBy("Country")
        .agg(money_total("Amount").alias("Revenue"))
    )
    by_month = (
        valid.where(F.col("InvoiceDate").isNotNull())
        .groupBy(month_start().alias("Month"))
        .agg(money_total("Amount").alias("Revenue"), F.count(F.lit(1)).alias("Records"))
    )
    by_continent = (
        enrichment.attach_continents(by_country, continents, how="inner")
        .groupBy("Continent")
        .agg(F.sum("Revenue").alias("Revenue"))
    )
    return {BY_COUNTRY: by_country, BY_MONTH: by_month, BY_CONTINENT: by_continent}


def _write_batch(ingest: FeedIngest, continents: DataFrame):
    def write(updates: DataFrame, batch_id: int) -> None:
        # Kept, so that the stateful stage runs once for all outputs.
        fresh = new_records(updates).persist()
        typed = feed.typed_feed(fresh)
        try:
            part = f"batch={batch_id}"
            typed.drop("Rejected").write.mode("overwrite").parquet(f"{ingest.path(RECORDS)}/{part}")
            feed.feed_rejects(fresh).write.mode("overwrite").parquet(f"{ingest.path(QUARANTINE)}/{part}")
            for name, totals in batch_totals(typed, continents).items():
                totals.write.mode("overwrite").parquet(f"{ingest.path(name)}/{part}")
        finally:
            fresh.unpersist()

    return write


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    continents: DataFrame,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, FeedIngest]:
    """Start the ingest of the feed files under ``source`` into ``target``.

    ``checkpoint`` keeps the stream's progress and state (``target/_progress``
    by default); restarting with the same folders resumes where the last run
    committed.  With ``available_now`` the query processes what is there and
    stops; otherwise it runs every ``processing_time``.
    """
    ingest = FeedIngest(target=target, checkpoint=checkpoint or f"{target.rstrip('/')}/_progress")
    updates = first_delivery_updates(feed_stream(spark, source, max_files_per_trigger))
    lookup = continents.select("Country", "Continent")
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_write_batch(ingest, lookup))
        .option("checkpointLocation", ingest.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), ingest


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batch folders of one output; empty when no batch wrote any."""
    try:
        return spark.read.parquet(path).drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def landed_records(spark: SparkSession, ingest: FeedIngest) -> DataFrame:
    """The kept records: typed, one per first delivery."""
    df = read_parts(spark, ingest.path(RECORDS), schemas.TYPED_FEED.simpleString())
    return schemas.conform(df, schemas.TYPED_FEED, "landed feed records")


def quarantined_values(spark: SparkSession, ingest: FeedIngest) -> DataFrame:
    return read_parts(spark, ingest.path(QUARANTINE), schemas.FEED_REJECTS.simpleString())


def running_country_sales(spark: SparkSession, ingest: FeedIngest) -> DataFrame:
    parts = read_parts(spark, ingest.path(BY_COUNTRY), "Country string, Revenue decimal(38,6)")
    return parts.groupBy("Country").agg(to_money(F.sum("Revenue")).alias("TotalAmount"))


def running_monthly_stats(spark: SparkSession, ingest: FeedIngest) -> DataFrame:
    parts = read_parts(spark, ingest.path(BY_MONTH), "Month date, Revenue decimal(38,6), Records bigint")
    return parts.groupBy("Month").agg(
        to_money(F.sum("Revenue")).alias("TotalSales"), F.sum("Records").cast("bigint").alias("TransactionCount")
    ).select(month_label("Month").alias("YearMonth"), "TotalSales", "TransactionCount")


def running_continent_sales(spark: SparkSession, ingest: FeedIngest) -> DataFrame:
    parts = read_parts(spark, ingest.path(BY_CONTINENT), "Continent string, Revenue decimal(38,6)")
    return parts.groupBy("Continent").agg(to_money(F.sum("Revenue")).alias("TotalAmount"))


def run_feed_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> FeedIngest:
    """Ingest the folder's ``line_feed`` table to completion into a fresh working folder."""
    target = fresh_work_folder(spark, "feed-ingest")
    query, ingest = start_feed_ingest(
        spark,
        tables.table_path(folder, "line_feed"),
        target,
        tables.country_continents(spark, folder),
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"feed ingest failed: {query.exception()}")
    return ingest


def ingest_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a landed table and return the kept, typed records."""
    return landed_records(spark, run_feed_ingest(spark, folder))


def stream_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per country over the streamed feed, once every record is read."""
    return running_country_sales(spark, run_feed_ingest(spark, folder))


def stream_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue and record count per sale month over the streamed feed."""
    return running_monthly_stats(spark, run_feed_ingest(spark, folder))


def stream_continent_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per continent over the streamed feed."""
    return running_continent_sales(spark, run_feed_ingest(spark, folder))


def _kept_sql() -> str:
    from tillroll.plans.feed import _FIRST_CTE, _num, _ts, _whole

    return _FIRST_CTE + f""",
typed AS (
    SELECT feed_id, received_at, InvoiceNo, StockCode, Description, {_num('Quantity')} AS Quantity,
           {_ts('InvoiceDate')} AS InvoiceDate, {_num('UnitPrice')} AS UnitPrice,
           {_whole('CustomerID')} AS CustomerID, Country
    FROM first),
valid AS (
    SELECT *, Quantity * UnitPrice AS Amount FROM typed
    WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL AND NOT coalesce(starts_with(InvoiceNo, 'C'), false))
"""


INGEST_FEED_STREAM_SQL = _kept_sql() + """
SELECT feed_id, received_at, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM typed
"""

STREAM_COUNTRY_SALES_SQL = _kept_sql() + """
SELECT Country, CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS TotalAmount
FROM valid WHERE Country IS NOT NULL GROUP BY Country
"""

STREAM_MONTHLY_STATS_SQL = _kept_sql() + """
SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth,
       CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS TotalSales, count(*) AS TransactionCount
FROM valid WHERE InvoiceDate IS NOT NULL GROUP BY 1
"""

STREAM_CONTINENT_SALES_SQL = _kept_sql() + """
SELECT c.Continent, CAST(coalesce(sum(CAST(v.Amount AS DECIMAL(38,6))), 0) AS DOUBLE) AS TotalAmount
FROM valid v JOIN country_continents c ON c.Country = v.Country GROUP BY c.Continent
"""
