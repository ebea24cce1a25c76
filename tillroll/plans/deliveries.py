"""Loading order workbooks delivery by delivery, with sales and monthly revenue kept current.

Workbooks that wait together are decoded side by side and loaded together, each
line going to the first delivery that holds it.  The store holds, each with a folder
per load and the delivery's file_id in every row:

* ``lines``: the lines that no earlier delivery held,
* ``processed``: the valid ones among them, as reports read them,
* ``months``: what they add to each month's revenue,
* ``report``: what each delivery added.  It is written last, so a delivery counts as
  loaded only with its report, and a stopped run repeats the load it was at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll import schemas
from tillroll.functions import money_total, to_money
from tillroll.functions.money import EXACT_MONEY
from tillroll.operators.cleaning import by_invoice_time, processed_from_distinct
from tillroll.plans.batch import step
from tillroll.sources import tables, workbooks
from tillroll.sources.work import fresh_work_folder, temporary_work_folder
from tillroll.streaming.feed_stream import read_parts

_REPORT = "file_id bigint, FileName string, Lines bigint, NewLines bigint, ValidLines bigint, Revenue decimal(38,6), load int"
# A stopped run repeats at most so many.
DELIVERIES_PER_LOAD = 500


def load_new_deliveries(spark: SparkSession, files: DataFrame, store: str) -> None:
    """Load the workbooks among ``files`` (file_id, FileName, Content) that ``store`` lacks, by ascending file_id.

    An unreadable workbook stops the run with ``BatchJobError``.  Those before it are
    stored, and nothing of it.
    """
    root = store.rstrip("/")
    reports = read_parts(spark, f"{root}/report", _REPORT).select("file_id", "load").collect()
    loaded, load = {r.file_id for r in reports}, 1 + max((r.load for r in reports), default=-1)
    named = files.where("lower(FileName) like '%.xlsx'").select("file_id", "FileName").orderBy("file_id").collect()
    waiting = [r for r in named if r.file_id not in loaded]
    for load, start in enumerate(range(0, len(waiting), DELIVERIES_PER_LOAD), load):
        due = waiting[start:start + DELIVERIES_PER_LOAD]
        with temporary_work_folder(spark, "deliveries") as work:
            step(f"load {due[0].FileName} to {due[-1].FileName}", lambda: _load(spark, files, root, load, due, work))


def _load(spark: SparkSession, files: DataFrame, root: str, load: int, due: list[Row], work: str) -> None:
    """Store the workbooks ``due``, up to the first unreadable one."""
    def save(table: str, rows: DataFrame) -> DataFrame:
        folder = f"{root}/{table}/load={load}"
        rows.write.mode("overwrite").parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    workbook = F.col("file_id").isin([r.file_id for r in due])
    content = files.where(workbook).select(F.col("file_id").cast("string").alias("path"), F.col("Content").alias("content"))
    # A task for each workbook, however many of them lie in one stored file.
    workbooks.decoded_workbooks(content.repartition(len(due), "path")).write.parquet(work)
    decoded = spark.read.schema(workbooks.DECODED).parquet(work).withColumn("delivery", F.col("_file").cast("bigint"))
    broken = decoded.where("_error is not null").orderBy("delivery").select("delivery", "_error").first()
    readable = [r for r in due if broken is None or r.file_id < broken.delivery]
    if readable:
        delivered = decoded.where(F.col("delivery") <= readable[-1].file_id)
        columns = list(schemas.LINE_COLUMNS)
        new = by_invoice_time(delivered.select(*columns, "delivery")).groupBy(*columns).agg(F.min("delivery").alias("delivery"))
        if load:
            first, last = delivered.agg(F.min("InvoiceDate"), F.max("InvoiceDate")).first()
            # Equal lines have equal times, so only that stretch of the stored lines is read.
            same_time = F.col("InvoiceDate").isNull() | F.col("InvoiceDate").between(F.lit(first), F.lit(last))
            stored = StructType([*schemas.INVOICE_LINES.fields, StructField("load", LongType())])
            known = spark.read.schema(stored).parquet(f"{root}/lines").where((F.col("load") < load) & same_time).alias("known")
            new = new.alias("new").join(known, [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in columns], "left_anti")
        new = save("lines", new)
        valid = save("processed", processed_from_distinct(new))
        save("months", valid.where("YearMonth is not null").groupBy("delivery", "YearMonth").agg(
            money_total("TotalAmount").alias("Revenue")))
        counts = delivered.groupBy("delivery").agg(F.count("*").alias("Lines")).join(
            new.groupBy("delivery").agg(F.count("*").alias("NewLines")), "delivery", "left").join(
            valid.groupBy("delivery").agg(F.count("*").alias("ValidLines"), money_total("TotalAmount").alias("Revenue")), "delivery", "left")
        names = spark.createDataFrame([(r.file_id, r.FileName) for r in readable], "delivery bigint, FileName string")
        none = {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("Lines", "NewLines", "ValidLines")}
        save("report", names.join(counts, "delivery", "left").withColumns(
            {**none, "Revenue": F.coalesce("Revenue", F.lit(0).cast(EXACT_MONEY))}).withColumnRenamed("delivery", "file_id"))
    if broken is not None:
        name = next(r.FileName for r in due if r.file_id == broken.delivery)
        raise ValueError(f"{name}: {broken._error}")


def delivery_report(spark: SparkSession, store: str) -> DataFrame:
    """What each delivery added, one row per workbook, with the revenue so far."""
    so_far = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, 0)
    return read_parts(spark, f"{store.rstrip('/')}/report", _REPORT).select(
        "file_id", "FileName", "Lines", (F.col("Lines") - F.col("NewLines")).alias("RepeatedLines"), "NewLines", "ValidLines",
        to_money("Revenue").alias("Revenue"), to_money(F.sum("Revenue").over(so_far)).alias("RevenueToDate"))


def monthly_revenue(spark: SparkSession, store: str) -> DataFrame:
    """Revenue per month of all deliveries loaded so far."""
    months = read_parts(spark, f"{store.rstrip('/')}/months", "YearMonth string, Revenue decimal(38,6)")
    return months.groupBy("YearMonth").agg(to_money(F.sum("Revenue")).alias("TotalAmount"))


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's delivered workbooks one after another and report what each one added."""
    store = fresh_work_folder(spark, "deliveries")
    load_new_deliveries(spark, spark.read.parquet(tables.table_path(folder, "delivered_files")), store)
    return delivery_report(spark, store)
