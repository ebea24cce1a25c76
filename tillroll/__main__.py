"""Command line: run the batch job, land workbooks or ingest the feed.

    python -m tillroll batch LINES SUPPLIERS CONTINENTS OUT
    python -m tillroll batch-files FILES_FOLDER CONTINENTS OUT
    python -m tillroll refresh-reports PROCESSED ENRICHED CONTINENT_POINTS OUT
    python -m tillroll land-workbooks SOURCE_FOLDER TARGET_FOLDER
    python -m tillroll ingest-feed SOURCE_FOLDER TARGET_FOLDER CONTINENTS [--every INTERVAL]

LINES is a Parquet dataset of invoice lines (for example landed workbooks);
SUPPLIERS and CONTINENTS are CSV files (``*.csv``) or Parquet datasets.
FILES_FOLDER holds order workbooks (``*.xlsx``) and supplier CSV files as
delivered.  PROCESSED and ENRICHED are the exports of an earlier batch run.
Spark settings come from spark-submit or SPARK_* environment as usual.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

if __package__ in (None, ""):
    # Run as a file (spark-submit tillroll/__main__.py): import the package from beside it.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session() -> SparkSession:
    from tillroll.session import get_session

    return get_session("tillroll")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch", help="clean, report and export")
    for name in ("lines", "suppliers", "continents", "out"):
        b.add_argument(name)
    b.add_argument("--suppliers-format", choices=("csv", "parquet"), help="default: by file extension")
    b.add_argument("--continents-format", choices=("csv", "parquet"), help="default: by file extension")
    d = sub.add_parser("batch-files", help="the batch job from workbooks and supplier CSV files")
    for name in ("files", "continents", "out"):
        d.add_argument(name)
    r = sub.add_parser("refresh-reports", help="refresh the dashboard and notebook tables from stored exports")
    for name in ("processed", "enriched", "points", "out"):
        r.add_argument(name)
    w = sub.add_parser("land-workbooks", help="load new workbooks into a Parquet table")
    w.add_argument("source")
    w.add_argument("target")
    f = sub.add_parser("ingest-feed", help="ingest new feed files (restartable)")
    f.add_argument("source")
    f.add_argument("target")
    f.add_argument("continents")
    f.add_argument("--every", help="keep running, one micro-batch per interval (e.g. '1 minute')")
    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "batch":
        from tillroll.plans.batch import headline_answers, run_batch

        res = run_batch(
            spark,
            args.lines,
            args.suppliers,
            args.continents,
            args.out,
            suppliers_format=args.suppliers_format,
            continents_format=args.continents_format,
        )
        answer = headline_answers(res).first()
        print("France spent most on:", answer.BestProduct)
        print("Most lines were sold in the hour from:", answer.BusiestHour)
    elif args.command == "batch-files":
        from pyspark.sql import functions as F

        from tillroll.plans.delivered_batch import run_delivered_batch
        from tillroll.sources import inputs

        files = spark.read.format("binaryFile").load(args.files).select(
            F.col("path").alias("FileName"), F.col("content").alias("Content"))
        rows = run_delivered_batch(spark, files, inputs.read_continents(spark, args.continents), args.out)
        print("report rows stored:", rows.count())
    elif args.command == "refresh-reports":
        from tillroll import schemas
        from tillroll.plans.report_tables import refresh_report_tables
        from tillroll.sources.tables import read_parquet_table

        points = read_parquet_table(spark, args.points, schemas.CONTINENT_POINTS, "continent positions")
        print("report rows stored:", refresh_report_tables(spark, args.processed, args.enriched, points, args.out).count())
    elif args.command == "land-workbooks":
        from tillroll.sources.workbooks import land_workbooks

        print("landed lines:", land_workbooks(spark, args.source, args.target).count())
    else:
        from tillroll.sources import inputs
        from tillroll.streaming.feed_stream import start_feed_ingest

        query, _ = start_feed_ingest(
            spark,
            args.source,
            args.target,
            inputs.read_continents(spark, args.continents),
            available_now=args.every is None,
            processing_time=args.every,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
