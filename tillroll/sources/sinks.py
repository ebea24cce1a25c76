"""Writing the processed table and the semi-cleaned export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import to_epoch_millis

RECORDS_PER_FILE = 1_000_000


def write_processed(processed: DataFrame, path: str, partition_by_month: bool = False) -> None:
    """Write the processed table as Parquet with its declared schema, replacing old output.

    Nulls stay nulls.  ``partition_by_month`` stores one folder per YearMonth,
    so month filters prune whole folders.
    """
    out = schemas.conform(processed, schemas.PROCESSED, "processed table")
    writer = out.write.mode("overwrite")
    if partition_by_month:
        writer = writer.partitionBy("YearMonth")
    writer.parquet(path)


def json_record_columns(df: DataFrame) -> DataFrame:
    """The export's columns with InvoiceDate as epoch milliseconds of the zone-less time."""
    return df.select(
        *[
            to_epoch_millis(F.col(c)).alias(c) if c == "InvoiceDate" else F.col(c)
            for c in df.columns
        ]
    )


def write_json_records(
    df: DataFrame, path: str, compression: str = "none", records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write JSON records, one object per line and file part, with null fields written out.

    Line-delimited parts are written in parallel and read back in parallel.  As each
    record repeats every name, ``compression`` ('gzip') saves nine tenths of the space.  A
    compressed part is read by one task, so parts hold at most ``records_per_file``.
    ``json_records.read_json_records`` also reads files that hold one array.
    """
    records = json_record_columns(df).write.mode("overwrite").option("ignoreNullFields", False)
    records.option("compression", compression).option("maxRecordsPerFile", records_per_file).json(path)
