"""Cleaning invoice lines and splitting off cancellations.

The order is fixed: whole-row de-duplication, then dropping lines without a
customer or quantity, then filling missing descriptions, then the split on the
invoice number.  Because the fill comes after de-duplication, two lines that
differ only by a missing versus an 'Unknown' description both stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import invoice_hour, invoice_month, is_cancelled, line_amount, not_cancelled, starts_cancelled
from tillroll.operators.enrichment import INVOICE_KEY, with_invoice_key
from tillroll.schemas import LINE_COLUMNS

UNKNOWN_DESCRIPTION = "Unknown"
VALID = "valid"
CANCELLED = "cancelled"
INCOMPLETE = "incomplete"

LINES_PER_TASK = 500_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Remove rows equal in every column; nulls compare equal.

    Planned as a hash aggregate on all columns with a map-side partial step,
    so even a line repeated on a third of all rows collapses before the
    shuffle.  Do not project before this step: the answer depends on every
    column.
    """
    return lines.dropDuplicates()


def distinct_whole_lines(lines: DataFrame) -> DataFrame:
    """``distinct_lines`` for jobs that keep most lines and columns."""
    return by_invoice_time(lines).dropDuplicates()


def dealt(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines dealt to tasks by ``keys``, about ``LINES_PER_TASK`` to each.

    Shuffled lines compress so well that Spark, which merges partitions by their
    compressed size, would give a task more of them than fit in its memory, and
    spill.  So large tables name their number of tasks.  Counting stored lines reads no column.
    """
    tasks = lines.count() // LINES_PER_TASK
    if tasks <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition(*keys)
    return lines.repartition(tasks, *keys)


def by_invoice_time(lines: DataFrame) -> DataFrame:
    """Lines dealt to tasks by invoice and time, so that equal lines meet in one task.

    Few lines have copies, so looking for them before the shuffle would fill each
    reading task's memory and spill.  Lines of one invoice stay side by side, which
    compresses the shuffle well.
    """
    return dealt(lines, "InvoiceNo", "InvoiceDate")


def by_invoice(lines: DataFrame, trimmed: bool = False) -> DataFrame:
    """Lines with their ``INVOICE_KEY``, dealt to tasks by it, for a join with supplier rows that needs no second shuffle.

    ``trimmed`` tells whether the join strips outer whitespace of the invoice number.
    """
    return dealt(with_invoice_key(lines, trimmed), INVOICE_KEY)


def distinct_lines_by_invoice(lines: DataFrame, trimmed: bool = False) -> DataFrame:
    """``distinct_lines`` dealt to tasks as ``by_invoice`` does."""
    return by_invoice(lines, trimmed).dropDuplicates()


def complete_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that have both a customer and a quantity."""
    return lines.where(F.col("CustomerID").isNotNull() & F.col("Quantity").isNotNull())


def fill_descriptions(lines: DataFrame, fill: str = UNKNOWN_DESCRIPTION) -> DataFrame:
    """Replace a missing description; empty text stays as it is."""
    return lines.withColumn("Description", F.coalesce(F.col("Description"), F.lit(fill)))


def only_valid(lines: DataFrame) -> DataFrame:
    """Lines whose invoice number does not start with 'C' (null numbers included)."""
    return lines.where(not_cancelled())


def only_cancelled(lines: DataFrame) -> DataFrame:
    """Lines whose invoice number starts with 'C', case-sensitive and untrimmed."""
    return lines.where(starts_cancelled())


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """Distinct, complete lines with descriptions filled, before the split."""
    return fill_descriptions(complete_lines(distinct_lines(lines)))


def valid_lines(lines: DataFrame) -> DataFrame:
    """The sales lines that reports count: distinct, complete, not cancelled."""
    return only_valid(cleaned_lines(lines))


def cancelled_lines(lines: DataFrame) -> DataFrame:
    """Distinct, complete lines of cancelled invoices."""
    return only_cancelled(cleaned_lines(lines))


def with_amount(lines: DataFrame, name: str = "TotalAmount") -> DataFrame:
    """Add the line amount, quantity times unit price."""
    return lines.withColumn(name, line_amount())


def processed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with TotalAmount, YearMonth ('yyyy-MM') and Hour (0 to 23)."""
    return (
        with_amount(valid_lines(lines))
        .withColumn("YearMonth", invoice_month())
        .withColumn("Hour", invoice_hour())
    )


def processed_from_distinct(distinct: DataFrame) -> DataFrame:
    """``processed_lines`` for lines that are already distinct (a stored distinct table)."""
    valid = only_valid(fill_descriptions(complete_lines(distinct)))
    return (
        with_amount(valid)
        .withColumn("YearMonth", invoice_month())
        .withColumn("Hour", invoice_hour())
    )


def cancelled_from_distinct(distinct: DataFrame) -> DataFrame:
    """``cancelled_lines`` for lines that are already distinct."""
    return only_cancelled(fill_descriptions(complete_lines(distinct)))


def split_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines with ``Side``: 'valid' or 'cancelled'; nothing is dropped by the split."""
    return cleaned_lines(lines).withColumn(
        "Side", F.when(is_cancelled(), F.lit(CANCELLED)).otherwise(F.lit(VALID))
    )


def counted_split(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``Copies``, their number of copies, and ``Side``: valid, cancelled or incomplete.

    Every input row is in one of the copies, so any count of the cleaning follows
    from this table.
    """
    groups = by_invoice_time(lines).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("Copies"))
    incomplete = F.col("CustomerID").isNull() | F.col("Quantity").isNull()
    side = F.when(incomplete, INCOMPLETE).when(is_cancelled(), CANCELLED).otherwise(VALID)
    filled = F.when(incomplete, F.col("Description")).otherwise(F.coalesce("Description", F.lit(UNKNOWN_DESCRIPTION)))
    return groups.withColumns({"Side": side, "Description": filled})


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """One row of counts: RawRows, DuplicateRows, IncompleteRows, ValidRows, CancelledRows.

    One shuffle: lines are grouped on all columns (each group is one distinct
    line and its number of copies), then a global sum of small partial
    results.  RawRows = DuplicateRows + IncompleteRows + ValidRows + CancelledRows.
    """
    groups = by_invoice_time(lines).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    incomplete = F.col("CustomerID").isNull() | F.col("Quantity").isNull()
    cancelled = is_cancelled()
    return groups.agg(
        F.sum("copies").cast("bigint").alias("RawRows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("DuplicateRows"),
        F.count_if(incomplete).cast("bigint").alias("IncompleteRows"),
        F.count_if(~incomplete & ~cancelled).cast("bigint").alias("ValidRows"),
        F.count_if(~incomplete & cancelled).cast("bigint").alias("CancelledRows"),
    ).select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
            for c in ("RawRows", "DuplicateRows", "IncompleteRows", "ValidRows", "CancelledRows")
        ]
    )


def duplicate_line_groups(lines: DataFrame) -> DataFrame:
    """Lines occurring more than once, with their number of ``Copies``."""
    return (
        by_invoice_time(lines).groupBy(*LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Copies"))
        .where(F.col("Copies") >= 2)
    )
