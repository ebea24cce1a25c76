"""Row predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_cancelled(invoice_no: Column | str = "InvoiceNo", prefix: str = "C") -> Column:
    """True when the invoice number starts with ``prefix``, case-sensitive and untrimmed.

    A null invoice number is not cancelled (it counts as a valid sale), so the
    predicate is never null and the valid/cancelled split loses no row.  To keep
    only one side, filter on ``starts_cancelled`` or ``not_cancelled``, which a
    Parquet scan can apply.
    """
    return F.coalesce(starts_cancelled(invoice_no, prefix), F.lit(False))


def starts_cancelled(invoice_no: Column | str = "InvoiceNo", prefix: str = "C") -> Column:
    """``is_cancelled`` for filters: null, not false, for a null invoice number."""
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return c.startswith(prefix)


def not_cancelled(invoice_no: Column | str = "InvoiceNo", prefix: str = "C") -> Column:
    """The opposite of ``is_cancelled``, for filters."""
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return c.isNull() | ~c.startswith(prefix)
