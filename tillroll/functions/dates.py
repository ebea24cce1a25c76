"""Zone-less times: epoch milliseconds, months and hours.

Every time here is a ``timestamp_ntz``; conversions go through an NTZ epoch so
they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(millis: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00 to a zone-less timestamp."""
    return F.timestamp_add("MILLISECOND", _col(millis), F.expr(_EPOCH))


def to_epoch_millis(ts: Column | str) -> Column:
    """A zone-less timestamp to milliseconds since 1970-01-01 00:00."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), _col(ts))


def from_epoch_micros(micros: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 to a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(_EPOCH))


def to_epoch_micros(ts: Column | str) -> Column:
    """A zone-less timestamp to microseconds since 1970-01-01 00:00."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def invoice_month(ts: Column | str = "InvoiceDate") -> Column:
    """Calendar month as 'yyyy-MM' text, which sorts chronologically."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ts: Column | str = "InvoiceDate") -> Column:
    """First day of the calendar month, as a date (a cheap grouping key)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_label(month: Column | str) -> Column:
    """A month-start date as 'yyyy-MM' text."""
    return F.date_format(_col(month), "yyyy-MM")


def invoice_hour(ts: Column | str = "InvoiceDate") -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts))


def parse_invoice_dates(text: Column | str, pattern: str | None = None) -> Column:
    """Date-time text to a zone-less timestamp ('2010-12-01 08:26' or ISO forms).

    With ``pattern`` (a Spark datetime pattern) other layouts are read.  Text
    that does not parse is an error, so bad dates stop the job rather than
    vanish.
    """
    c = _col(text)
    return F.to_timestamp_ntz(c, F.lit(pattern)) if pattern else c.cast("timestamp_ntz")
