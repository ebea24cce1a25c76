"""Money arithmetic.

Line amounts are doubles, as the inputs are.  Totals are summed exactly: each
amount is rounded to six decimals and added as a decimal, so a total does not
depend on how rows fall into partitions and equal totals tie exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_MONEY = DecimalType(38, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str = "Quantity", price: Column | str = "UnitPrice") -> Column:
    """Quantity times unit price, signed and unrounded; null when either is null."""
    return _col(quantity) * _col(price)


def money_total(amount: Column | str) -> Column:
    """Exact sum of the non-null amounts, 0 when there are none (a decimal)."""
    return F.coalesce(F.sum(_col(amount).cast(EXACT_MONEY)), F.lit(0).cast(EXACT_MONEY))


def weighted_money_total(amount: Column | str, weight: Column | str) -> Column:
    """Exact sum of amount times a whole-number weight, 0 when there is no amount."""
    return F.coalesce(
        F.sum(_col(amount).cast(EXACT_MONEY) * _col(weight)), F.lit(0).cast(EXACT_MONEY)
    )


def to_money(total: Column | str) -> Column:
    """A total as the double that reports carry."""
    return _col(total).cast("double")
