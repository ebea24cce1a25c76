"""Readable sales labels and map-marker styling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The total is rounded half up to four decimals before the unit is chosen.
_LABEL_TOTAL = DecimalType(30, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_label(total: Column | str) -> Column:
    """'1.23M €' from one million, '4.5K €' from one thousand, else '6.70 €'.

    The unit is chosen on the total rounded to four decimals, before the
    shortened value is rounded, so 999,999 gives '1000.0K €'; negative totals
    are never shortened.  Rounding is decimal half up ('1.3K €' for 1,250).
    Scaling multiplies by a decimal constant so the value is rounded once.
    """
    t = _col(total).cast(_LABEL_TOTAL)
    millions = F.round(t * F.lit(Decimal("0.000001")), 2).cast("string")
    thousands = F.round(t * F.lit(Decimal("0.001")), 1).cast("string")
    units = F.round(t, 2).cast("string")
    return (
        F.when(t >= 1_000_000, F.concat(millions, F.lit("M €")))
        .when(t >= 1_000, F.concat(thousands, F.lit("K €")))
        .otherwise(F.concat(units, F.lit(" €")))
    )


def marker_radius(total: Column | str) -> Column:
    """Circle radius: the total in millions, at least 5."""
    return F.greatest(F.lit(5.0), _col(total).cast("double") / F.lit(1_000_000.0))


def marker_caption(continent: Column | str, total: Column | str) -> Column:
    """'Continent: label'."""
    return F.concat(_col(continent), F.lit(": "), sales_label(total))
