"""Text normalisation: outer Unicode whitespace and upper-casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property, in code-point order:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space (2000-200A),
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column | str) -> Column:
    """Remove outer Unicode whitespace; inner spaces stay, null stays null.

    ``trim`` only removes the ASCII space, so tabs and no-break spaces would
    survive it; ``btrim`` with the full set is a plain JVM string scan.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def invoice_key(col: Column | str) -> Column:
    """Invoice number as text without outer whitespace, for supplier matching."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_text(c.cast("string"))


def normalize_description(col: Column | str) -> Column:
    """Product name stripped of outer whitespace and upper-cased (all Unicode letters)."""
    return F.upper(strip_text(col))
