"""Strict integer parsing for flow and lookup fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


INT_MIN = -2147483648
INT_MAX = 2147483647


def strict_long(text: Column) -> Column:
    """Parse a signed decimal integer; NULL if malformed or outside 64 bits.

    An optional sign, then ASCII digits only: no spaces, decimals or exponents.
    ``try_cast`` alone would accept padding around the digits, so the first and
    last characters are checked too, which costs far less than a pattern.
    """
    starts = (text >= "+") & (text < ":")
    return F.when(starts & F.substring(text, -1, 1).between("0", "9"), text.try_cast("bigint"))


def in_int_range(value: Column) -> Column:
    return value.between(INT_MIN, INT_MAX)
