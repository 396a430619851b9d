"""Rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 0) -> Column:
    """Round to ``places`` decimals, half to even on the exact double value.

    ``rint(x * 10^d) / 10^d``: the scaled value is rounded with IEEE half-even,
    which is what NumPy does; Spark's ``round`` and ``bround`` work in decimal
    and differ on values such as 1.015.
    """
    if places == 0:
        return F.rint(x)
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def to_int_half_even(x: Column, is_fractional: bool) -> Column:
    """Integer conversion rounding half to even; NaN or out-of-range becomes NULL."""
    if is_fractional:
        return F.rint(x).try_cast("int")
    return x.try_cast("int")
