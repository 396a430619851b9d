"""Report labels, rounded half to even on the exact value of the double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _label(before: str, x: Column, digits: str, after: str) -> Column:
    return F.concat(F.lit(before), F.call_function("format_number", x, F.lit(digits)), F.lit(after))


def millions_label(x: Column) -> Column:
    """22010000 -> '22.0M'."""
    return _label("", x.cast("double") / F.lit(1e6), "0.0", "M")


def dollars_label(x: Column) -> Column:
    """1.115 -> '$1.11', as the double lies below 1.115."""
    return _label("$", x.cast("double"), "0.00", "")


def miles_label(x: Column) -> Column:
    return _label("", x.cast("double"), "0.0", " mi")


def integer_label(x: Column) -> Column:
    return F.format_string("%d", x.cast("bigint"))


def signed_percent_label(x: Column) -> Column:
    """22.4 -> '+22%', -3.2 -> '-3%', 0 -> '+0%'; NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string("%+d%%", F.rint(x).cast("bigint")))
