"""Wall-clock time expressions on zone-less timestamps.

Trip and weather times are naive local wall-clock values. Spark's
``date_trunc`` goes through the session time zone, so truncation here is
rebuilt from the calendar fields instead: 02:30 on a clock-change day stays
02:00 of that day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """The timestamp with minutes, seconds and fractions set to zero (timestamp_ntz)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's date, as timestamp_ntz."""
    return F.to_date(ts).cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Wall-clock minutes from start to end, fractional."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def day_of_week_sunday0(ts: Column) -> Column:
    """Weekday with Sunday = 0 .. Saturday = 6, as bigint."""
    return (F.dayofweek(ts) - 1).cast("bigint")


def month_label(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def year_ranges(ts: Column, years: list[int]) -> Column:
    """``year(ts) IN years`` written as half-open ranges so Parquet can prune on it."""
    cond = None
    for year in sorted(set(years)):
        lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
        part = (ts >= lo) & (ts < hi)
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def month_span(months: list[str] | tuple[str, ...]) -> tuple[str, str]:
    """First day of the earliest month and last day of the latest, as ISO dates."""
    ordered = sorted(set(months))
    if not ordered:
        raise ValueError("at least one month is required")
    first = f"{ordered[0]}-01"
    year, month = (int(p) for p in ordered[-1].split("-"))
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    import datetime as _dt
    last = _dt.date(nxt_year, nxt_month, 1) - _dt.timedelta(days=1)
    return first, last.isoformat()


def hours_in_span(months: list[str] | tuple[str, ...]) -> int:
    """Upper bound on distinct wall-clock hours within the month span (plus a DST slack)."""
    import datetime as _dt
    first, last = month_span(months)
    days = (_dt.date.fromisoformat(last) - _dt.date.fromisoformat(first)).days + 1
    return days * 24 + days // 30 + 2


def months_until(last: str, first: str) -> tuple[str, ...]:
    """All months 'YYYY-MM' from ``first`` to ``last``; only ``last`` if it comes before."""
    number = lambda month: int(month[:4]) * 12 + int(month[5:]) - 1
    return tuple(f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(number(first), number(last) + 1)) or (last,)
