"""Time helpers for wall-clock timestamps without a zone (``timestamp_ntz``).

Nothing here depends on the session time zone: months come from the calendar
date, and spans are exact microsecond differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(ts: Column | str) -> Column:
    """First instant (00:00) of the calendar month of ``ts``, as ``timestamp_ntz``."""
    return F.trunc(_c(ts).cast("date"), "month").cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Calendar date of ``ts``."""
    return _c(ts).cast("date")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar date of ``end`` minus calendar date of ``start``, in days (int)."""
    return F.datediff(_c(end).cast("date"), _c(start).cast("date"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end`` (bigint, may be negative)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero (int)."""
    us = micros_between(start, end)
    whole = F.floor(F.abs(us) / F.lit(MICROS_PER_DAY))
    return F.when(us < 0, -whole).otherwise(whole).cast("int")


def ntz_literal(value) -> Column:
    """A wall-clock literal as ``timestamp_ntz`` (a Python datetime is read without a zone)."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(value, "strftime") else str(value)
    return F.lit(text).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def as_event_time(ts: Column | str) -> Column:
    """A wall-clock time as an instant, reading it as UTC (for watermarks, which need zoned time).

    The mapping is monotone and independent of the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _c(ts)))


def from_event_time(ts: Column | str) -> Column:
    """Inverse of :func:`as_event_time`: the wall-clock ``timestamp_ntz`` of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), F.lit(_EPOCH).cast("timestamp_ntz"))
