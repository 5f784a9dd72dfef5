"""Epoch millisecond arithmetic that handles negative timestamps and any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def long(value: int | Column | None) -> Column:
    """Return ``value`` as a BIGINT column, even if it would fit in an INT."""
    return F.lit(value).cast("long")


def floor_to(time: Column | str, step_ms: int | Column) -> Column:
    """Round ``time`` down to a multiple of ``step_ms``."""
    time = as_column(time)
    return time - F.pmod(time, long(step_ms))


def floor_div(dividend: Column | str, divisor: int | Column) -> Column:
    """Perform integer division, rounding towards negative infinity rather than zero."""
    return F.call_function("div", floor_to(dividend, divisor), long(divisor))


def steps_covering(
    start: Column | str, end: Column | str, step_ms: int | Column
) -> Column:
    """Return the start of each aligned step overlapping the non-empty interval ``[start, end)``."""
    last_step_start = floor_to(as_column(end) - 1, step_ms)
    return F.sequence(floor_to(start, step_ms), last_step_start, long(step_ms))


def wall_clock_to_millis(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch milliseconds, rounding down."""
    return floor_div(
        F.timestamp_diff("MICROSECOND", _epoch(), as_column(timestamp)), 1_000
    )


def millis_to_wall_clock(time: Column | str) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MILLISECOND", as_column(time), _epoch())


def millis_to_date(time: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(time, DAY_MS).cast("int"))


def date_to_millis(date: Column | str) -> Column:
    """Return midnight UTC at the start of ``date`` as epoch milliseconds."""
    return F.unix_date(date).cast("long") * DAY_MS


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
