"""Windowing on Spark's native watermark and state store, for streams that need no side output.

This is the cheapest way to window a stream, but it drops late events. Use it when the watermark
delay covers all out-of-order data, and :mod:`tideline.streaming.lossless` otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import Aggregates, partial_agg_exprs, finish
from tideline.functions.times import DAY_MS
from tideline.functions.windows import (
    Session,
    Sliding,
    Tumbling,
    require_at_least,
    filter_timed_rows,
)

# The watermarked timestamp column. Drop it before writing.
CLOCK_COL = "_clock"

# Spark's watermark starts at 1970 and would drop anything older, so shift the clock column forward.
CLOCK_OFFSET_MS = 1_000_000 * DAY_MS

# Event times the clock column can represent: from the year -768 to about the year 287,000.
CLOCK_RANGE_MS = range(-CLOCK_OFFSET_MS, 9 * 10**15)


def with_watermark_clock(stream: DataFrame, lateness_ms: int) -> DataFrame:
    """Drop rows with no event time and add ``CLOCK_COL`` with a watermark delay of ``lateness_ms``.

    An event time outside ``CLOCK_RANGE_MS`` fails the stream instead of being silently dropped.
    """
    require_at_least(0, lateness_ms=lateness_ms)
    in_range = F.col(EVENT_TIME).between(CLOCK_RANGE_MS[0], CLOCK_RANGE_MS[-1])
    error_message = F.concat(
        F.lit("a timestamp cannot hold this time; use start_windowed: "), EVENT_TIME
    )
    event_time = F.when(~in_range, F.raise_error(error_message)).otherwise(
        F.col(EVENT_TIME)
    )
    clock = F.timestamp_millis(event_time + CLOCK_OFFSET_MS)
    return (
        filter_timed_rows(stream)
        .withColumn(CLOCK_COL, clock)
        .withWatermark(CLOCK_COL, _format_duration(lateness_ms))
    )


def aggregate_closed_windows(
    stream: DataFrame,
    keys: Sequence[str],
    windows: Tumbling | Sliding | Session,
    aggregates: Aggregates,
) -> DataFrame:
    """Aggregate a stream from :func:`with_watermark_clock`; append mode emits each window once.

    The result has ``CLOCK_COL`` set to just before each window's end, so it can be windowed again.
    """
    if isinstance(windows, Session):
        # Spark also merges sessions that only touch. Subtract a microsecond to keep them separate.
        window = F.session_window(
            CLOCK_COL, f"{windows.gap_ms * 1000 - 1} microseconds"
        )
    else:
        size_ms = windows.size_ms
        slide_ms = windows.slide_ms if isinstance(windows, Sliding) else size_ms
        # Spark does not support slide > size, so pad each window's start and drop rows in the gaps.
        padding_ms = max(slide_ms - size_ms, 0)
        if padding_ms:
            stream = stream.filter(
                F.pmod(clock_to_event_time(F.col(CLOCK_COL)), slide_ms) < size_ms
            )
        start_offset_ms = (CLOCK_OFFSET_MS - padding_ms) % slide_ms
        window = F.window(
            CLOCK_COL,
            *map(_format_duration, (size_ms + padding_ms, slide_ms, start_offset_ms)),
        )
    partial_aggs = stream.groupBy(*keys, window.alias("_window")).agg(
        *partial_agg_exprs(aggregates)
    )
    bounds = [
        *window_bounds(F.col("_window"), windows),
        F.window_time("_window").alias(CLOCK_COL),
    ]
    return finish(partial_aggs.select(*keys, *bounds, *aggregates), aggregates)


def window_bounds(
    window: Column, windows: Tumbling | Sliding | Session
) -> list[Column]:
    """Return the event-time start and end of an :func:`aggregate_closed_windows` grouping window."""
    start = clock_to_event_time(window["start"])
    end = clock_to_event_time(window["end"])
    if isinstance(windows, Session):
        return [start.alias(WINDOW_START), (end + 1).alias(WINDOW_END)]
    return [(end - windows.size_ms).alias(WINDOW_START), end.alias(WINDOW_END)]


def clock_to_event_time(timestamp: Column) -> Column:
    """Convert a clock timestamp back to event time in milliseconds."""
    return F.unix_millis(timestamp) - CLOCK_OFFSET_MS


def watermark_from_clock(clock_ms: int) -> int | None:
    """Convert a Spark-reported watermark to event time. Its initial value 0 means no watermark."""
    return clock_ms - CLOCK_OFFSET_MS if clock_ms else None


def _format_duration(milliseconds: int) -> str:
    return f"{milliseconds} milliseconds"
