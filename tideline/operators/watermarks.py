"""Watermarks over a table whose ``seq`` column records arrival order.

A watermark asserts that no earlier event time will follow. A *feed* is a table of events with a
``watermark_ms`` column, which holds the watermark, if any, that each row emits for later rows.
The current watermark is the maximum emitted so far: it is global across keys and never decreases.
A policy determines the watermark that each row emits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import WATERMARK, SEQ, EVENT_TIME, WM_BEFORE
from tideline.functions.times import LONG_MIN, long
from tideline.functions.windows import require_at_least, filter_timed_rows
from tideline.operators.running import running_max, running_min, with_running_aggregates
from tideline.runtime.scratch import materialize


@dataclass(frozen=True)
class HoldBack:
    """A policy where the watermark lags the maximum event time by ``lateness_ms``.

    It advances after every event, or only between batches if ``per_event`` is false, in which case
    the order within a batch does not matter.
    """

    lateness_ms: int
    per_event: bool = True

    has_marks = False

    def __post_init__(self):
        require_at_least(0, lateness_ms=self.lateness_ms)

    def feed(self, events: DataFrame) -> DataFrame:
        return events.withColumn(WATERMARK, F.col(EVENT_TIME) - self.lateness_ms)


@dataclass(frozen=True)
class Supplied:
    """A policy where sources emit watermark rows between their events; see :func:`interleave`."""

    per_event = True
    has_marks = True

    def feed(self, events: DataFrame) -> DataFrame:
        if WATERMARK not in events.columns:
            raise ValueError(f"supplied watermarks need a {WATERMARK} column")
        return events


WatermarkPolicy = HoldBack | Supplied


def interleave(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Union events and ``(seq, watermark_ms)`` rows that share a ``seq`` numbering into one feed."""
    return events.unionByName(
        watermarks.filter(F.col(WATERMARK).isNotNull()), allowMissingColumns=True
    )


def drop_watermark_rows(feed: DataFrame) -> DataFrame:
    """Drop the watermark-only rows and the watermark column from a feed."""
    if WATERMARK not in feed.columns:
        return feed
    return feed.filter(F.col(EVENT_TIME).isNotNull() | F.col(WATERMARK).isNull()).drop(
        WATERMARK
    )


def untimed(feed: DataFrame) -> DataFrame:
    """Return the events with a null event time."""
    return drop_watermark_rows(feed).filter(F.col(EVENT_TIME).isNull())


def stamp(
    feed: DataFrame, keys: Sequence[str] = (), resume_ms: int | None = None
) -> DataFrame:
    """Add ``wm_before``, the watermark in effect when each row arrived; null before the first one.

    With ``keys``, the watermark is tracked per key. ``resume_ms`` is the last watermark from
    previous batches. A watermark applies only to events with a strictly larger ``seq``.
    """
    if WATERMARK not in feed.columns:
        return feed.withColumn(WM_BEFORE, long(resume_ms))
    events_first = F.col(EVENT_TIME).isNull()
    watermarked = with_running_aggregates(
        feed, [SEQ, events_first], {WM_BEFORE: running_max(WATERMARK)}, keys
    )
    return watermarked.withColumn(WM_BEFORE, F.greatest(WM_BEFORE, long(resume_ms)))


def store_stamped(feed: DataFrame, resume_ms: int | None = None) -> DataFrame:
    """Materialize the timestamped events from :func:`stamp` in a scratch table for repeated reads."""
    return materialize(
        filter_timed_rows(stamp(feed, resume_ms=resume_ms)).drop(WATERMARK), "stamped"
    ).rows


def with_watermark_progress(feed: DataFrame) -> DataFrame:
    """Apply :func:`stamp`, then add the watermark after each row and whether the row advanced it."""
    wm_after = F.greatest(WM_BEFORE, WATERMARK)
    advanced = ~wm_after.eqNullSafe(F.col(WM_BEFORE))
    return stamp(feed).withColumns({"wm_after": wm_after, "advanced": advanced})


def closed_by(reached_end: Column) -> Column:
    """Return the reason a window closed, given whether the watermark ever reached its end."""
    return F.when(reached_end, "watermark").otherwise("flush")


def slowest_source_watermarks(
    events: DataFrame, source_col: str, lateness_ms: int
) -> DataFrame:
    """Return ``(seq, watermark_ms)`` rows that lag the slowest source by ``lateness_ms``.

    No watermark is emitted until every source has sent an event. A source's progress (maximum event
    time) at any point is the value its next update will replace, or its final value. The slowest
    progress is therefore a running minimum over those updates in reverse order, and needs no column
    or row per source.
    """
    require_at_least(0, lateness_ms=lateness_ms)
    events = filter_timed_rows(events).select(SEQ, source_col, EVENT_TIME)
    final_ms = (
        events.groupBy(source_col)
        .agg(F.max(EVENT_TIME).alias(EVENT_TIME))
        .agg(F.min(EVENT_TIME))
        .first()[0]
    )
    prev_progress = F.coalesce("progress", long(LONG_MIN))
    updates, n_updates = materialize(
        with_running_aggregates(
            events, [SEQ], {"progress": running_max(EVENT_TIME)}, [source_col]
        )
        .filter(F.col(EVENT_TIME) > prev_progress)
        .select(SEQ, prev_progress.alias("replaced")),
        "source-steps",
    )
    min_progress = F.least("to_be_replaced", long(final_ms))
    reverse_order = [F.bitwise_not(SEQ)]
    return (
        with_running_aggregates(
            updates,
            reverse_order,
            {"to_be_replaced": running_min("replaced")},
            n_rows=n_updates,
        )
        .filter(min_progress > F.col("replaced"))
        .select(SEQ, (min_progress - lateness_ms).alias(WATERMARK))
    )
