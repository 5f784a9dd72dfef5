"""Session windows over a complete table: no watermark, and arrival order does not matter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import (
    Aggregates,
    aggregate_states,
    count,
    finish,
    maximum,
    minimum,
)
from tideline.functions.times import floor_to, long
from tideline.functions.windows import require_at_least, filter_timed_rows
from tideline.operators.intervals import merge_intervals, join_spans
from tideline.operators.running import (
    Frame,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tideline.runtime.scratch import materialize

# Sizes, in multiples of the gap, of the per-key time block one task merges and of a range-join tile.
BLOCK_GAPS = 4096
GAPS_PER_TILE = 4

ISOLATED = "_isolated"


def sessionize(
    events: DataFrame, keys: Sequence[str], gap_ms: int | Column, aggregates: Aggregates
) -> DataFrame:
    """Return one row per key and session, spanning from its first event to its last plus the gap.

    A pause exactly equal to the gap starts a new session. The gap may be an expression over the keys.
    """
    partials = build_partial_sessions(events, keys, gap_ms, aggregates)
    return finish(merge_sessions(partials, keys, gap_ms, aggregates), aggregates)


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], gap_ms: int | Column, aggregates: Aggregates
) -> DataFrame:
    """Pre-aggregate events into one interval and state per key and gap-wide time bucket.

    Events in the same bucket always share a session. After this map-side aggregation, a key's row
    count depends on how long it was active rather than on how many events it has.
    """
    if not isinstance(gap_ms, Column):
        require_at_least(1, gap_ms=gap_ms)
    bucketed = filter_timed_rows(events).withColumn(
        "_cell", floor_to(EVENT_TIME, gap_ms)
    )
    aggs_with_bounds = {
        WINDOW_START: minimum(EVENT_TIME),
        WINDOW_END: maximum(EVENT_TIME),
        **aggregates,
    }
    partials = aggregate_states(bucketed, [*keys, "_cell"], aggs_with_bounds).drop(
        "_cell"
    )
    return partials.withColumn(WINDOW_END, F.col(WINDOW_END) + gap_ms)


def merge_sessions(
    partials: DataFrame,
    keys: Sequence[str],
    gap_ms: int | Column,
    aggregates: Aggregates,
) -> DataFrame:
    """Merge overlapping sessions and their states. Accepts any mix of partial and stored sessions."""
    return merge_intervals(partials, keys, gaps_to_ms(BLOCK_GAPS, gap_ms), aggregates)


def merge_confirmed_sessions(
    events: DataFrame, keys: Sequence[str], gap_ms: int, unconfirmed_condition: Column
) -> DataFrame:
    """Merge confirmed events into sessions per time block, and flag the sessions that are final.

    An ``ISOLATED`` session overlaps no other event's interval, so it is complete whether or not
    the events matching ``unconfirmed_condition`` are accepted. The other sessions, including any
    at a block boundary, may need further merging.
    """
    is_unconfirmed, start, end, block_start = map(
        F.col, ("_in_doubt", WINDOW_START, WINDOW_END, "_block")
    )
    block_ms = gaps_to_ms(BLOCK_GAPS, gap_ms)
    flagged = events.withColumn("_in_doubt", unconfirmed_condition)
    partials = build_partial_sessions(flagged, [*keys, "_in_doubt"], gap_ms, {})
    block_window = Window.partitionBy(*keys, "_block").orderBy(WINDOW_START)

    def overlaps_preceding(condition: Column) -> Column:
        max_end = F.max(F.when(condition, end)).over(
            block_window.rowsBetween(*Frame.BEFORE.value)
        )
        return F.coalesce(max_end > start, F.lit(False))

    starts_session = ~is_unconfirmed & ~overlaps_preceding(~is_unconfirmed)
    session_start = F.max(F.when(F.col("_opens"), start)).over(
        block_window.rowsBetween(*Frame.THROUGH.value)
    )
    merged = (
        partials.withColumn("_block", floor_to(WINDOW_START, block_ms))
        .withColumns(
            {"_opens": starts_session, "_reached": overlaps_preceding(is_unconfirmed)}
        )
        .withColumn("_opened", session_start)
        .filter(F.col("_opened").isNotNull())
        .groupBy(*keys, "_block", "_opened")
        .agg(
            F.max(F.when(~is_unconfirmed, end)).alias(WINDOW_END),
            F.max(~is_unconfirmed & F.col("_reached")).alias("_reached"),
            F.min(F.when(is_unconfirmed, start)).alias("_next_doubt"),
        )
        .withColumnRenamed("_opened", WINDOW_START)
    )
    overlaps_unconfirmed = F.col("_reached") | F.coalesce(
        F.col("_next_doubt") < end, F.lit(False)
    )
    at_boundary = (start - block_start < gap_ms) | (end - block_start > block_ms)
    return merged.select(
        *keys,
        WINDOW_START,
        WINDOW_END,
        (~overlaps_unconfirmed & ~at_boundary).alias(ISOLATED),
    )


def label_sessions(
    events: DataFrame, keys: Sequence[str], gap_ms: int, aggregates: Aggregates
) -> DataFrame:
    """Add the session bounds, aggregates and per-key ``session_no`` to each timestamped event."""
    sessions, n_sessions = materialize(
        sessionize(events, keys, gap_ms, aggregates), "sessions"
    )
    session_no_agg = {"session_no": running_sum(long(1), Frame.THROUGH)}
    numbered = with_running_aggregates(
        sessions, [WINDOW_START], session_no_agg, keys, n_sessions
    )
    return join_spans(
        filter_timed_rows(events),
        numbered,
        keys,
        EVENT_TIME,
        gaps_to_ms(GAPS_PER_TILE, gap_ms),
    )


def pauses(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``pause_ms`` between each pair of consecutive distinct event times per key."""
    times, n_times = materialize(
        filter_timed_rows(events).select(*keys, EVENT_TIME).distinct(), "event-times"
    )
    return (
        with_running_aggregates(
            times, [EVENT_TIME], {"previous_ms": running_max(EVENT_TIME)}, keys, n_times
        )
        .filter(F.col("previous_ms").isNotNull())
        .select(*keys, (F.col(EVENT_TIME) - F.col("previous_ms")).alias("pause_ms"))
    )


def compare_gaps(
    events: DataFrame, keys: Sequence[str], gaps_ms: Sequence[int]
) -> DataFrame:
    """Compute session statistics for each candidate gap.

    Returns ``n_sessions``, ``n_single`` (single-event sessions), ``largest_n`` and ``mean_length_ms``.

    Partial sessions for the smallest gap are sorted once and never duplicated per gap. For any
    gap, a partial starts a session if the preceding pause is long enough, and a session's running
    size is the number of events since the latest session start.
    """
    min_gap_ms, n = min(gaps_ms), F.col("n")
    partials = build_partial_sessions(events, keys, min_gap_ms, {"n": count()})
    partials, n_partials = materialize(
        partials.withColumn(WINDOW_END, F.col(WINDOW_END) - min_gap_ms), "pieces"
    )
    aggs = {
        "previous_ms": running_max(WINDOW_END),
        "n_through": running_sum("n", Frame.THROUGH),
    }
    partials = materialize(
        with_running_aggregates(partials, [WINDOW_START], aggs, keys, n_partials),
        "pauses",
    ).rows
    pause = F.col(WINDOW_START) - F.col("previous_ms")
    cumulative_n = F.col("n_through")

    def starts_session(gap_ms: int) -> Column:
        return F.coalesce(
            F.col(WINDOW_START) - gap_ms >= F.col("previous_ms"), F.lit(True)
        )

    def build_gap_stats(gap_ms: int) -> Column:
        session_size = cumulative_n - F.col(f"opened_{gap_ms}")
        duration = (
            F.col(WINDOW_END)
            - F.col(WINDOW_START)
            + F.when(starts_session(gap_ms), gap_ms).otherwise(pause)
        )
        return F.struct(
            long(gap_ms).alias("gap_ms"),
            F.count_if(starts_session(gap_ms)).alias("n_sessions"),
            (F.count_if(session_size == 1) - F.count_if(session_size - n == 1)).alias(
                "n_single"
            ),
            F.max(session_size).alias("largest_n"),
            F.try_divide(F.sum(duration), F.count_if(starts_session(gap_ms))).alias(
                "mean_length_ms"
            ),
        )

    start_offsets = {
        f"opened_{gap_ms}": running_max(
            F.when(starts_session(gap_ms), cumulative_n - n), Frame.THROUGH
        )
        for gap_ms in gaps_ms
    }
    with_offsets = with_running_aggregates(
        partials, [WINDOW_START], start_offsets, keys, n_partials
    )
    return with_offsets.agg(
        F.array(*map(build_gap_stats, gaps_ms)).alias("reports")
    ).select(F.inline("reports"))


def gaps_to_ms(n_gaps: int, gap_ms: int | Column) -> Column:
    """Return ``n_gaps * gap_ms``, falling back to ``gap_ms`` on overflow."""
    return F.coalesce(F.try_multiply(long(gap_ms), F.lit(n_gaps)), long(gap_ms))
