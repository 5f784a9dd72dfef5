"""Session windows with a watermark, computed without replaying each key's events sequentially.

The semantics are defined in arrival order. An event's interval ``[time, time + gap)`` merges with
every overlapping session of its key that the watermark has not closed. If there is none, the
event is late when its own interval has also closed, and starts a new session otherwise. A closed
session is never extended, so final sessions can overlap; ``(key, end)`` uniquely identifies one.

Two properties allow this to run in parallel:

1. Clip each interval to the part at or after the watermark on arrival. The clipped intervals
   overlap transitively if and only if their events end up in the same session, regardless of
   order. Merging them gives each session's end and its *span*, and a key's spans are disjoint.
2. A *delayed event*, one that arrived behind the watermark, can only belong to the session whose
   span contains that watermark. If the span also contains its event time, it always does.

Order therefore matters only for delayed events whose interval ends before the start of a span.
Accepting (*rescuing*) one can move the session's start back far enough to overlap the next; see
:mod:`tideline.operators.rescues`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import (
    WINDOW_END,
    IS_LATE,
    SEQ,
    WINDOW_START,
    EVENT_TIME,
    WM_BEFORE,
)
from tideline.functions.aggregates import (
    Aggregates,
    aggregate_states,
    merge_agg_exprs,
    minimum,
)
from tideline.functions.times import floor_to, long
from tideline.functions.windows import Session
from tideline.operators.intervals import join_spans
from tideline.operators.rescues import ORIGIN, find_chained_rescues
from tideline.operators.running import running_max, running_min, with_running_aggregates
from tideline.operators.sessions import (
    GAPS_PER_TILE,
    merge_sessions,
    gaps_to_ms,
    build_partial_sessions,
)
from tideline.runtime.scratch import materialize

_SPAN_END = "_span_end"
_RESCUED = "_rescued"


class WatermarkedSessions:
    """The final sessions of a watermarked feed and the outcome of each event.

    Attributes:
        n_sessions: the number of final sessions.
    """

    def __init__(
        self,
        events: DataFrame,
        keys: Sequence[str],
        gap_ms: int,
        aggregates: Aggregates | None = None,
        open_states: DataFrame | None = None,
    ):
        """Compute the sessions. This triggers Spark jobs.

        Args:
            events: timestamped events with ``wm_before``. They are scanned several times, so
                materialize them first.
            open_states: the sessions still open from previous batches.
        """
        self._keys = keys
        self._gap_ms = gap_ms
        self._aggregates = aggregates or {}
        is_delayed = F.col(EVENT_TIME) < _open_from()
        self._punctual = events.filter(~is_delayed)
        delayed_events = events.filter(is_delayed)

        partials = build_partial_sessions(
            self._punctual, keys, gap_ms, self._aggregates
        ).unionByName(self._remainders(delayed_events), allowMissingColumns=True)
        if open_states is not None:
            partials = partials.unionByName(open_states)
        spans = merge_sessions(partials, keys, gap_ms, self._aggregates)
        self._spans, self.n_sessions = materialize(spans, "spans")
        self._stragglers = self._judge(delayed_events)

    def states(self) -> DataFrame:
        """Return one row per session with its aggregate states."""
        session_keys = [*self._keys, WINDOW_END]
        aggs = {WINDOW_START: minimum(WINDOW_START), **self._aggregates}
        delayed_states = aggregate_states(
            self._stragglers.filter(~F.col(IS_LATE)), session_keys, aggs
        )
        states = (
            self._spans.unionByName(delayed_states)
            .groupBy(*session_keys)
            .agg(*merge_agg_exprs(aggs))
        )
        return states.select(*self._keys, WINDOW_START, WINDOW_END, *self._aggregates)

    def late(self) -> DataFrame:
        """Return the late events, which belong to no session, with their own interval as the window."""
        return self._stragglers.filter(IS_LATE).drop(IS_LATE)

    def members(self) -> DataFrame:
        """Return the accepted events, each with the ``window_end_ms`` of its session."""
        columns = [*self._punctual.columns, WINDOW_END]
        on_time_events = (
            self._locate(self._punctual)
            .withColumnRenamed(_SPAN_END, WINDOW_END)
            .select(columns)
        )
        return on_time_events.union(
            self._stragglers.filter(~F.col(IS_LATE)).select(columns)
        )

    def inherited(self, df: DataFrame) -> DataFrame:
        """Remap ``window_end_ms`` from a previously open session to the session that now contains it."""
        lookup_df = df.withColumns(
            {EVENT_TIME: F.col(WINDOW_END) - 1, WM_BEFORE: long(None)}
        )
        return (
            self._locate(lookup_df)
            .withColumn(WINDOW_END, F.col(_SPAN_END))
            .select(df.columns)
        )

    def outcomes(self) -> DataFrame:
        """Return every event with its ``outcome`` on arrival and a ``rescued`` flag.

        The outcome is ``late``, ``opened``, ``joined`` or ``bridged``. An event was rescued if it
        joined a session even though its own interval had closed.
        """
        columns = self._punctual.columns
        is_closed = F.col(EVENT_TIME) + self._gap_ms <= F.col(WM_BEFORE)
        outcome = F.when(F.col(IS_LATE), "late").otherwise("joined")
        closed_outcomes = self._stragglers.filter(is_closed).select(
            *columns, outcome.alias("outcome"), (~F.col(IS_LATE)).alias("rescued")
        )
        open_events = self._punctual.union(
            self._stragglers.filter(~is_closed).select(columns)
        )
        open_outcomes = _with_session_outcome(open_events, self._keys, self._gap_ms)
        return open_outcomes.withColumn("rescued", F.lit(False)).union(closed_outcomes)

    def _remainders(self, delayed_events: DataFrame) -> DataFrame:
        """Clip the delayed events' intervals at the watermark and merge those sharing a grid point."""
        end = F.col(EVENT_TIME) + self._gap_ms
        remaining_ms = end - F.col(WM_BEFORE)
        grid_ms = F.least(
            remaining_ms, F.pow(2, F.floor(F.log2(remaining_ms))).cast("long")
        )
        return (
            delayed_events.filter(remaining_ms > 0)
            .groupBy(*self._keys, floor_to(end - 1, grid_ms).alias("_point"))
            .agg(F.min(WM_BEFORE).alias(WINDOW_START), F.max(end).alias(WINDOW_END))
            .drop("_point")
        )

    def _locate(self, events: DataFrame) -> DataFrame:
        bounds = (ORIGIN, _SPAN_END)
        spans = self._spans.select(*self._keys, WINDOW_START, WINDOW_END).toDF(
            *self._keys, *bounds
        )
        tile_ms = gaps_to_ms(GAPS_PER_TILE, self._gap_ms)
        return join_spans(events, spans, self._keys, _open_from(), tile_ms, bounds)

    def _judge(self, delayed_events: DataFrame) -> DataFrame:
        """Add ``is_late`` and window bounds to the delayed events."""
        candidates = Session(self._gap_ms).assign(self._locate(delayed_events))
        candidates, n_candidates = materialize(candidates, "stragglers")
        rescued_seqs = find_chained_rescues(
            candidates, n_candidates, [_SPAN_END, *self._keys]
        ).toDF(_RESCUED)
        candidates = candidates.join(
            rescued_seqs, F.col(SEQ) == F.col(_RESCUED), "left"
        )
        is_accepted = (
            F.coalesce(F.col(WINDOW_END) > F.col(ORIGIN), F.lit(False))
            | F.col(_RESCUED).isNotNull()
        )
        end = F.when(is_accepted, F.col(_SPAN_END)).otherwise(F.col(WINDOW_END))
        return candidates.withColumns({IS_LATE: ~is_accepted, WINDOW_END: end}).drop(
            ORIGIN, _SPAN_END, _RESCUED
        )


def _open_from() -> Column:
    return F.greatest(EVENT_TIME, WM_BEFORE)


def _with_session_outcome(
    events: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Add ``outcome`` to events whose interval was still open on arrival.

    The outcome depends on an event's nearest neighbours in event time among earlier arrivals.
    With gap-wide time buckets, those are running minima and maxima of its own bucket and the two
    adjacent ones, so each event is exploded into three buckets.
    """
    event_time = F.col(EVENT_TIME)
    bucket_offset = F.col("_side")
    neighbour_aggs = {
        "_low": running_min(F.when(bucket_offset == 0, event_time)),
        "_high": running_max(F.when(bucket_offset == 0, event_time)),
        "_below": running_max(F.when(bucket_offset == 1, event_time)),
        "_above": running_min(F.when(bucket_offset == -1, event_time)),
    }
    bucket_min, bucket_max, prev_bucket_max, next_bucket_min = map(
        F.col, neighbour_aggs
    )
    prev_time = F.when(bucket_max < event_time, bucket_max).otherwise(prev_bucket_max)
    next_time = F.when(bucket_min > event_time, bucket_min).otherwise(next_bucket_min)
    overlaps_prev = prev_time + gap_ms > _open_from()
    overlaps_next = next_time < event_time + gap_ms
    outcome = (
        F.when(event_time.between(bucket_min, bucket_max), "joined")
        .when(
            overlaps_prev & overlaps_next & (next_time - prev_time >= gap_ms), "bridged"
        )
        .when(overlaps_prev | overlaps_next, "joined")
        .otherwise("opened")
    )
    exploded = events.withColumn("_side", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "_cell", floor_to(event_time, gap_ms) + bucket_offset * long(gap_ms)
    )
    return (
        with_running_aggregates(exploded, [SEQ], neighbour_aggs, ["_cell", *keys])
        .filter(bucket_offset == 0)
        .select(*events.columns, outcome.alias("outcome"))
    )
