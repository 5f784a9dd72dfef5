"""Exact percentiles per window or session, on tables and streams.

A window's state is one row per distinct value, with its count. These rows merge like any other
state, so a stream never retains raw events, and they are partitioned by value, so no window is
collected into a single task. They are ranked once, when the window closes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import (
    Aggregates,
    aggregate_states,
    count,
    merge_agg_exprs,
    minimum,
)
from tideline.functions.windows import Session
from tideline.operators.outline import FeedOutline
from tideline.operators.percentiles import (
    N_EQUAL,
    aggregate_percentiles,
    with_cumulative_counts,
)
from tideline.operators.watermarked_sessions import WatermarkedSessions
from tideline.operators.watermarks import store_stamped
from tideline.plans.query import QueryResult, ResumeState, WindowedQuery

_VALUE = "_value"


@dataclass(frozen=True, eq=False, kw_only=True)
class PercentileQuery(WindowedQuery):
    """A windowed query that adds a result column for each entry in ``percents``.

    Each is a nearest-rank percentile of ``value``, ignoring nulls, and is null for a window with
    no non-null values.
    """

    value: str
    percents: Mapping[str, float]

    row_per_window = False

    def describe(self) -> dict[str, Any]:
        return super().describe() | {"percentiles": {self.value: dict(self.percents)}}

    def evaluate(
        self,
        events: DataFrame,
        resume: ResumeState = ResumeState(),
        outline: FeedOutline | None = None,
    ) -> QueryResult:
        self._check(events)
        events_with_value = events.withColumn(_VALUE, F.col(self.value))
        if isinstance(self.windows, Session):
            return self._evaluation(
                events, *self._in_sessions(events_with_value, resume)
            )
        counts_query = WindowedQuery(
            [*self.keys, _VALUE], self.windows, self._counts(), self.watermark
        )
        result = counts_query.evaluate(events_with_value, resume, outline)
        return self._evaluation(events, result.states, result.late, result.set_aside)

    def finish(self, states: DataFrame) -> DataFrame:
        """Compute percentiles from the value counts of complete windows. This triggers Spark jobs."""
        group_cols = [*self.keys, *self.windows.labels, WINDOW_START, WINDOW_END]
        other_aggs = dict(self.aggregates)
        columns = [*group_cols, *other_aggs, *self.percents]
        if isinstance(self.windows, Session):
            group_cols = [*self.keys, WINDOW_END]
            other_aggs = other_aggs | {WINDOW_START: minimum(WINDOW_START)}
        ranked = with_cumulative_counts(states, group_cols, _VALUE)
        return aggregate_percentiles(
            ranked, group_cols, _VALUE, self.percents, other_aggs
        ).select(columns)

    def _counts(self) -> Aggregates:
        return {N_EQUAL: count(self.value), **self.aggregates}

    def _in_sessions(
        self, events: DataFrame, resume: ResumeState
    ) -> tuple[DataFrame, DataFrame]:
        """Return the per-session value counts and the late events.

        Each count row's window start is the earliest event time of that value in the session.
        """
        session_keys = [*self.keys, WINDOW_END]
        saved = resume.open_states
        bounds = (
            None
            if saved is None
            else saved.groupBy(*session_keys).agg(
                F.min(WINDOW_START).alias(WINDOW_START)
            )
        )
        watermarked = store_stamped(self._feed(events), resume.watermark_ms)
        sessions = WatermarkedSessions(
            watermarked, self.keys, self.windows.gap_ms, {}, bounds
        )
        value_aggs = {WINDOW_START: minimum(EVENT_TIME), **self._counts()}
        counts = aggregate_states(
            sessions.members(), [*session_keys, _VALUE], value_aggs
        )
        if saved is not None:
            counts = counts.unionByName(sessions.inherited(saved))
            counts = counts.groupBy(*session_keys, _VALUE).agg(
                *merge_agg_exprs(value_aggs)
            )
        return counts, sessions.late()
