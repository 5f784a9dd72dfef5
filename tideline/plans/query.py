"""A windowed query definition shared by batch tables and streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame

from tideline.columns import WINDOW_END, WATERMARK, SEQ, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import Aggregates, finish, state_signatures
from tideline.functions.windows import Session, Windows, filter_timed_rows
from tideline.operators.lateness import aggregate_and_split_late
from tideline.operators.outline import FeedOutline
from tideline.operators.states import merge_states, partial_states
from tideline.operators.watermarked_sessions import WatermarkedSessions
from tideline.operators.watermarks import WatermarkPolicy, store_stamped, untimed


@dataclass(frozen=True)
class ResumeState:
    """State carried over from previous batches: the last watermark and the open window states."""

    watermark_ms: int | None = None
    open_states: DataFrame | None = None


@dataclass(frozen=True)
class QueryResult:
    """The window states and side outputs of a query.

    Attributes:
        states: the mergeable state of each key and window with at least one accepted event.
        late: the late events, unchanged, with one row for each window they missed.
        untimed: the events with a null event time.
        set_aside: the union of the late and untimed events, for reading both in one pass.
    """

    states: DataFrame
    late: DataFrame
    untimed: DataFrame
    set_aside: DataFrame
    _finish: Callable[[DataFrame], DataFrame]

    @cached_property
    def windows(self) -> DataFrame:
        """One row per key and window, with finalized aggregates."""
        return self._finish(self.states)


@dataclass(frozen=True, eq=False)
class WindowedQuery:
    """An aggregation per key and event-time window. Without a watermark, no event is late."""

    keys: Sequence[str]
    windows: Windows
    aggregates: Aggregates
    watermark: WatermarkPolicy | None = None

    # Whether a window's state is a single row that can be finalized independently of other rows.
    row_per_window = True

    def __post_init__(self):
        if isinstance(self.keys, str):
            raise ValueError("keys must be a list of column names")
        if not self.aggregates:
            raise ValueError("a query needs at least one aggregate")

    def describe(self) -> dict[str, Any]:
        """Return the settings that must stay the same to resume from saved state."""
        return {
            "keys": list(self.keys),
            "windows": repr(self.windows),
            "aggregates": state_signatures(self.aggregates),
            "watermark": repr(self.watermark),
        }

    def outline(self, events: DataFrame) -> FeedOutline | None:
        """Run the watermark pass over ``events``. Only for fixed windows with a per-event watermark."""
        self._check(events)
        policy = self.watermark
        if policy is None or not policy.per_event or isinstance(self.windows, Session):
            return None
        return FeedOutline.of(policy.feed(events), self.windows.pane_ms)

    def evaluate(
        self,
        events: DataFrame,
        resume: ResumeState = ResumeState(),
        outline: FeedOutline | None = None,
    ) -> QueryResult:
        """Split ``events`` into windows and side outputs, continuing from ``resume``."""
        self._check(events)
        if self.watermark is None:
            states = partial_states(events, self.keys, self.windows, self.aggregates)
            late_events = self.windows.assign(events.limit(0))
            return self._evaluation(
                events, self._with_open(states, resume), late_events
            )
        feed = self._feed(events)
        if isinstance(self.windows, Session):
            watermarked = store_stamped(feed, resume.watermark_ms)
            sessions = WatermarkedSessions(
                watermarked,
                self.keys,
                self.windows.gap_ms,
                self.aggregates,
                resume.open_states,
            )
            return self._evaluation(events, sessions.states(), sessions.late())
        states, side_output = aggregate_and_split_late(
            feed, self.keys, self.windows, self.aggregates, resume.watermark_ms, outline
        )
        states = self._with_open(states, resume)
        return self._evaluation(
            events, states, filter_timed_rows(side_output), side_output
        )

    def finish(self, states: DataFrame) -> DataFrame:
        """Finalize the aggregate states of complete windows."""
        return finish(states, self.aggregates)

    def _check(self, events: DataFrame) -> None:
        if events.isStreaming:
            raise ValueError("evaluate takes a table; use start_windowed for a stream")
        policy = self.watermark
        requires_seq = policy is not None and (
            policy.per_event or isinstance(self.windows, Session)
        )
        required_cols = (
            [*self.keys, EVENT_TIME, SEQ] if requires_seq else [*self.keys, EVENT_TIME]
        )
        if missing := [name for name in required_cols if name not in events.columns]:
            raise ValueError(f"the query needs the columns {missing}; see to_events")

    def _feed(self, events: DataFrame) -> DataFrame:
        """Return the events with only the watermarks that apply within the current batch."""
        policy = self.watermark
        return (
            policy.feed(events)
            if policy and policy.per_event
            else events.drop(WATERMARK)
        )

    def _evaluation(
        self,
        events: DataFrame,
        states: DataFrame,
        late_events: DataFrame,
        side_output: DataFrame | None = None,
    ) -> QueryResult:
        untimed_events = untimed(events)
        columns = list(
            dict.fromkeys(
                [
                    *untimed_events.columns,
                    *self.windows.labels,
                    WINDOW_START,
                    WINDOW_END,
                ]
            )
        )
        late_events = late_events.select(columns)
        if side_output is None:
            side_output = late_events.unionByName(
                untimed_events, allowMissingColumns=True
            )
        return QueryResult(
            states,
            late_events,
            untimed_events,
            side_output.select(columns),
            self.finish,
        )

    def _with_open(self, states: DataFrame, resume: ResumeState) -> DataFrame:
        if resume.open_states is not None:
            states = states.unionByName(resume.open_states)
        return merge_states(states, self.keys, self.windows, self.aggregates)
