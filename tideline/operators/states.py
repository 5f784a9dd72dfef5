"""A common interface for building and merging the states of fixed and session windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tideline.columns import WINDOW_END, WINDOW_START
from tideline.functions.aggregates import Aggregates, merge_agg_exprs
from tideline.functions.windows import Session, Windows
from tideline.operators.fixed_windows import aggregate_window_states
from tideline.operators.sessions import merge_sessions, build_partial_sessions


def partial_states(
    events: DataFrame, keys: Sequence[str], windows: Windows, aggregates: Aggregates
) -> DataFrame:
    """Aggregate events into partial states for :func:`merge_states`, alone or with stored states."""
    if isinstance(windows, Session):
        return build_partial_sessions(events, keys, windows.gap_ms, aggregates)
    return aggregate_window_states(events, keys, windows, aggregates)


def merge_states(
    states: DataFrame, keys: Sequence[str], windows: Windows, aggregates: Aggregates
) -> DataFrame:
    """Merge identical fixed windows or overlapping sessions into one state per key and window."""
    if isinstance(windows, Session):
        return merge_sessions(states, keys, windows.gap_ms, aggregates)
    return states.groupBy(*keys, *windows.labels, WINDOW_START, WINDOW_END).agg(
        *merge_agg_exprs(aggregates)
    )
