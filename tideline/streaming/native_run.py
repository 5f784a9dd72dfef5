"""A windowed query on Spark's native state store, with open windows readable while it is stopped."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY
from tideline.functions.aggregates import count, finish
from tideline.functions.windows import CustomWindows, Session, Sliding
from tideline.operators.watermarks import HoldBack, closed_by
from tideline.plans.query import WindowedQuery
from tideline.plans.run import WINDOWS
from tideline.streaming.checkpoints import StateStoreAggregates, resolve_state_fields
from tideline.streaming.native import (
    CLOCK_COL,
    aggregate_closed_windows,
    window_bounds,
    with_watermark_clock,
)
from tideline.streaming.reports import observe_input
from tideline.streaming.stateful import StatefulRun


class StatefulWindowRun(StatefulRun):
    """A stateful run that outputs windows."""

    def windows(self) -> DataFrame:
        """Return all published windows with their ``closed_by`` column."""
        if not self.journal.size:
            return self._outputs(self._no_rows(), flushing=False)[WINDOWS]
        return self.journal.output(WINDOWS)

    def open_windows(self) -> DataFrame:
        """Return partial results for the windows that the stopped stream has not published.

        This only reads the checkpointed state, so the stream can resume. Write the results out
        before resuming, since Spark retains state for recent batches only.
        """
        return self._unpublished()

    def _outputs(self, rows: DataFrame, flushing: bool) -> dict[str, DataFrame]:
        return {WINDOWS: rows.withColumn(CLOSED_BY, closed_by(F.lit(not flushing)))}


class NativeRun(StatefulWindowRun):
    """Appends each window once, when the watermark reaches its end, running entirely in the JVM.

    The watermark advances between batches. Late events and events with no event time are dropped,
    so use it when the watermark delay covers all out-of-order data, and ``start_windowed``
    otherwise.
    """

    def __init__(self, stream: DataFrame, query: WindowedQuery, folder: str):
        policy = query.watermark
        if not isinstance(policy, HoldBack) or policy.per_event:
            raise ValueError("Spark's own watermark is HoldBack(..., per_event=False)")
        if isinstance(query.windows, CustomWindows):
            raise ValueError(
                "Spark's state store has no custom windows; use start_windowed"
            )
        self.query = query
        self._stored = StateStoreAggregates(stream, query.aggregates)
        events = observe_input(stream).withColumns(self._stored.of_row)
        watermarked = with_watermark_clock(events, policy.lateness_ms)
        closed_windows = aggregate_closed_windows(
            watermarked, query.keys, query.windows, self._stored.merging
        )
        super().__init__(closed_windows.drop(CLOCK_COL), folder, query.describe())

    def _held_after(self, batch_id: int) -> DataFrame:
        query, n_keys = self.query, len(self.query.keys)
        state_rows, key_fields, value_fields = resolve_state_fields(
            self.checkpoint.state(batch_id)
        )
        # Session bounds can change, so they are stored in the state value, after a copy of the keys.
        window, *buffers = (
            value_fields
            if isinstance(query.windows, Session)
            else key_fields + value_fields
        )[n_keys:]
        partial_aggs = state_rows.select(
            *(field.column.alias(name) for name, field in zip(query.keys, key_fields)),
            *window_bounds(window.column, query.windows),
            *self._stored.states(buffers),
        )
        return finish(partial_aggs, query.aggregates)

    def _recovered(self, batch_id: int) -> dict[str, Any]:
        """Infer ``latest_ms`` from a watermark advance and ``n_read`` from a count aggregate."""
        metrics = super()._recovered(batch_id)
        next_watermark_ms = self.checkpoint.watermark_after(batch_id)
        if next_watermark_ms != self.checkpoint.watermark_of(batch_id):
            metrics["latest_ms"] = next_watermark_ms + self.query.watermark.lateness_ms
        count_cols = [
            name
            for name, agg in self.query.aggregates.items()
            if agg.kind == count().kind
        ]

        def count_events(windows: DataFrame) -> int:
            return windows.agg(F.zeroifnull(F.sum(count_cols[0]))).first()[0]

        if count_cols and not isinstance(self.query.windows, Sliding):
            n_before = count_events(self._held_after(batch_id - 1)) if batch_id else 0
            open_and_emitted = self._held_after(batch_id), self.journal.output(
                WINDOWS, batch_id
            )
            metrics["n_read"] = sum(map(count_events, open_and_emitted)) - n_before
        return metrics
