"""Aggregate events from one stream over windows opened by a stream of announcements.

Uses a stream-stream interval join on Spark's state store, under the minimum of the two
watermarks. Either stream may run ahead, and state that can no longer match is evicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import (
    Aggregates,
    partial_agg_exprs,
    finish,
    state_signatures,
    merge_agg_exprs,
)
from tideline.functions.windows import in_window, require_at_least
from tideline.operators.joins import join_on_keys
from tideline.operators.running import Frame, running_sum, with_running_aggregates
from tideline.streaming.checkpoints import (
    AGGREGATION_OPERATOR,
    JOIN_OPERATOR,
    StateStoreAggregates,
    resolve_state_fields,
)
from tideline.streaming.native import (
    CLOCK_COL,
    clock_to_event_time,
    with_watermark_clock,
)
from tideline.streaming.native_run import StatefulWindowRun
from tideline.streaming.reports import observe_input

_EVENT_CLOCK_COL = "_event_clock"
_LANE_COL = "_lane"

# Spark's name for the stateful operator that deduplicates windows.
_DEDUPE_OPERATOR = "dedupe"


class AnnouncedWindows(StatefulWindowRun):
    """Aggregates events by key over a ``[time, time + length_ms)`` window per announcement.

    Announcements are deduplicated by key and time, and an event counts in every window containing
    it. Each window is appended once, even if empty, when both watermarks reach its end plus Spark's
    margin of up to 2 ms. Null keys match each other. Rows without an event time are ignored, and
    rows at or behind the watermark may be dropped. Spark checkpoints only the global watermark, so
    after a restart it does not advance until both streams have produced data.

    Each key's events are salted across ``n_lanes`` tasks, with its windows replicated to each. Cost
    scales with the number of join matches: a key's events times its overlapping windows.
    """

    def __init__(
        self,
        announcements: DataFrame,
        events: DataFrame,
        keys: Sequence[str],
        length_ms: int,
        aggregates: Aggregates,
        lateness_ms: int,
        folder: str,
        n_lanes: int = 4,
    ):
        require_at_least(
            1, length_ms=length_ms, lateness_ms=lateness_ms, n_lanes=n_lanes
        )
        self._keys = keys
        self._length_ms = length_ms
        self._aggregates = aggregates
        self._lateness_ms = lateness_ms
        self._n_lanes = n_lanes
        self._stored = StateStoreAggregates(events, aggregates)

        end = F.col(CLOCK_COL) + F.expr(f"INTERVAL {length_ms} MILLISECONDS")
        join_sides = self._window_side(announcements), self._event_side(events)
        joined_df = join_on_keys(
            *join_sides,
            [*keys, _LANE_COL],
            "left",
            in_window(_EVENT_CLOCK_COL, CLOCK_COL, end),
        )
        states = joined_df.groupBy(*keys, CLOCK_COL).agg(
            *partial_agg_exprs(self._stored.merging)
        )
        settings = {
            "keys": keys,
            "aggregates": state_signatures(aggregates),
            "lanes": n_lanes,
        }
        time_settings = {"length_ms": length_ms, "lateness_ms": lateness_ms}
        super().__init__(self._finished(states), folder, settings | time_settings)

    def holdings(self) -> DataFrame:
        """Return each batch's watermark and the number of windows and events left in state."""
        net_opened = F.col(f"operators.{_DEDUPE_OPERATOR}.n_updated") - F.col(
            "n_emitted"
        )
        window_counts = {"n_windows_held": running_sum(net_opened, Frame.THROUGH)}
        n_events = F.col(f"operators.{JOIN_OPERATOR}.n_held") - self._n_lanes * F.col(
            "n_windows_held"
        )
        metrics_df = with_running_aggregates(
            self.reports(), ["batch_id"], window_counts
        )
        return metrics_df.select(
            "batch_id", "watermark_ms", *window_counts, n_events.alias("n_events_held")
        )

    def _window_side(self, announcements: DataFrame) -> DataFrame:
        watermarked_df = with_watermark_clock(
            observe_input(announcements, "announcements"), self._lateness_ms
        )
        salts = F.explode(F.lit(list(range(self._n_lanes))))
        return (
            watermarked_df.select(*self._keys, CLOCK_COL)
            .distinct()
            .withColumn(_LANE_COL, salts)
        )

    def _event_side(self, events: DataFrame) -> DataFrame:
        events = observe_input(events).withColumns(self._stored.of_row)
        salt = F.pmod(F.hash(EVENT_TIME), F.lit(self._n_lanes)).alias(_LANE_COL)
        return with_watermark_clock(events, self._lateness_ms).select(
            *self._keys,
            salt,
            F.col(CLOCK_COL).alias(_EVENT_CLOCK_COL),
            *self._stored.of_row,
        )

    def _held_after(self, batch_id: int) -> DataFrame:
        """Merge the join state (all open windows) with the aggregation state (those with events)."""
        operators = self.checkpoint.operators()
        group_cols = [*self._keys, CLOCK_COL]
        announced_df = self.checkpoint.state(
            batch_id, operators[JOIN_OPERATOR], "left"
        ).select("value.*")
        state_df, key_fields, value_fields = resolve_state_fields(
            self.checkpoint.state(batch_id, operators[AGGREGATION_OPERATOR])
        )
        key_cols = (
            field.column.alias(name) for name, field in zip(group_cols, key_fields)
        )
        aggregated_df = state_df.select(*key_cols, *self._stored.states(value_fields))
        combined_df = aggregated_df.unionByName(
            announced_df.select(group_cols), allowMissingColumns=True
        )
        return self._finished(
            combined_df.groupBy(group_cols).agg(*merge_agg_exprs(self._aggregates))
        )

    def _recovered(self, batch_id: int) -> dict[str, Any]:
        metrics = super()._recovered(batch_id)
        n_open_before = self._held_after(batch_id - 1).count() if batch_id else 0
        n_open_or_emitted = self._held_after(batch_id).count() + metrics["n_emitted"]
        metrics["operators"][_DEDUPE_OPERATOR]["n_updated"] = (
            n_open_or_emitted - n_open_before
        )
        return metrics

    def _finished(self, states: DataFrame) -> DataFrame:
        start = clock_to_event_time(F.col(CLOCK_COL))
        bounds = start.alias(WINDOW_START), (start + self._length_ms).alias(WINDOW_END)
        return finish(
            states.select(*self._keys, *bounds, *self._aggregates), self._aggregates
        )
