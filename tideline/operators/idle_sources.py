"""A watermark that tracks the slowest active source and ignores idle sources.

Each event sets a *watermark hold* at its source's maximum event time. The hold lasts until that
source's next event or idle timeout, and the watermark advances to the minimum hold. Range
partitions of the feed are processed in parallel. Each receives state only for the sources that are
active at its start or appear in it, which avoids a row or column per event-source pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.columns import WATERMARK, SEQ, EVENT_TIME
from tideline.functions.times import LONG_MAX, LONG_MIN, long
from tideline.functions.windows import require_at_least, filter_timed_rows
from tideline.operators.ranges import RANGE, Ranges
from tideline.operators.running import Frame
from tideline.runtime.scratch import materialize
from tideline.runtime.session import ship_package

# Per-source state: the maximum event time and the maximum arrival time.
SOURCE = "source"
PROGRESS = "progress_ms"
LAST_ARRIVAL = "last_arrival_ms"

_PROGRESS_COLUMNS = (PROGRESS, LAST_ARRIVAL)


@dataclass(frozen=True)
class SlowestActive:
    """A monotonic watermark that trails the slowest active source.

    Sources need not be declared: each becomes active with its first event. A source is idle while
    its latest arrival lags the feed's by ``idle_ms`` or more, and is reactivated by sending again.
    Null is a valid source, a null arrival is the earliest time, and untimed events are ignored.

    Attributes:
        source: the column that identifies each event's source.
        arrival: the column with each event's arrival time.
        lateness_ms: how far the watermark lags the slowest source's maximum event time.
    """

    source: str
    arrival: str
    idle_ms: int
    lateness_ms: int = 0

    def __post_init__(self):
        require_at_least(1, idle_ms=self.idle_ms)
        require_at_least(0, lateness_ms=self.lateness_ms)

    def advance(
        self, events: DataFrame, source_state: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``(seq, watermark_ms)`` updates for ``events`` and the final source state.

        Pass the updates to ``interleave``, and the state to the call for the next batch. As usual,
        the effective watermark is the running maximum of the updates. This triggers Spark jobs.
        """
        arrival = F.coalesce(F.col(self.arrival), long(LONG_MIN))
        events = (
            filter_timed_rows(events)
            .select(SEQ, self.source, EVENT_TIME, arrival)
            .toDF(SEQ, SOURCE, *_PROGRESS_COLUMNS)
        )
        partitioner = Ranges.sample(events, [SEQ])
        events_with_range = partitioner.number(events)
        range_progress = _aggregate_max_progress(events_with_range, SOURCE, RANGE)
        if source_state is not None:
            range_progress = range_progress.unionByName(
                source_state.withColumn(RANGE, F.lit(-1))
            )
        range_progress = materialize(range_progress, "source-totals").rows

        ship_package(events.sparkSession)
        events_with_state = events_with_range.unionByName(
            self._carried(range_progress, len(partitioner.cuts)), True
        )
        watermarks = events_with_state.groupBy(RANGE).applyInArrow(
            lambda table: self._sweep(table), f"{SEQ} bigint, {WATERMARK} bigint"
        )
        return watermarks.withColumn(
            WATERMARK, F.col(WATERMARK) - self.lateness_ms
        ), _aggregate_max_progress(range_progress, SOURCE)

    def _carried(self, range_progress: DataFrame, last_range: int) -> DataFrame:
        """Return each range's initial state for the sources active at its start or appearing in it."""
        source_window = Window.partitionBy(SOURCE).orderBy(RANGE)
        cumulative_progress = range_progress.withColumns(
            {name: F.max(name).over(source_window) for name in _PROGRESS_COLUMNS}
            | {"_returns_in": F.lead(RANGE).over(source_window)}
        )
        # This unpartitioned window sees one row per range, so at most MAX_RANGES rows.
        preceding_ranges = Window.orderBy(RANGE).rowsBetween(*Frame.BEFORE.value)
        arrival_clocks = _aggregate_max_progress(range_progress, RANGE).withColumn(
            "_clock", F.max(LAST_ARRIVAL).over(preceding_ranges)
        )
        target_ranges = F.sequence(
            F.col(RANGE) + 1, F.coalesce("_returns_in", F.lit(last_range))
        )
        is_active = F.try_subtract("_clock", LAST_ARRIVAL) < self.idle_ms
        return (
            cumulative_progress.where(F.col(RANGE) < last_range)
            .withColumn(RANGE, F.explode(target_ranges))
            .join(F.broadcast(arrival_clocks.select(RANGE, "_clock")), RANGE)
            .where(is_active | (F.col(RANGE) == F.col("_returns_in")))
            .select(RANGE, SOURCE, *_PROGRESS_COLUMNS)
        )

    def _sweep(self, table: pa.Table) -> pa.Table:
        """Compute the watermark updates for one range. Initial state rows have a null ``seq``."""
        table = table.sort_by(SEQ, null_placement="at_start")
        source_ids = (
            table[SOURCE]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        row_indices = np.arange(len(table))
        by_source = (
            table.select(_PROGRESS_COLUMNS)
            .to_pandas()
            .assign(place=row_indices)
            .groupby(source_ids)
        )
        progress, last_arrival = (
            by_source[name].cummax().to_numpy() for name in _PROGRESS_COLUMNS
        )
        next_event_indices = (
            by_source["place"].shift(-1, fill_value=len(table)).to_numpy()
        )
        max_lag_ms = self.idle_ms - 1
        active_until = np.minimum(last_arrival, LONG_MAX - max_lag_ms) + max_lag_ms
        timeout_indices = np.searchsorted(
            np.maximum.accumulate(last_arrival), active_until, "right"
        )

        n_state_rows = table[SEQ].null_count
        min_holds = min_over_covering_intervals(
            np.minimum(next_event_indices, timeout_indices), progress
        )[n_state_rows:]
        watermarks, first_indices = np.unique(
            np.maximum.accumulate(min_holds), return_index=True
        )
        return pa.table(
            {SEQ: table[SEQ].take(first_indices + n_state_rows), WATERMARK: watermarks}
        )


def min_over_covering_intervals(ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each index ``p``, return the minimum ``values[i]`` with ``i <= p < ends[i]``.

    Uses a reverse sparse table: two blocks of power-of-two length cover each interval. Minimums are
    pushed down level by level from the longest blocks, so the cost is independent of the source count.
    """
    lengths = ends - np.arange(len(ends))
    minimums = np.full(len(ends), LONG_MAX)
    for level in reversed(range(int(lengths.max()).bit_length())):
        width = 2**level
        minimums[width:] = np.minimum(minimums[width:], minimums[:-width])
        interval_indices = np.flatnonzero(lengths >> level == 1)
        for starts in interval_indices, ends[interval_indices] - width:
            np.minimum.at(minimums, starts, values[interval_indices])
    return minimums


def _aggregate_max_progress(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in _PROGRESS_COLUMNS)
    )
