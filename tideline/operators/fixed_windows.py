"""Keyed aggregation over tumbling, sliding and custom windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import (
    Aggregates,
    aggregate_states,
    finish,
    merge_agg_exprs,
)
from tideline.functions.times import LONG_MAX, floor_to
from tideline.functions.windows import FixedWindows, Tumbling
from tideline.runtime.session import SHUFFLE_PARTITIONS_CONF

# Above this overlap, adjacent panes are co-located in blocks of WINDOWS_PER_BLOCK window lengths
# before fanning out to their windows, so partial aggregation merges the copies before the shuffle.
HIGH_OVERLAP_THRESHOLD = 4
WINDOWS_PER_BLOCK = 16


def aggregate_windows(
    events: DataFrame,
    keys: Sequence[str],
    windows: FixedWindows,
    aggregates: Aggregates,
) -> DataFrame:
    """Return one row per key and non-empty window. There is no watermark, so no event is late."""
    return finish(
        aggregate_window_states(events, keys, windows, aggregates), aggregates
    )


def aggregate_window_states(
    events: DataFrame,
    keys: Sequence[str],
    windows: FixedWindows,
    aggregates: Aggregates,
) -> DataFrame:
    """Like :func:`aggregate_windows`, but return mergeable states instead of final results.

    Overlapping windows are built from panes, the intervals between window boundaries. Each event
    is aggregated once, regardless of how many windows contain it.
    """
    if windows.overlap > 1 and windows.pane_ms > 1:
        panes = aggregate_window_states(
            events, keys, Tumbling(windows.pane_ms), aggregates
        )
        return roll_up_panes(panes, keys, windows, aggregates)
    return aggregate_states(
        windows.assign(events),
        [*keys, *windows.labels, WINDOW_START, WINDOW_END],
        aggregates,
    )


def roll_up_panes(
    panes: DataFrame, keys: Sequence[str], windows: FixedWindows, aggregates: Aggregates
) -> DataFrame:
    """Merge pane states into the states of larger windows. Panes must not cross window boundaries.

    ``keys`` may be a subset of the panes' grouping keys.
    """
    panes = panes.select(*keys, F.col(WINDOW_START).alias(EVENT_TIME), *aggregates)
    if windows.overlap > HIGH_OVERLAP_THRESHOLD:
        block_ms = min(windows.pane_ms * windows.overlap * WINDOWS_PER_BLOCK, LONG_MAX)
        # Set the count explicitly, or Spark would size partitions by the small input before fan-out.
        n_partitions = int(panes.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
        blocks = panes.repartition(n_partitions, *keys, floor_to(EVENT_TIME, block_ms))
        panes = blocks.sortWithinPartitions(*keys, EVENT_TIME)
    group_cols = [*keys, *windows.labels, WINDOW_START, WINDOW_END]
    return windows.assign(panes).groupBy(*group_cols).agg(*merge_agg_exprs(aggregates))
