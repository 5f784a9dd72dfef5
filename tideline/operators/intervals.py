"""Operations on half-open intervals: merging overlaps and point-in-interval range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import (
    Aggregates,
    aggregate_states,
    finish,
    merge_agg_exprs,
    minimum,
)
from tideline.functions.times import floor_div, floor_to, long, steps_covering
from tideline.functions.windows import in_window, filter_timed_rows
from tideline.operators.joins import join_on_keys
from tideline.operators.ranges import MAX_RANGES, RANGE, Ranges
from tideline.operators.running import Frame, running_sum, with_running_aggregates
from tideline.runtime.scratch import materialize

_BLOCK = "_block"
_TILE = "_tile"
_TILE_MS = "_tile_ms"

# Period tile (range join bin) widths are powers of this, which also roughly caps tiles per period.
TILE_BASE = 32

# Maximum number of tiles generated in one array when exploding a span.
TILE_RUN = 4096


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    block_ms: int | Column,
    aggregates: Aggregates,
) -> DataFrame:
    """Merge each key's overlapping intervals and their states. Adjacent intervals are not merged.

    Time is partitioned into blocks that are merged in parallel. Only the results that cross a block
    boundary, at most two per block, are merged again in a single task per key.
    """
    is_first_block = F.col(_BLOCK) == floor_to(WINDOW_START, block_ms)
    exploded = intervals.withColumn(
        _BLOCK, F.explode(steps_covering(WINDOW_START, WINDOW_END, block_ms))
    )
    deduplicated_states = exploded.withColumns(
        {name: F.when(is_first_block, F.col(name)) for name in aggregates}
    )
    merged_per_block = _merge_intervals_per_group(
        deduplicated_states, [*keys, _BLOCK], aggregates
    )
    is_within_block = floor_to(WINDOW_START, block_ms) == floor_to(
        F.col(WINDOW_END) - 1, block_ms
    )
    regrouped = merged_per_block.withColumn(
        _BLOCK, F.when(is_within_block, F.col(_BLOCK))
    )
    return _merge_intervals_per_group(regrouped, [*keys, _BLOCK], aggregates).drop(
        _BLOCK
    )


def _merge_intervals_per_group(
    intervals: DataFrame, group_cols: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    by_start = Window.partitionBy(*group_cols).orderBy(WINDOW_START)
    prev_max_end = F.max(WINDOW_END).over(by_start.rowsBetween(*Frame.BEFORE.value))
    is_new_interval = F.coalesce(F.col(WINDOW_START) >= prev_max_end, F.lit(True))
    return (
        intervals.withColumn(
            "_opened",
            F.max(F.when(is_new_interval, F.col(WINDOW_START))).over(by_start),
        )
        .groupBy(*group_cols, F.col("_opened").alias(WINDOW_START))
        .agg(F.max(WINDOW_END).alias(WINDOW_END), *merge_agg_exprs(aggregates))
    )


def join_spans(
    rows: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    time: Column | str,
    tile_ms: int | Column,
    bound_cols: tuple[str, str] = (WINDOW_START, WINDOW_END),
) -> DataFrame:
    """Left-join each row to the span with the same key that contains ``time``, if any.

    A key's spans must not overlap. They are replicated to the time tiles (bins) they cover, which
    turns the range join into an equi-join and spreads a hot key across its tiles.
    """
    first_tile = floor_div(bound_cols[0], tile_ms)
    last_tile = floor_div(F.col(bound_cols[1]) - 1, tile_ms)
    tile = F.col(_TILE)
    # Explode in two steps so that a very long span never needs one array of all its tiles.
    chunks = spans.withColumn(
        _TILE, F.explode(F.sequence(first_tile, last_tile, long(TILE_RUN)))
    )
    tiled_spans = chunks.withColumn(
        _TILE, F.explode(F.sequence(tile, F.least(tile + TILE_RUN - 1, last_tile)))
    )
    rows = rows.withColumn(_TILE, floor_div(time, tile_ms))
    return join_on_keys(
        rows, tiled_spans, [*keys, _TILE], "left", in_window(time, *bound_cols)
    ).drop(_TILE)


def join_periods(
    events: DataFrame, periods: DataFrame, start: str, end: str
) -> DataFrame:
    """Join each event to every period containing it. Periods may overlap and vary widely in length.

    Each period is split into tiles (bins) sized to its length, and each event is joined on its
    tile at every width in use, of which there are at most 13. Empty, reversed and unbounded
    periods match no events.
    """
    length = F.greatest(F.col(end).cast("double") - F.col(start), F.lit(1.0))
    width = F.pow(TILE_BASE, F.floor(F.log(float(TILE_BASE), length))).cast("long")
    periods = periods.filter(F.col(start) < F.col(end)).withColumn(_TILE_MS, width)
    widths = sorted(periods.agg(F.collect_set(_TILE_MS)).first()[0])
    tile_ms = F.col(_TILE_MS)
    tiles = F.sequence(floor_div(start, tile_ms), floor_div(F.col(end) - 1, tile_ms))
    tiled_periods = periods.withColumn(_TILE, F.explode(tiles))
    return (
        events.withColumn(_TILE_MS, F.explode(F.lit(widths).cast("array<long>")))
        .withColumn(_TILE, floor_div(EVENT_TIME, tile_ms))
        .join(tiled_periods, [_TILE_MS, _TILE])
        .filter(in_window(EVENT_TIME, start, end))
        .drop(_TILE_MS, _TILE)
    )


def aggregate_periods(
    events: DataFrame,
    keys: Sequence[str],
    periods: DataFrame,
    bound_cols: tuple[str, str],
    aggregates: Aggregates,
) -> DataFrame:
    """Aggregate events per key and period, keeping the period columns other than ``bound_cols``.

    Events between adjacent boundaries belong to the same periods, so they are pre-aggregated and
    only their states are replicated. With too many boundaries, they are pre-aggregated by event time.
    """
    boundaries = (
        periods.select(F.explode(F.array(*bound_cols)).alias(EVENT_TIME))
        .dropna()
        .distinct()
    )
    boundaries = [
        row[0] for row in boundaries.orderBy(EVENT_TIME).limit(MAX_RANGES).collect()
    ]
    if len(boundaries) < MAX_RANGES:
        events = Ranges.at(EVENT_TIME, boundaries).number(filter_timed_rows(events))
    else:
        events = filter_timed_rows(events).withColumn(RANGE, F.col(EVENT_TIME))
    states = aggregate_states(
        events, [*keys, RANGE], {EVENT_TIME: minimum(EVENT_TIME), **aggregates}
    )
    period_cols = [name for name in periods.columns if name not in bound_cols]
    period_states = join_periods(states, periods, *bound_cols)
    return finish(
        period_states.groupBy(*period_cols, *keys).agg(*merge_agg_exprs(aggregates)),
        aggregates,
    )


def peak_overlap(spans: DataFrame, keys: Sequence[str], period_ms: int) -> DataFrame:
    """Count the spans overlapping each aligned period, per key, and find their peak concurrency.

    Returns ``period_start_ms``, ``n_spans``, ``peak`` and ``peak_at_ms``, the earliest instant of
    the peak. Spans that only share an endpoint are not concurrent.
    """
    period_start = F.col("period_start_ms")
    group_cols = [*keys, "period_start_ms"]

    def make_endpoint(time: Column, delta: int) -> Column:
        return F.struct(time.alias("at_ms"), long(delta).alias("change"))

    endpoints = F.array(
        make_endpoint(F.greatest(WINDOW_START, period_start), 1),
        make_endpoint(F.least(WINDOW_END, period_start + period_ms), -1),
    )
    deltas, n_deltas = materialize(
        spans.withColumn(
            "period_start_ms",
            F.explode(steps_covering(WINDOW_START, WINDOW_END, period_ms)),
        )
        .select(*group_cols, F.inline(endpoints))
        .groupBy(*group_cols, "at_ms")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("begun"),
        ),
        "overlap-changes",
    )
    running_aggs = {"level": running_sum("change", Frame.THROUGH)}
    earliest_peak = F.min(F.struct((-F.col("level")).alias("depth"), "at_ms"))
    return (
        with_running_aggregates(deltas, ["at_ms"], running_aggs, group_cols, n_deltas)
        .groupBy(*group_cols)
        .agg(
            F.sum("begun").alias("n_spans"),
            F.max("level").alias("peak"),
            earliest_peak["at_ms"].alias("peak_at_ms"),
        )
    )
