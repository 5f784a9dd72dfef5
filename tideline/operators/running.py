"""Running sums, minima and maxima that avoid sorting a whole key or table in one task.

A plain window function sorts each key, or the whole table, in a single task. Here the rows are
range-partitioned, each range is scanned independently, and the aggregate of the preceding ranges
is carried in from a table of per-range totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.times import as_column
from tideline.operators.joins import join_on_keys
from tideline.operators.ranges import RANGE, Ranges


class Frame(Enum):
    """The row frame of a running aggregate within a key, relative to the current row."""

    BEFORE = (Window.unboundedPreceding, -1)
    THROUGH = (Window.unboundedPreceding, Window.currentRow)
    ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running aggregate that ignores nulls and is null if its frame has no non-null values."""

    value: Column
    frame: Frame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column | str, frame: Frame = Frame.BEFORE) -> RunningAggregate:
    return RunningAggregate(as_column(value), frame, F.max, F.greatest)


def running_min(value: Column | str, frame: Frame = Frame.BEFORE) -> RunningAggregate:
    return RunningAggregate(as_column(value), frame, F.min, F.least)


def running_sum(value: Column | str, frame: Frame = Frame.BEFORE) -> RunningAggregate:
    return RunningAggregate(
        as_column(value), frame, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str] = (),
    n_rows: int | None = None,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add running aggregates per key, or over the whole table, with one shuffle of the rows.

    ``order_by`` is ascending and should be unique within a key. The input is also scanned for
    counts, samples and totals, so materialize it first if it is expensive to compute, and pass
    ``n_rows`` if it is known.
    """
    partitioner = Ranges.sample(df, order_by, keys, n_ranges, n_rows)
    range_window = Window.partitionBy(*keys, RANGE).orderBy(*order_by)
    agg_exprs = {
        name: agg.aggregate(agg.value).over(range_window.rowsBetween(*agg.frame.value))
        for name, agg in aggregates.items()
    }
    if not partitioner.cuts:
        # The row count is too small to benefit from range partitioning.
        return df.withColumn(RANGE, F.lit(0)).withColumns(agg_exprs).drop(RANGE)

    carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    for name, agg in aggregates.items():
        combine = F.coalesce if agg.frame is Frame.ALL else agg.combine
        agg_exprs[name] = combine(F.col(f"_carried_{name}"), agg_exprs[name])
    return (
        with_carry_in(df, partitioner, carry_aggs)
        .withColumns(agg_exprs)
        .drop(RANGE, *carry_aggs)
    )


def with_carry_in(
    df: DataFrame, partitioner: Ranges, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Partition by range and add each aggregate over the key's rows in preceding ranges.

    For ``Frame.ALL`` it covers all ranges instead. It is null for a key that is not split
    by a range boundary.
    """
    ranged_df = partitioner.number(df)
    group_cols = [*partitioner.keys, RANGE]
    range_totals = (
        ranged_df.filter(partitioner.is_split())
        .groupBy(*group_cols)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    key_window = Window.partitionBy(*partitioner.keys).orderBy(RANGE)

    def build_carry_expr(name: str, agg: RunningAggregate) -> Column:
        frame = Frame.ALL if agg.frame is Frame.ALL else Frame.BEFORE
        return agg.aggregate(F.col(name)).over(key_window.rowsBetween(*frame.value))

    carry_df = range_totals.withColumns(
        {name: build_carry_expr(name, agg) for name, agg in aggregates.items()}
    )
    # Safe to broadcast: only a range's first and last key can be split, so at most 2 * MAX_RANGES rows.
    return join_on_keys(
        partitioner.spread(ranged_df), F.broadcast(carry_df), group_cols, "left"
    )
