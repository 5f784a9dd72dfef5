"""Exact nearest-rank percentiles, for groups of any size.

Spark's exact percentile functions collect a group's values in one task's memory. Here values are
counted map-side and ranked by a distributed running sum, so a large group is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.aggregates import (
    Aggregate,
    Aggregates,
    aggregate_states,
    finish,
    merge_agg_exprs,
)
from tideline.operators.running import Frame, running_sum, with_running_aggregates
from tideline.runtime.scratch import materialize

# Per-group row counts: equal to this value, up to and including it, and with any non-null value.
N_EQUAL = "n_equal"
N_CUMULATIVE = "n_through"
N_VALUES = "n_values"


def nearest_rank(percent: float | Column, n: Column) -> Column:
    """Return a percentile's 1-based rank among ``n`` values: ``ceil(percent / 100 * n)`` in doubles.

    A percent of 0 or less gives the first rank, and 100 or more gives the last.
    """
    return F.greatest(F.least(F.ceil(F.lit(percent) / 100 * n), n), F.lit(1))


def rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregates: Aggregates | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with its counts and partial ``aggregates``.

    Null also gets a row, but does not count towards the ranks.
    """
    frequency = F.when(
        F.col(value_col).isNotNull(), F.col(weight) if weight else 1
    ).otherwise(0)
    all_aggregates = {
        N_EQUAL: Aggregate("repeats", F.sum(frequency), F.sum),
        **(aggregates or {}),
    }
    return with_cumulative_counts(
        aggregate_states(df, [*keys, value_col], all_aggregates), keys, value_col
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n_through`` and ``n_values``, given one row per group and value with ``n_equal``."""
    counts, n_counts = materialize(counts, "value-counts")
    sums = {
        N_CUMULATIVE: running_sum(N_EQUAL, Frame.THROUGH),
        N_VALUES: running_sum(N_EQUAL, Frame.ALL),
    }
    return with_running_aggregates(counts, [value_col], sums, keys, n_counts)


def value_at_rank(column: str, rank: Column) -> Column:
    """Build an aggregate over ranked values that selects the value, or ``n_through``, at ``rank``."""
    return F.min(F.when(F.col(N_CUMULATIVE) >= rank, F.col(column)))


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, float],
    aggregates: Aggregates | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group, with a column per named percentile and any other ``aggregates``.

    Percentiles are never interpolated. Nulls are skipped; an all-null group gives null.
    ``weight`` names a frequency column: the number of identical rows each row represents.
    """
    ranked = rank_values(df, keys, value_col, aggregates, weight)
    return aggregate_percentiles(ranked, keys, value_col, percents, aggregates or {})


def aggregate_percentiles(
    ranked: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, float],
    aggregates: Aggregates,
) -> DataFrame:
    """Reduce ranked values and their partial aggregate states to one final row per group."""
    percentile_exprs = [
        value_at_rank(value_col, nearest_rank(percent, F.col(N_VALUES))).alias(name)
        for name, percent in percents.items()
    ]
    return finish(
        ranked.groupBy(*keys).agg(*merge_agg_exprs(aggregates), *percentile_exprs),
        aggregates,
    )


def percentile_curve(df: DataFrame, value_col: str) -> DataFrame:
    """Return ``(q, n, value)`` for every integer percentile from 0 to 100, over the whole table."""
    n = F.col(N_VALUES)
    n_cumulative = F.col(N_CUMULATIVE)
    n_below = n_cumulative - F.col(N_EQUAL)
    candidate_percents = F.sequence(
        F.floor(n_below / n * 100), F.ceil(n_cumulative / n * 100)
    )
    curve = (
        rank_values(df.filter(F.col(value_col).isNotNull()), [], value_col)
        .withColumn("q", F.explode(candidate_percents))
        .filter(nearest_rank(F.col("q"), n).between(n_below + 1, n_cumulative))
        .agg(
            F.coalesce(F.max(n), F.lit(0)).alias("n"),
            # Each of the 101 percentiles matches exactly one value.
            F.map_from_entries(F.collect_list(F.struct("q", value_col))).alias(
                "by_percent"
            ),
        )
        .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(100))))
    )
    return curve.select("q", "n", F.try_element_at("by_percent", "q").alias(value_col))
