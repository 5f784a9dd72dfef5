"""Mergeable aggregates.

An aggregate is defined by three Column expressions (add, merge and result), so custom aggregates
get the same code generation and map-side partial aggregation as built-in ones, and their state can
be persisted and merged later. For aggregates that cannot be expressed with Columns, see the
UDF-based API in :mod:`tideline.functions.coded_aggregates`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.times import floor_div, long

# Takes the columns that rows are grouped and sorted by, and returns a column holding each group's
# partial state on the group's last row and null on all other rows.
Combiner = Callable[[Sequence[str]], Column]

# Maximum number of tasks whose partial states for a group are merged in the first stage.
FAN_IN = 1024

_SALT = "_lane"


def _identity(state: Column) -> Column:
    return state


@dataclass(frozen=True, eq=False)
class Aggregate:
    """Expressions that build a partial state from rows, merge states and compute the result.

    Attributes:
        kind: signature of the state. Stored state with a different signature is rejected.
        add: aggregate expression that computes the state from input rows. Use a struct of
            aggregate functions for a state with several fields.
        merge: takes a column of states and returns an aggregate expression that merges them. A
            null state represents no rows and must not affect the result.
        result: converts a state to the output value.
        of_row: the state of a single row, used to read state back from Spark's state store. May
            be set if ``merge`` is a plain sum, min or max of the state or of each field.
    """

    kind: str
    add: Column | Combiner
    merge: Callable[[Column], Column]
    result: Callable[[Column], Column] = _identity
    of_row: Column | None = None

    @property
    def is_coded(self) -> bool:
        return not isinstance(self.add, Column)


# Aggregates keyed by output column name.
Aggregates = Mapping[str, Aggregate]


def partial_agg_exprs(aggregates: Aggregates) -> list[Column]:
    """Return ``agg`` expressions that compute partial states from input rows."""
    if coded_kinds := [
        aggregate.kind for aggregate in aggregates.values() if aggregate.is_coded
    ]:
        raise ValueError(
            f"only aggregates made of Columns can be used here, not {coded_kinds}"
        )
    return [aggregate.add.alias(name) for name, aggregate in aggregates.items()]


def aggregate_states(
    rows: DataFrame, group_cols: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Return one row of states per group, using partial aggregation before the shuffle.

    Spark cannot incrementally merge the opaque states of UDF-based aggregates, so they are salted
    and merged in two stages. Even for a group spread over a million tasks, no more than ``FAN_IN``
    states are collected at once.
    """
    partial_cols = {
        name: f"_partial_{name}" for name, agg in aggregates.items() if agg.is_coded
    }
    if not partial_cols:
        return rows.groupBy(*group_cols).agg(*partial_agg_exprs(aggregates))
    combined_df = rows.sortWithinPartitions(*group_cols).withColumns(
        {
            partial_col: aggregates[name].add(group_cols)
            for name, partial_col in partial_cols.items()
        }
    )
    first_stage_exprs = (
        (
            aggregate.merge(F.col(partial_cols[name]))
            if name in partial_cols
            else aggregate.add
        ).alias(name)
        for name, aggregate in aggregates.items()
    )
    salted_df = combined_df.withColumn(_SALT, floor_div(F.spark_partition_id(), FAN_IN))
    return (
        salted_df.groupBy(*group_cols, _SALT)
        .agg(*first_stage_exprs)
        .groupBy(*group_cols)
        .agg(*merge_agg_exprs(aggregates))
    )


def merge_agg_exprs(aggregates: Aggregates) -> list[Column]:
    """Return ``agg`` expressions that merge partial states."""
    return [
        aggregate.merge(F.col(name)).alias(name)
        for name, aggregate in aggregates.items()
    ]


def finish(states_df: DataFrame, aggregates: Aggregates) -> DataFrame:
    """Replace each state column with its final result."""
    result_exprs = {
        name: aggregate.result(F.col(name)) for name, aggregate in aggregates.items()
    }
    return states_df.withColumns(result_exprs)


def state_signatures(aggregates: Aggregates) -> dict[str, str]:
    """Return each aggregate's signature. Stored states are mergeable only if these match."""
    return {name: aggregate.kind for name, aggregate in aggregates.items()}


def count(column: str = "*") -> Aggregate:
    """Count rows, or non-null values if a column is given."""
    of_row = long(1) if column == "*" else _non_null_indicator(F.col(column))
    return Aggregate(f"count({column})", F.count(column), F.sum, F.zeroifnull, of_row)


def total(column: str) -> Aggregate:
    """Sum the non-null values."""
    return Aggregate(f"sum({column})", F.sum(column), F.sum, of_row=F.col(column))


def minimum(column: str) -> Aggregate:
    """Compute the minimum non-null value."""
    return Aggregate(f"min({column})", F.min(column), F.min, of_row=F.col(column))


def maximum(column: str) -> Aggregate:
    """Compute the maximum non-null value. NaN is treated as greater than any number."""
    return Aggregate(f"max({column})", F.max(column), F.max, of_row=F.col(column))


def mean(column: str) -> Aggregate:
    """Average the non-null values, storing sum and count so that merges are weighted correctly."""
    value = F.col(column).cast("double")
    return Aggregate(
        f"avg({column})",
        add=F.struct(F.sum(value).alias("total"), F.count(value).alias("n")),
        merge=lambda s: F.struct(
            F.sum(s["total"]).alias("total"), F.sum(s["n"]).alias("n")
        ),
        result=lambda s: F.try_divide(s["total"], s["n"]),
        of_row=F.struct(value.alias("total"), _non_null_indicator(value).alias("n")),
    )


def value_range(column: str) -> Aggregate:
    """Compute the difference between the maximum and minimum values."""
    return Aggregate(
        f"range({column})",
        add=F.struct(F.min(column).alias("low"), F.max(column).alias("high")),
        merge=lambda s: F.struct(
            F.min(s["low"]).alias("low"), F.max(s["high"]).alias("high")
        ),
        result=lambda s: s["high"] - s["low"],
        of_row=F.struct(F.col(column).alias("low"), F.col(column).alias("high")),
    )


def root_mean_square(column: str) -> Aggregate:
    """Compute the root mean square (RMS) of the non-null values."""
    value = F.col(column).cast("double")
    return Aggregate(
        f"rms({column})",
        add=F.struct(F.sum(value * value).alias("squares"), F.count(value).alias("n")),
        merge=lambda s: F.struct(
            F.sum(s["squares"]).alias("squares"), F.sum(s["n"]).alias("n")
        ),
        result=lambda s: F.sqrt(F.try_divide(s["squares"], s["n"])),
        of_row=F.struct(
            (value * value).alias("squares"), _non_null_indicator(value).alias("n")
        ),
    )


def sample_stddev(column: str) -> Aggregate:
    """Compute the sample standard deviation.

    The result is null for fewer than two values and exactly 0 if all values are equal. The state
    stores the sum of squared deviations from the mean rather than the raw sum of squares, which
    suffers from catastrophic cancellation when values are large and close together.
    """
    value = F.col(column).cast("double")

    def build_state(
        n: Column, values: Column, avg: Column, ss_between: Column, ss_within: Column
    ) -> Column:
        # Floating-point error when averaging equal values would otherwise appear as variance.
        all_equal = F.min(values) == F.max(values)
        ss_between = F.when(all_equal, 0.0).otherwise(
            F.greatest(ss_between, F.lit(0.0))
        )
        avg = F.when(all_equal, F.min(values)).otherwise(avg)
        return F.struct(
            n.alias("n"),
            avg.alias("centre"),
            (ss_within + ss_between).alias("deviation"),
        )

    def merge(s: Column) -> Column:
        weight, avg = s["n"], s["centre"]
        pooled_avg = F.try_divide(F.sum(weight * avg), F.sum(weight))
        # Compute sum(weight * (avg - pooled_avg) ** 2) in a single pass using centred co-moments.
        ss_between = F.count(avg) * (
            F.covar_pop(weight * avg, avg) - pooled_avg * F.covar_pop(weight, avg)
        )
        return build_state(
            F.sum(weight), avg, pooled_avg, ss_between, F.sum(s["deviation"])
        )

    n = F.count(value)
    return Aggregate(
        f"stddev({column})",
        add=build_state(n, value, F.avg(value), F.var_pop(value) * n, F.lit(0.0)),
        merge=merge,
        result=lambda s: F.when(s["n"] > 1, F.sqrt(s["deviation"] / (s["n"] - 1))),
    )


def first_by(order_by: Sequence[str], *value_cols: str) -> Aggregate:
    """Select the first row in sort order, as a struct of ``order_by`` and ``value_cols``."""
    fields = [*order_by, *value_cols]
    row = F.struct(*fields)
    return Aggregate(f"first({', '.join(fields)})", F.min(row), F.min, of_row=row)


def last_by(order_by: Sequence[str], *value_cols: str) -> Aggregate:
    """Select the last row in sort order, as a struct of ``order_by`` and ``value_cols``."""
    fields = [*order_by, *value_cols]
    row = F.struct(*fields)
    return Aggregate(f"last({', '.join(fields)})", F.max(row), F.max, of_row=row)


def _non_null_indicator(value: Column) -> Column:
    return value.isNotNull().cast("long")


# Aggregates that can be referenced by name in configuration. "count" includes rows with nulls.
BUILT_IN_AGGREGATES: Mapping[str, Callable[[str], Aggregate]] = {
    "sum": total,
    "avg": mean,
    "min": minimum,
    "max": maximum,
    "count": lambda column: count(),
}


def build_measures(
    column: str, *names: str, prefix: str | None = None
) -> dict[str, Aggregate]:
    """Build the row count ``n`` and the given built-in aggregates, named ``<prefix>_<name>``."""
    return {"n": count()} | {
        f"{prefix or column}_{name}": BUILT_IN_AGGREGATES[name](column)
        for name in names
    }
