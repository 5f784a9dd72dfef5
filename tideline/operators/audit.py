"""Reconciliation checks that windowing neither dropped nor double-counted events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import IS_LATE, EVENT_TIME
from tideline.functions.times import floor_div, long
from tideline.functions.windows import Sliding

# Tolerance for floating-point sums, relative to the sum of absolute values.
TOLERANCE = 1e-9


def reconcile_events(
    events: DataFrame,
    assignments: DataFrame,
    keys: Sequence[str],
    value_col: str,
    windows: Sliding,
) -> DataFrame:
    """Reconcile input and output totals per key. Evaluating a mismatched key raises an error.

    Expected totals are derived from ``events`` alone, using the number of windows containing each
    event time. Actual totals come from ``assignments``, the event-window pairs. Returns ``n_events``,
    ``n_untimed``, ``n_unassigned``, and the count and value sum of the counted and the late pairs.
    """
    last_window_index = floor_div(EVENT_TIME, windows.slide_ms)
    n_windows = last_window_index - floor_div(
        F.col(EVENT_TIME) - windows.size_ms, windows.slide_ms
    )
    amount = F.col(value_col).cast("double")
    is_late = F.col(IS_LATE)
    input_counts = {
        "n_events": long(1),
        "n_untimed": F.col(EVENT_TIME).isNull().cast("long"),
        "n_unassigned": (n_windows == 0).cast("long"),
    }
    expected = {
        "_pairs": n_windows,
        "_amount": amount * n_windows,
        "_size": F.abs(amount) * n_windows,
    }
    actual = {
        "n_counted": (~is_late).cast("long"),
        "n_late": is_late.cast("long"),
        f"{value_col}_counted": F.when(~is_late, amount),
        f"{value_col}_late": F.when(is_late, amount),
    }

    def select_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
        return df.select(
            *keys, *(column.alias(name) for name, column in metrics.items())
        )

    totals = (
        select_metrics(events, input_counts | expected)
        .unionByName(select_metrics(assignments, actual), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in input_counts | expected | actual
            )
        )
    )
    n_counted, n_late, amount_counted, amount_late = map(F.col, actual)
    is_mismatch = (n_counted + n_late != F.col("_pairs")) | (
        F.abs(amount_counted + amount_late - F.col("_amount"))
        > F.col("_size") * TOLERANCE
    )
    error_message = F.concat(
        F.lit("input and output do not balance: "), F.to_json(F.struct("*"))
    )
    # Assert in a filter so that column pruning cannot remove the check.
    return totals.filter(F.assert_true(~is_mismatch, error_message).isNull()).drop(
        *expected
    )
