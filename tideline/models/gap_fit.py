"""Session gap estimation: fit the threshold that separates short pauses from long ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.running import (
    Frame,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tideline.runtime.scratch import materialize


def fit_gap(pauses: DataFrame, keys: Sequence[str], initial_ms: float) -> DataFrame:
    """Fit ``gap_ms`` per group using 2-means clustering on the logarithm of ``pause_ms``.

    Starting at ``initial_ms``, the threshold moves to the log-scale midpoint of the short and long
    pause centroids until no pause changes cluster. It is unchanged if either cluster is empty.

    The updated threshold is non-decreasing in the split position, so the iteration is monotonic
    and stops at the first fixed point. Running sums give the updated threshold for every split
    at once, so a single pass is enough regardless of the number of iterations.
    """
    pause_counts, n_rows = materialize(
        pauses.groupBy(*keys, "pause_ms").count(), "pause-counts"
    )
    weighted_log = F.log("pause_ms") * F.col("count")
    running_aggs = {
        "n_short": running_sum("count"),
        "n": running_sum("count", Frame.ALL),
        "log_short": running_sum(weighted_log),
        "log_all": running_sum(weighted_log, Frame.ALL),
        "longest_short": running_max("pause_ms"),
    }
    # Each row represents the candidate split just below its pause_ms.
    n_short, n, log_short, log_all, longest_short = map(F.col, running_aggs)
    shortest_long = F.col("pause_ms")
    next_threshold = F.exp(
        (log_short / n_short + (log_all - log_short) / (n - n_short)) / 2
    )
    split = F.struct(n_short, next_threshold.alias("gap_ms"))
    is_upper_split = shortest_long >= initial_ms
    is_lower_split = longest_short < initial_ms
    fixed_points = (
        with_running_aggregates(pause_counts, ["pause_ms"], running_aggs, keys, n_rows)
        .groupBy(*keys)
        .agg(
            F.max(n).alias("n"),
            F.sum(F.when(is_upper_split, 0).otherwise(F.col("count"))).alias(
                "n_initially_short"
            ),
            F.max(
                F.when(is_upper_split & is_lower_split, next_threshold > shortest_long)
            ).alias("rises"),
            F.min(
                F.when(is_upper_split & (next_threshold <= shortest_long), split)
            ).alias("top"),
            F.max(
                F.when(is_lower_split & (next_threshold > longest_short), split)
            ).alias("bottom"),
        )
    )
    converged_split = F.when(F.col("rises"), F.col("top")).when(
        ~F.col("rises"), F.col("bottom")
    )
    n_short = F.coalesce(converged_split["n_short"], "n_initially_short")
    return fixed_points.select(
        *keys,
        F.coalesce(converged_split["gap_ms"], F.lit(float(initial_ms))).alias("gap_ms"),
        n_short.alias("n_short"),
        (n - n_short).alias("n_long"),
    )
