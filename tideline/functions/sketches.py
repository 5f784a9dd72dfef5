"""Sketch-based approximate aggregates whose state size is bounded regardless of row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.aggregates import Aggregate


def approx_distinct(column: str, log2_registers: int = 14) -> Aggregate:
    """Estimate the distinct non-null count with HyperLogLog (0.8% standard error by default)."""
    return Aggregate(
        f"hll({column}, {log2_registers})",
        add=F.when(F.count(column) > 0, F.hll_sketch_agg(column, log2_registers)),
        merge=lambda sketch: F.when(F.count(sketch) > 0, F.hll_union_agg(sketch)),
        result=lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)),
    )


def approx_percentiles(
    column: str, percentiles: Mapping[str, float], k: int = 2048
) -> Aggregate:
    """Estimate percentiles of a BIGINT column with a KLL sketch, as a struct with the given fields.

    Every returned value occurs in the input. Results are exact for up to ``k`` values; beyond
    that, the default ``k`` keeps the rank error below 0.15% with 99% confidence.
    """

    def result(sketch: Column) -> Column:
        fields = (
            F.kll_sketch_get_quantile_bigint(sketch, F.lit(percentile / 100)).alias(
                name
            )
            for name, percentile in percentiles.items()
        )
        return F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.struct(*fields))

    return Aggregate(
        f"kll({column}, {k})",
        add=F.kll_sketch_agg_bigint(column, k),
        merge=lambda sketch: F.kll_merge_agg_bigint(sketch, k),
        result=result,
    )


def frequent_items(column: str, min_share: float, max_error: float) -> Column:
    """Return an aggregate expression for the heavy hitters, as ``(item, count)`` structs.

    A value is reported if its estimated share is at least ``min_share``. Counts come from a
    Misra-Gries summary, so both the counts and the reporting threshold are accurate to within
    ``max_error`` times the group's row count.
    """
    k = int(1 / (min_share - max_error)) + 1
    max_items_tracked = int(4 / max_error)
    top_k = F.call_function(
        "approx_top_k", F.col(column), F.lit(k), F.lit(max_items_tracked)
    )
    return F.filter(top_k, lambda entry: entry["count"] >= min_share * F.count(column))
