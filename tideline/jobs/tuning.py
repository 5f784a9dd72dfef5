"""Jobs for tuning watermark delays (hold-backs) and session gaps from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.times import SECOND_MS
from tideline.functions.windows import Tumbling
from tideline.jobs.common import (
    BURST_GAP_MS,
    CITY_KEYS,
    COURIER_KEYS,
    SHIFT_GAP_MS,
    ZONE_KEYS,
    read_timed_deliveries,
    read_timed_trips,
)
from tideline.models.gap_fit import fit_gap
from tideline.operators.holdback import (
    compare_holdbacks,
    holdbacks_for_targets,
    search_session_holdback,
)
from tideline.operators.sessions import compare_gaps, pauses
from tideline.runtime.scratch import create_dataframe_from_records


def lateness_tradeoff(
    spark: SparkSession,
    data_dir: str,
    settings_ms: Sequence[int] = (0, 250, 500, 1000, 2000, 4000, 60000),
) -> DataFrame:
    """Compare watermark delays by published output and by trips and fares sent to the side output.

    A longer delay produces fewer late trips but adds that much latency to every one-second window.
    """
    trips = read_timed_trips(spark, data_dir)
    comparison = compare_holdbacks(
        trips, ZONE_KEYS, "fare", Tumbling(SECOND_MS), settings_ms
    )
    return comparison.withColumnRenamed("late_sum", "late_fare_sum")


def holdback_for_target(
    spark: SparkSession, data_dir: str, permilles: Sequence[int] = (100, 50, 10, 5, 1)
) -> DataFrame:
    """Find the minimum watermark delay that keeps the late-trip rate within each target.

    Targets are in late trips per thousand, for one-second windows. The result is exact to the
    millisecond.
    """
    return holdbacks_for_targets(
        read_timed_trips(spark, data_dir), Tumbling(SECOND_MS), permilles
    )


def session_holdback_search(
    spark: SparkSession, data_dir: str, permille: int = 20, step_ms: int = 250
) -> DataFrame:
    """Find the minimum watermark delay that meets a late-trip target for zone burst sessions.

    The search uses steps of ``step_ms``, and the default target is 2%. Open sessions accept trips
    that would otherwise be late, so sessions can use a shorter delay than fixed windows.
    """
    trips = read_timed_trips(spark, data_dir)
    result = search_session_holdback(trips, ZONE_KEYS, BURST_GAP_MS, permille, step_ms)
    schema = "lateness_ms bigint, n_late bigint, n_sessions bigint"
    return create_dataframe_from_records(spark, [vars(result)], schema)


def session_gap_sweep(
    spark: SparkSession,
    data_dir: str,
    gaps_ms: Sequence[int] = (50, 300, 1000, 2000, 10000, 60000),
) -> DataFrame:
    """Compute the number, size and length of zone sessions for each candidate gap in one pass.

    Many single-trip sessions suggest that the gap is too short; one very large session suggests
    that it is too long.
    """
    return compare_gaps(read_timed_trips(spark, data_dir), ZONE_KEYS, gaps_ms)


def session_gap_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's shift gap: the threshold between its couriers' short and long idle periods.

    The fit is initialized with the default 30-minute gap. Deliveries with a null city or courier
    are excluded.
    """
    keys = [*CITY_KEYS, *COURIER_KEYS]
    deliveries = read_timed_deliveries(spark, data_dir).dropna(subset=keys)
    return fit_gap(pauses(deliveries, keys), CITY_KEYS, initial_ms=SHIFT_GAP_MS)
