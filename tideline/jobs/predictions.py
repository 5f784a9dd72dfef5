"""Forecasting, baseline and clustering jobs trained on historical windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, IS_LATE, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import count
from tideline.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, floor_to
from tideline.functions.windows import Tumbling
from tideline.jobs.common import (
    DEFAULT_WATERMARK,
    HISTORY_END_MS,
    ROUTE_KEYS,
    read_timed_deliveries,
    read_timed_trips,
)
from tideline.models.clustering import cluster_kmeans
from tideline.models.expectations import (
    forecast_week,
    estimate_late_rates,
    with_hourly_baseline,
)
from tideline.operators.joins import join_on_keys
from tideline.operators.lateness import assign_windows
from tideline.operators.percentiles import percentiles
from tideline.runtime.scratch import materialize

# 17:10 UTC on 15 March 2024, half an hour into the trip feed.
TRIP_TRAINING_END_MS = 1_710_522_600_000

# An hour is flagged as slow if it has at least this many deliveries and their median duration
# exceeds this multiple of the baseline.
SLOW_MIN_DELIVERIES = 3
SLOW_FACTOR = 2


def late_count_nowcast(
    spark: SparkSession, data_dir: str, from_ms: int = TRIP_TRAINING_END_MS
) -> DataFrame:
    """Estimate the late trips missing from the published counts, per gateway and minute.

    Late rates are estimated from the minutes before ``from_ms``. The actual ``n_late`` is included
    for comparison.
    """
    feed = DEFAULT_WATERMARK.feed(read_timed_trips(spark, data_dir))
    minute_counts = materialize(
        assign_windows(feed, Tumbling(SECOND_MS))
        .groupBy("gateway", floor_to(EVENT_TIME, MINUTE_MS).alias("minute_ms"))
        .agg(
            F.count_if(~F.col(IS_LATE)).alias("n_counted"),
            F.count_if(IS_LATE).alias("n_late"),
        ),
        "gateway-minutes",
    ).rows
    is_training = F.col("minute_ms") < from_ms
    late_rates, overall_rate = estimate_late_rates(
        minute_counts.filter(is_training), ["gateway"]
    )
    predicted_late = F.col("n_counted") * F.coalesce("rate", F.lit(overall_rate))
    counts_with_rates = minute_counts.filter(~is_training).join(
        late_rates, "gateway", "left"
    )
    return counts_with_rates.select(
        *minute_counts.columns, predicted_late.alias("predicted_late")
    )


def route_demand_forecast(
    spark: SparkSession, data_dir: str, from_ms: int = HISTORY_END_MS
) -> DataFrame:
    """Forecast seven days of deliveries per route from seven weeks of history, with actual counts.

    The forecast follows the route's day-of-week seasonality to the extent its volume supports it.
    Only data before ``from_ms`` is used for training.
    """
    deliveries = read_timed_deliveries(spark, data_dir)
    forecast = forecast_week(deliveries, ROUTE_KEYS, from_ms, n_weeks=7)
    day_start = floor_to(F.col(EVENT_TIME) - from_ms, DAY_MS) + from_ms
    actual_counts = (
        deliveries.filter(F.col(EVENT_TIME) >= from_ms)
        .groupBy(*ROUTE_KEYS, day_start.alias("day_ms"))
        .count()
    )
    return join_on_keys(
        forecast, actual_counts, [*ROUTE_KEYS, "day_ms"], "left"
    ).select(*ROUTE_KEYS, "day_ms", F.zeroifnull("count").alias("n"), "predicted_n")


def delivery_time_baseline(
    spark: SparkSession, data_dir: str, from_ms: int = HISTORY_END_MS
) -> DataFrame:
    """Fit each route's baseline delivery time by hour of day, and flag later hours far above it.

    Only deliveries before ``from_ms`` are used for training. Medians prevent a single outlier from
    skewing the baseline or triggering a flag.
    """
    deliveries = read_timed_deliveries(spark, data_dir).filter(F.col("duration_s") > 0)
    is_training = F.col(EVENT_TIME) < from_ms
    recent_deliveries = Tumbling(HOUR_MS).assign(deliveries.filter(~is_training))
    group_keys = [*ROUTE_KEYS, WINDOW_START, WINDOW_END]
    hourly_medians = percentiles(
        recent_deliveries, group_keys, "duration_s", {"median_s": 50}, {"n": count()}
    )
    scored = with_hourly_baseline(
        hourly_medians, deliveries.filter(is_training), ROUTE_KEYS, "duration_s"
    )
    is_slow = (F.col("n") >= SLOW_MIN_DELIVERIES) & (
        F.col("median_s") > SLOW_FACTOR * F.col("usual")
    )
    return scored.withColumn("is_slow", is_slow).withColumnRenamed(
        "usual", "expected_s"
    )


def route_profile_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4, min_deliveries: int = 20
) -> DataFrame:
    """Cluster routes by the hour-of-day distribution of their deliveries.

    Routes in the same cluster can share window and alert settings. ``distance`` is the distance
    from a route's profile to its cluster centroid. Routes with fewer than ``min_deliveries``
    deliveries are too sparse to profile and are excluded.
    """
    hour_offset = floor_to(F.pmod(EVENT_TIME, DAY_MS), HOUR_MS)
    hourly_shares = (
        F.count_if(hour_offset == offset_ms) / F.count("*")
        for offset_ms in range(0, DAY_MS, HOUR_MS)
    )
    profiles = materialize(
        read_timed_deliveries(spark, data_dir)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("n"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("n") >= min_deliveries),
        "route-profiles",
    ).rows
    return cluster_kmeans(
        profiles, ROUTE_KEYS, "profile", n_clusters, tolerance=0.0009
    ).drop("profile")
