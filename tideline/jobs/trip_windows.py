"""Tumbling and sliding window jobs over trips and other event tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.columns import (
    CLOSED_BY,
    CLOSING_SEQ,
    WINDOW_END,
    IS_LATE,
    SEQ,
    WINDOW_START,
    EVENT_TIME,
)
from tideline.functions.aggregates import (
    count,
    first_by,
    last_by,
    build_measures,
    sample_stddev,
    value_range,
)
from tideline.functions.sketches import approx_distinct, frequent_items
from tideline.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    steps_covering,
)
from tideline.functions.windows import Sliding, Tumbling
from tideline.jobs.common import (
    DEFAULT_LATENESS_MS,
    DEFAULT_WATERMARK,
    ZONE_KEYS,
    aggregate_zone_windows,
    read_timed_trips,
    read_trips_with_watermarks,
)
from tideline.operators.fixed_windows import aggregate_windows
from tideline.operators.lateness import assign_windows
from tideline.operators.watermarks import (
    closed_by,
    interleave,
    slowest_source_watermarks,
)
from tideline.sources.events import to_events


def bulk_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare totals per zone and second without a watermark, in one scan and one shuffle.

    This gives the complete result for a bounded feed and serves as the throughput baseline.
    """
    trips = read_timed_trips(spark, data_dir)
    return aggregate_windows(
        trips, ZONE_KEYS, Tumbling(SECOND_MS), build_measures("fare", "sum")
    )


def event_table_hourly(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    key: str = "event_type",
    value: str = "value",
    time: str = "ts",
) -> DataFrame:
    """Compute the built-in hourly aggregates for any table, given its key, value and time columns.

    The columns are validated before execution. Timestamps without a time zone are read as UTC.
    """
    events = to_events(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), [key], value, time
    )
    aggregates = build_measures(value, "sum", "avg", "min", "max")
    return aggregate_windows(events, [key], Tumbling(HOUR_MS), aggregates)


def uneven_sliding_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to its three or four one-second windows, which slide every 300 ms.

    The rows are not aggregated, so they can be grouped or joined by window downstream.
    """
    return Sliding(SECOND_MS, 300).assign(
        read_timed_trips(spark, data_dir).select(SEQ, *ZONE_KEYS, EVENT_TIME)
    )


def sampling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares in the first 300 ms of each second. Other trips only advance the watermark.

    ``n`` and ``fare_sum`` cover on-time trips; ``n_late`` counts late trips.
    """
    feed = DEFAULT_WATERMARK.feed(read_timed_trips(spark, data_dir))
    return aggregate_zone_windows(assign_windows(feed, Sliding(300, SECOND_MS)))


def supplied_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sliding windows under gateway-supplied watermarks, recording how each one closed.

    A window whose trips were all late is also included, with a null ``closed_by``.
    """
    windowed = assign_windows(
        read_trips_with_watermarks(spark, data_dir), Sliding(SECOND_MS, 500)
    )
    is_published = F.bool_or(~F.col(IS_LATE))
    close_reason = F.when(is_published, closed_by(F.max(CLOSING_SEQ).isNotNull()))
    return aggregate_zone_windows(windowed, close_reason.alias(CLOSED_BY))


def slowest_gateway_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one-second windows using the minimum watermark across gateways.

    This prevents a gateway with a fast clock from closing windows early. Until every gateway has
    sent a trip, there is no watermark and no trip is late.
    """
    trips = read_timed_trips(spark, data_dir)
    watermarks = slowest_source_watermarks(trips, "gateway", DEFAULT_LATENESS_MS)
    return aggregate_zone_windows(
        assign_windows(interleave(trips, watermarks), Tumbling(SECOND_MS))
    )


def window_fare_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare range and standard deviation per zone and minute with custom aggregates.

    Uses the sample standard deviation, which is null for fewer than two fares.
    """
    aggregates = {
        "n_fares": count("fare"),
        "fare_range": value_range("fare"),
        "fare_stddev": sample_stddev("fare"),
    }
    return aggregate_windows(
        read_timed_trips(spark, data_dir), ZONE_KEYS, Tumbling(MINUTE_MS), aggregates
    )


def window_first_last_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last fare per zone and minute, ordered by event time.

    Trips with a null fare are skipped. Arrival order is used only to break ties.
    """
    trips_with_fare = read_timed_trips(spark, data_dir).filter(
        F.col("fare").isNotNull()
    )
    first_last_aggregates = {
        "first": first_by([EVENT_TIME, SEQ], "fare"),
        "last": last_by([EVENT_TIME, SEQ], "fare"),
    }
    minute_stats = aggregate_windows(
        trips_with_fare,
        ZONE_KEYS,
        Tumbling(MINUTE_MS),
        {"n": count(), **first_last_aggregates},
    )
    flattened_columns = (
        F.col(name)[field].alias(f"{name}_{field}")
        for name in first_last_aggregates
        for field in (SEQ, "fare")
    )
    return minute_stats.select(
        *ZONE_KEYS, WINDOW_START, WINDOW_END, "n", *flattened_columns
    )


def approx_distinct_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per zone over ten-minute windows that slide every five minutes.

    Each five-minute pane is sketched once and merged into its two windows, so the cost does not
    grow with rider cardinality. The trip count ``n`` is exact.
    """
    windows = Sliding(10 * MINUTE_MS, 5 * MINUTE_MS)
    aggregates = {"n": count(), "n_riders": approx_distinct("rider_id")}
    return aggregate_windows(
        read_timed_trips(spark, data_dir), ZONE_KEYS, windows, aggregates
    )


def approx_hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter zones in each five-minute window.

    Every zone with at least 2% of the trips is returned, and none with under 1.5%. One small sketch
    per window is shuffled instead of a count per zone. ``window_n`` is exact, and the error in
    ``n_estimate`` is at most 0.2% of it. Trips with a null zone are excluded.
    """
    frequent_zones = frequent_items("zone_key", min_share=0.0175, max_error=0.002)
    return (
        Tumbling(5 * MINUTE_MS)
        .assign(_read_trips_with_zone(spark, data_dir))
        .groupBy(WINDOW_START, WINDOW_END)
        .agg(F.count("*").alias("window_n"), frequent_zones.alias("hot"))
        .select(
            WINDOW_START,
            WINDOW_END,
            F.inline("hot").alias("zone_key", "n_estimate"),
            "window_n",
        )
        .select(WINDOW_START, WINDOW_END, *ZONE_KEYS, "window_n", "n_estimate")
    )


def top_zones_per_minute(
    spark: SparkSession, data_dir: str, n_zones: int = 10
) -> DataFrame:
    """Return the top zones by trip count over five-minute windows that slide every minute.

    Spark also applies the rank limit before the shuffle, which avoids sending all of a window's
    zones to one partition.
    """
    trips = _read_trips_with_zone(spark, data_dir)
    windows = Sliding(5 * MINUTE_MS, MINUTE_MS)
    totals = aggregate_windows(trips, ZONE_KEYS, windows, build_measures("fare", "sum"))
    rank_window = Window.partitionBy(WINDOW_START).orderBy(F.desc("n"), *ZONE_KEYS)
    return (
        totals.withColumn("zone_rank", F.row_number().over(rank_window))
        .filter(F.col("zone_rank") <= n_zones)
        .select(WINDOW_START, WINDOW_END, "zone_rank", *ZONE_KEYS, "n", "fare_sum")
    )


def zone_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    factor: int = 3,
    min_trips: int = 10,
    n_minutes: int = 5,
) -> DataFrame:
    """Find minutes in which a zone's trip count is at least ``factor`` times its trailing average.

    The average covers the previous ``n_minutes``, counting minutes without trips as zero.
    ``min_trips`` suppresses alerts for low-volume zones. ``ratio`` is null when the zone had no
    trips in the lookback period.
    """
    trips = read_timed_trips(spark, data_dir)
    minute_counts = aggregate_windows(
        trips, ZONE_KEYS, Tumbling(MINUTE_MS), {"n": count()}
    )
    lookback_ms = n_minutes * MINUTE_MS
    # Partition each zone by day. The last minutes of a day are replicated into the next day's
    # partition to cover its lookback.
    day_bucket = F.explode(
        steps_covering(WINDOW_START, F.col(WINDOW_END) + lookback_ms, DAY_MS)
    )
    lookback_window = (
        Window.partitionBy(*ZONE_KEYS, "day_ms")
        .orderBy(WINDOW_START)
        .rangeBetween(-lookback_ms, -1)
    )
    n, n_before = F.col("n"), F.col("n_before")
    return (
        minute_counts.withColumn("day_ms", day_bucket)
        .withColumn("n_before", F.zeroifnull(F.sum(n).over(lookback_window)))
        .filter(F.col("day_ms") == floor_to(WINDOW_START, DAY_MS))
        .filter((n >= min_trips) & (n * n_minutes >= n_before * factor))
        .withColumn("ratio", F.try_divide(n * n_minutes, n_before))
        .drop("day_ms")
    )


def event_vs_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-minute zone totals by event time and by arrival time.

    This shows the error that windowing by arrival time would introduce. ``n_both`` counts the trips
    whose event time and arrival time both fall in that minute.
    """
    event_minute = floor_to(EVENT_TIME, MINUTE_MS)
    arrival_minute = floor_to("arrival_ms", MINUTE_MS)
    window_starts = F.when(
        event_minute == arrival_minute, F.array(event_minute)
    ).otherwise(F.array(event_minute, arrival_minute))
    in_event_window = F.col(WINDOW_START) == event_minute
    in_arrival_window = F.col(WINDOW_START) == arrival_minute

    def sum_fares_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("fare"))))

    return (
        read_timed_trips(spark, data_dir)
        .withColumn(WINDOW_START, F.explode(window_starts))
        .groupBy(
            *ZONE_KEYS,
            WINDOW_START,
            (F.col(WINDOW_START) + MINUTE_MS).alias(WINDOW_END),
        )
        .agg(
            F.count_if(in_event_window).alias("n_by_event"),
            F.count_if(in_arrival_window).alias("n_by_arrival"),
            F.count_if(in_event_window & in_arrival_window).alias("n_both"),
            sum_fares_if(in_event_window).alias("fare_by_event"),
            sum_fares_if(in_arrival_window).alias("fare_by_arrival"),
        )
    )


def _read_trips_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_timed_trips(spark, data_dir).filter(F.col("zone_key").isNotNull())
