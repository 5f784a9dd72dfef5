"""Diagnostic jobs for watermark progress, late data, state size and reconciliation."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import (
    CLOSING_SEQ,
    WINDOW_END,
    IS_LATE,
    WATERMARK,
    SEQ,
    WINDOW_START,
    EVENT_TIME,
    WM_BEFORE,
)
from tideline.functions.aggregates import count, total
from tideline.functions.times import MINUTE_MS, SECOND_MS, floor_to
from tideline.functions.windows import Sliding, Tumbling
from tideline.jobs.common import (
    DEFAULT_LATENESS_MS,
    DEFAULT_WATERMARK,
    ZONE_KEYS,
    read_timed_trips,
)
from tideline.operators.audit import reconcile_events
from tideline.operators.lateness import assign_windows, with_open_windows
from tideline.operators.outline import FeedOutline
from tideline.operators.percentiles import percentiles
from tideline.operators.running import running_max, with_running_aggregates
from tideline.operators.watermarks import (
    HoldBack,
    interleave,
    stamp,
    with_watermark_progress,
)
from tideline.runtime.session import map_concurrently
from tideline.sources.tables import read_table

AUDITED_WINDOWS = {
    "tumbling": Sliding(SECOND_MS, SECOND_MS),
    "sliding": Sliding(SECOND_MS, 500),
    "sampling": Sliding(300, SECOND_MS),
}


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with the watermark before and after it was processed.

    ``advanced`` flags the trips that advanced the watermark; only these can close a window.
    """
    progress = with_watermark_progress(
        DEFAULT_WATERMARK.feed(read_timed_trips(spark, data_dir))
    )
    return progress.select(SEQ, EVENT_TIME, WM_BEFORE, "wm_after", "advanced")


def grace_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that arrived behind the watermark but counted because their window was open.

    ``behind_ms`` is how far each trip's event time lagged the watermark.
    """
    watermarked = stamp(DEFAULT_WATERMARK.feed(read_timed_trips(spark, data_dir)))
    lag_ms = F.col(WM_BEFORE) - F.col(EVENT_TIME)
    return (
        Tumbling(SECOND_MS)
        .assign(watermarked)
        .filter((lag_ms > 0) & (F.col(WINDOW_END) > F.col(WM_BEFORE)))
        .select(
            SEQ,
            *ZONE_KEYS,
            EVENT_TIME,
            WINDOW_START,
            WINDOW_END,
            WM_BEFORE,
            lag_ms.alias("behind_ms"),
        )
    )


def window_emission_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each emitted window with the trip that closed it and its emission latency.

    ``wait_ms`` is the time from the window's end to that trip's arrival, i.e. the latency added by
    the watermark delay. Both are null for a window closed by the final flush.
    """
    feed = DEFAULT_WATERMARK.feed(read_timed_trips(spark, data_dir))
    windowed_trips = assign_windows(
        feed, Tumbling(SECOND_MS), of_closing_row=["arrival_ms"]
    )
    return (
        windowed_trips.filter(~F.col(IS_LATE))
        .groupBy(*ZONE_KEYS, WINDOW_START, WINDOW_END)
        .agg(
            F.count("*").alias("n"),
            F.max(CLOSING_SEQ).alias(CLOSING_SEQ),
            (F.max("closing_arrival_ms") - F.col(WINDOW_END)).alias("wait_ms"),
        )
    )


def open_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zone windows a sliding-window stream keeps open, per minute of arrival time.

    Open windows make up the streaming state, so use ``peak_open`` for capacity planning.
    """
    feed = DEFAULT_WATERMARK.feed(read_timed_trips(spark, data_dir))
    return (
        with_open_windows(feed, ZONE_KEYS, Sliding(SECOND_MS, 500))
        .groupBy(floor_to("arrival_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            F.count("*").alias("n"),
            F.max("n_open").alias("peak_open"),
            F.max_by("n_open", SEQ).alias("last_open"),
        )
    )


def zone_watermark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's late trips under the global watermark and under a per-zone watermark.

    The difference is the number of trips made late by other zones' faster clocks and gateways.
    """
    feed = DEFAULT_WATERMARK.feed(read_timed_trips(spark, data_dir))
    outline = FeedOutline.of(feed, SECOND_MS)
    return (
        assign_windows(stamp(feed, ZONE_KEYS), Tumbling(SECOND_MS), outline=outline)
        .groupBy(*ZONE_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.count_if(IS_LATE).alias("n_late_shared"),
            F.count_if(F.col(WINDOW_END) <= F.col(WM_BEFORE)).alias("n_late_own"),
        )
    )


def watermark_jump_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose watermark advance made other trips late, with their clock skew.

    Each late trip is attributed to the preceding trip with the maximum event time. A positive
    ``ahead_ms`` means that the device reported an event time in the future.
    """
    candidate = F.struct(
        EVENT_TIME,
        F.bitwise_not(SEQ).alias("earliness"),
        "gateway",
        (F.col(EVENT_TIME) - F.col("arrival_ms")).alias("ahead_ms"),
    )
    trips = with_running_aggregates(
        read_timed_trips(spark, data_dir), [SEQ], {"leader": running_max(candidate)}
    )
    max_event = F.col("leader")
    return (
        Tumbling(SECOND_MS)
        .assign(trips)
        .filter(F.col(WINDOW_END) <= max_event[EVENT_TIME] - DEFAULT_LATENESS_MS)
        .groupBy(
            F.bitwise_not(max_event["earliness"]).alias(SEQ),
            "leader.gateway",
            "leader.ahead_ms",
        )
        .agg(
            F.count("*").alias("n_late"),
            F.count_distinct(F.struct(*ZONE_KEYS)).alias("n_zones"),
        )
    )


def gateway_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how far trips lag the maximum event time seen, per gateway and minute of arrival.

    ``n_behind`` counts trips that lag by more than the default watermark delay. A stalled gateway
    shows up as a spike in the percentiles.
    """
    watermarked = stamp(HoldBack(0).feed(read_timed_trips(spark, data_dir)))
    lag_ms = F.greatest(F.col(WM_BEFORE) - F.col(EVENT_TIME), F.lit(0))
    trips = watermarked.withColumns(
        {
            "minute_ms": floor_to("arrival_ms", MINUTE_MS),
            "disorder_ms": lag_ms,
            "out_of_order": (lag_ms > 0).cast("long"),
            "behind": (lag_ms > DEFAULT_LATENESS_MS).cast("long"),
        }
    )
    count_aggregates = {
        "n": count(),
        "n_out_of_order": total("out_of_order"),
        "n_behind": total("behind"),
    }
    percentile_levels = {"p50_ms": 50, "p99_ms": 99}
    return percentiles(
        trips,
        ["gateway", "minute_ms"],
        "disorder_ms",
        percentile_levels,
        count_aggregates,
    )


def broken_mark_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watermark regressions, and trips that violate an earlier watermark, per gateway.

    Each gateway is checked against the highest watermark it has sent so far. Run this before relying
    on supplied watermarks. ``worst_ms`` is the furthest that a trip lagged the watermark.
    """
    feed = interleave(
        read_timed_trips(spark, data_dir), read_table(spark, data_dir, "feed_marks")
    )
    lag_ms = F.col(WM_BEFORE) - F.col(EVENT_TIME)
    return (
        stamp(feed, ["gateway"])
        .groupBy("gateway")
        .agg(
            F.count(WATERMARK).alias("n_marks"),
            F.count_if(F.col(WATERMARK) < F.col(WM_BEFORE)).alias("n_backward"),
            F.count(EVENT_TIME).alias("n_trips"),
            F.count_if(lag_ms > 0).alias("n_broken"),
            F.max(F.when(lag_ms > 0, lag_ms)).alias("worst_ms"),
        )
    )


def conservation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip counts and fare totals per zone under three window types.

    A trip either has no event time, falls between windows, or is on time or late once for each of
    its windows. Evaluating the result raises an error if the output totals differ from the input.
    """
    trips = read_table(spark, data_dir, "trips")
    feed = DEFAULT_WATERMARK.feed(trips)
    outline = FeedOutline.of(
        feed,
        math.gcd(*(window_spec.pane_ms for window_spec in AUDITED_WINDOWS.values())),
    )

    def audit_window_type(window_type: str) -> DataFrame:
        window_spec = AUDITED_WINDOWS[window_type]
        windowed_trips = assign_windows(feed, window_spec, outline=outline)
        report = reconcile_events(trips, windowed_trips, ZONE_KEYS, "fare", window_spec)
        return report.select(F.lit(window_type).alias("shape"), "*")

    reports = reduce(
        DataFrame.union, map_concurrently(spark, audit_window_type, AUDITED_WINDOWS)
    )
    return reports.withColumnRenamed("n_events", "n_trips")
