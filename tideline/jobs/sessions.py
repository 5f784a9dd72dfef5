"""Sessionization jobs and session metrics for zones, couriers and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import (
    CLOSING_SEQ,
    WINDOW_END,
    WATERMARK,
    SEQ,
    WINDOW_START,
    EVENT_TIME,
    WM_BEFORE,
)
from tideline.functions.aggregates import count, finish, build_measures, minimum, total
from tideline.functions.times import DAY_MS, floor_to, long
from tideline.jobs.common import (
    BURST_GAP_MS,
    CITY_KEYS,
    COURIER_KEYS,
    DEFAULT_WATERMARK,
    SHIFT_GAP_MS,
    ZONE_KEYS,
    ZONE_GAP_MS,
    read_watermarked_trips,
    read_timed_deliveries,
    read_timed_trips,
)
from tideline.operators.intervals import peak_overlap
from tideline.operators.lateness import with_closing_row
from tideline.operators.percentiles import percentiles
from tideline.operators.sessions import (
    merge_sessions,
    label_sessions,
    build_partial_sessions,
    sessionize,
)
from tideline.operators.watermarked_sessions import WatermarkedSessions
from tideline.sources.events import to_events
from tideline.sources.tables import read_table


def courier_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, using a 30-minute inactivity gap.

    A shift runs from its first delivery to 30 minutes after its last. The result does not depend
    on upload order.
    """
    aggregates = build_measures("duration_s", "sum", "avg", "max", prefix="duration")
    return sessionize(
        read_timed_deliveries(spark, data_dir), COURIER_KEYS, SHIFT_GAP_MS, aggregates
    )


def trip_session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip with its zone session, including in continuously active zones.

    ``session_no`` numbers the zone's sessions in time order and ``session_n`` is the session's
    trip count. No watermark is applied, so every trip with an event time belongs to a session.
    """
    trips = read_timed_trips(spark, data_dir)
    labelled = label_sessions(trips, ZONE_KEYS, ZONE_GAP_MS, {"session_n": count()})
    return labelled.select(
        SEQ, *ZONE_KEYS, WINDOW_START, WINDOW_END, "session_no", "session_n"
    )


def session_trip_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trip on arrival: it opened, joined or bridged zone sessions, or was late.

    This gives a per-trip trace of a session run. ``rescued`` flags trips that would have been late
    without an open session to join.
    """
    sessions = WatermarkedSessions(
        read_watermarked_trips(spark, data_dir), ZONE_KEYS, BURST_GAP_MS
    )
    return sessions.outcomes().select(SEQ, *ZONE_KEYS, "outcome", "rescued")


def session_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and p99 fare per zone session under the default watermark.

    Trips with a null fare affect session boundaries but not the percentiles. Late trips belong to
    no session.
    """
    trips = read_watermarked_trips(spark, data_dir, "fare")
    session_trips = WatermarkedSessions(trips, ZONE_KEYS, ZONE_GAP_MS).members()
    percents = {"fare_p50": 50, "fare_p99": 99}
    aggregates = {WINDOW_START: minimum(EVENT_TIME), "n_fares": count("fare")}
    sessions = percentiles(
        session_trips, [*ZONE_KEYS, WINDOW_END], "fare", percents, aggregates
    )
    return sessions.select(*ZONE_KEYS, WINDOW_START, WINDOW_END, "n_fares", *percents)


def session_emission_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone session with the trip whose watermark closed it and its emission delay.

    Both are null for sessions closed only by the final flush.
    """
    trips = read_watermarked_trips(spark, data_dir, "arrival_ms")
    sessions = WatermarkedSessions(
        trips, ZONE_KEYS, ZONE_GAP_MS, {"n": count()}
    ).states()
    advances_watermark = F.coalesce(F.col(WATERMARK) > F.col(WM_BEFORE), F.lit(True))
    watermark_updates = DEFAULT_WATERMARK.feed(trips).filter(advances_watermark)
    closed_sessions = with_closing_row(
        sessions, watermark_updates, columns=["arrival_ms"]
    )
    emission_delay = (F.col("closing_arrival_ms") - F.col(WINDOW_END)).alias("wait_ms")
    return closed_sessions.select(*sessions.columns, CLOSING_SEQ, emission_delay)


def late_session_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late trips from the side output into zone sessions and return the corrected sessions.

    Published sessions are merged with the late trips, and with each other where one closed too
    early. The resulting sessions match a run without a watermark. ``n_published`` counts the
    published sessions that a row replaces and ``n_late`` the late trips merged into it.
    """
    aggregates = build_measures("fare", "sum")
    run = WatermarkedSessions(
        read_watermarked_trips(spark, data_dir, "fare"),
        ZONE_KEYS,
        ZONE_GAP_MS,
        aggregates,
    )
    published_sessions = run.states().withColumns(
        {"n_published": long(1), "n_late": long(0)}
    )
    late_sessions = build_partial_sessions(
        run.late(), ZONE_KEYS, ZONE_GAP_MS, aggregates
    )
    all_sessions = published_sessions.unionByName(
        late_sessions.withColumns({"n_published": long(0), "n_late": F.col("n")})
    )
    source_counts = {name: total(name) for name in ("n_published", "n_late")}
    repaired = finish(
        merge_sessions(
            all_sessions, ZONE_KEYS, ZONE_GAP_MS, aggregates | source_counts
        ),
        aggregates,
    )
    return repaired.filter((F.col("n_published") > 1) | (F.col("n_late") > 0))


def user_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of user sessions and their median and p99 length per day.

    A session ends after a 30-minute inactivity gap, which is included in its length. A session
    that spans midnight is attributed entirely to the day it started.
    """
    events = to_events(
        read_table(spark, data_dir, "events"), ["user_id"], "value", "ts"
    )
    sessions = sessionize(
        events, ["user_id"], SHIFT_GAP_MS, {"n": count()}
    ).withColumns(
        {
            "day_ms": floor_to(WINDOW_START, DAY_MS),
            "length_ms": F.col(WINDOW_END) - F.col(WINDOW_START),
        }
    )
    aggregates = {"n_sessions": count(), "n_events": total("n")}
    return percentiles(
        sessions, ["day_ms"], "length_ms", {"p50_ms": 50, "p99_ms": 99}, aggregates
    )


def peak_concurrent_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent shifts per city and day, and when it was first reached.

    ``n_sessions`` counts every shift that overlaps the day, including those started the day before.
    """
    shifts = sessionize(
        read_timed_deliveries(spark, data_dir),
        [*CITY_KEYS, *COURIER_KEYS],
        SHIFT_GAP_MS,
        {},
    )
    peaks = peak_overlap(shifts, CITY_KEYS, DAY_MS)
    return peaks.withColumnsRenamed(
        {"period_start_ms": "day_ms", "n_spans": "n_sessions"}
    )
