"""Job tests with hand-computed results, using rows at or near boundaries and ties."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tideline.functions.times import (
    DAY_MS,
    HOUR_MS,
    LONG_MAX,
    LONG_MIN,
    millis_to_wall_clock,
)
from tideline.jobs import get_job_catalog
from tideline.runtime.scratch import create_dataframe_from_records
from tideline.sources.tables import SCHEMAS

# Hour-aligned outlier timestamps: sent in microseconds or nanoseconds, or far in the past.
MICROSECONDS = 1_710_518_400 * 10**6
NANOSECONDS = 1_710_518_400 * 10**9
FAR_PAST = -36 * 10**13

# Trip 2 sets the watermark to exactly 2000, and trip 6 advances it to 2999.
BOUNDARY_EVENTS = [
    ("a", 100),
    ("b", 2500),
    ("a", 1999),
    ("a", 2000),
    (None, 2500),
    ("b", 3499),
]
BOUNDARY_EVENTS += [("b", 3499), ("a", 2998), ("a", 2999), ("b", 1999), (None, 0)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        for table, records in tables.items():
            schema = SCHEMAS[table].replace("ts timestamp_ntz", "ts bigint")
            df = create_dataframe_from_records(spark, records, schema).coalesce(1)
            if table == "events":
                df = df.withColumn("ts", millis_to_wall_clock(F.col("ts")))
            df.write.parquet(f"{tmp_path}/{table}.parquet")
        return get_job_catalog()[name](spark, str(tmp_path))

    return run_job


def trips(rows, *extra_columns):
    """Build trips from (zone, time, *extra_columns) rows; seq and fare default to 1, 2, ..."""
    columns = "zone_key", "event_ms", *extra_columns
    return [
        {"seq": seq, "fare": float(seq), "arrival_ms": 0, "gateway": "g"}
        | dict(zip(columns, row))
        for seq, row in enumerate(rows, 1)
    ]


def make_user_events(*times):
    return [
        {"ts": time, "user_id": 1, "event_type": "view", "value": 1.0} for time in times
    ]


def test_grace_trips(run):
    assert_rows(
        run("grace_trips", trips=trips(BOUNDARY_EVENTS)),
        [(8, "a", 2998, 2000, 3000, 2999, 1)],
    )


def test_zone_watermark_comparison(run):
    rows = [*BOUNDARY_EVENTS, ("c", 1500), ("c", 999), ("d", 1499), ("d", 999)]
    expected = [
        ("a", 5, 1, 0),
        ("b", 4, 1, 1),
        (None, 2, 1, 1),
        ("c", 2, 2, 1),
        ("d", 2, 2, 0),
    ]
    assert_rows(run("zone_watermark_comparison", trips=trips(rows)), expected)


def test_watermark_jump_culprits(run):
    expected = [(2, "g", 2500, 1, 1), (6, "g", 3499, 2, 2)]
    assert_rows(run("watermark_jump_culprits", trips=trips(BOUNDARY_EVENTS)), expected)


def test_lateness_tradeoff(run):
    expected = [(0, 5, 6, 5, 41.0), (250, 5, 6, 5, 41.0), (500, 5, 8, 3, 24.0)]
    expected += [(1000, 6, 9, 2, 21.0), (2000, 7, 10, 1, 11.0)]
    expected += [(4000, 8, 11, 0, 0.0), (60000, 8, 11, 0, 0.0)]
    assert_rows(run("lateness_tradeoff", trips=trips(BOUNDARY_EVENTS)), expected)


def test_holdback_for_target(run):
    rows = [("a", time) for time in [9000] * 17 + [0, 5000, 5999]]
    expected = [
        (100, 2, 3001, 1),
        (50, 1, 3001, 1),
        *((p, 0, 8001, 0) for p in (10, 5, 1)),
    ]
    assert_rows(run("holdback_for_target", trips=trips(rows)), expected)


def test_gateway_disorder_profile(run):
    rows = [
        ("a", 1000, "x", -1),
        *(("a", time, "y", 59_999) for time in (1000, 999, 500, 499)),
    ]
    actual = run("gateway_disorder_profile", trips=trips(rows, "gateway", "arrival_ms"))
    assert_rows(actual, [("x", -60_000, 1, 0, 0, 0, 0), ("y", 0, 4, 3, 1, 1, 501)])


def test_zone_surge_alerts(run):
    rows = [("a", -1)] + [("a", 0)] * 20 + [("a", 300_000)] * 12
    rows += (
        [("b", 299_999)] * 21
        + [("b", 300_000)] * 12
        + [("c", 0)] * 9
        + [(None, 0)] * 10
    )
    expected = [("a", 0, 60_000, 20, 1, 100.0), ("a", 300_000, 360_000, 12, 20, 3.0)]
    expected += [("b", 240_000, 300_000, 21, 0, None), (None, 0, 60_000, 10, 0, None)]
    assert_rows(run("zone_surge_alerts", trips=trips(rows)), expected)


def test_event_vs_arrival_time(run):
    rows = [("a", 59_999, 60_000), ("a", 60_000, 119_999), ("a", None, 0)]
    expected = [
        ("a", 0, 60_000, 1, 0, 0, 1.0, 0.0),
        ("a", 60_000, 120_000, 1, 2, 1, 2.0, 3.0),
    ]
    assert_rows(run("event_vs_arrival_time", trips=trips(rows, "arrival_ms")), expected)


def test_window_first_last_fares(run):
    rows = [("a", 9, 8.0), ("a", 9, 7.0), ("a", 1, 6.0), ("a", 1, 5.0), ("a", 0, None)]
    actual = run("window_first_last_fares", trips=trips(rows, "fare"))
    assert_rows(actual, [("a", 0, 60_000, 4, 3, 6.0, 2, 7.0)])


def test_top_zones_per_minute(run):
    zones = ["é", "é", "Z", *"abcdefghi", None, None, None]
    actual = run(
        "top_zones_per_minute", trips=trips([(zone, 0, 1.0) for zone in zones], "fare")
    )
    ranking = [
        (1, "é", 2, 2.0),
        *((rank, z, 1, 1.0) for rank, z in enumerate("Zabcdefgh", 2)),
    ]
    starts = range(-240_000, 1, 60_000)
    assert_rows(
        actual, [(start, start + 300_000, *row) for start in starts for row in ranking]
    )


def test_broken_mark_promises(run):
    rows = [
        ("a", 0, 10),
        ("a", 100, 30),
        ("a", 99, 31),
        ("a", 93, 32),
        ("a", 0, 33, "other"),
    ]
    watermarks = (20, 100), (21, 100), (22, 99), (23, None)
    marks = [
        {"seq": seq, "watermark_ms": time, "gateway": "g"} for seq, time in watermarks
    ]
    actual = run(
        "broken_mark_promises", trips=trips(rows, "seq", "gateway"), feed_marks=marks
    )
    assert_rows(actual, [("g", 3, 1, 4, 2, 7), ("other", 0, 0, 1, 0, None)])


def test_stream_batch_watermark(run):
    rows = [
        ("a", 1500, 0),
        ("a", 0, 299_999),
        ("a", 999, 300_000),
        ("a", 1000, 300_000),
    ]
    expected = [
        ("window", "a", 0, 1000, None, 1, 2.0),
        ("window", "a", 1000, 2000, None, 2, 5.0),
    ]
    actual = run("stream_batch_watermark", trips=trips(rows, "arrival_ms"))
    assert_rows(actual, [*expected, ("late", "a", 0, 1000, 3, 1, 3.0)])


@pytest.mark.parametrize("origin", [0, MICROSECONDS, NANOSECONDS, FAR_PAST])
def test_stream_silence_alerts(run, origin):
    rows = [
        ("a", 0),
        ("a", 59_999),
        ("a", 59_999),
        ("a", 119_999),
        ("b", 120_000),
        ("c", 180_499),
    ]
    actual = run(
        "stream_silence_alerts", trips=trips([(z, origin + time) for z, time in rows])
    )
    assert_rows(
        actual,
        [("a", origin + time, origin + time + 60_000) for time in (59_999, 119_999)],
    )


@pytest.mark.parametrize("far", [MICROSECONDS, FAR_PAST])
def test_stream_chained_windows(run, far):
    times = far, HOUR_MS - 1, HOUR_MS, HOUR_MS, DAY_MS - 1, DAY_MS - 1, DAY_MS
    days = [
        (0, 3, 5, 2, HOUR_MS),
        (DAY_MS, 1, 1, 1, DAY_MS),
        (far - far % DAY_MS, 1, 1, 1, far),
    ]
    expected = [("view", start, start + DAY_MS, *metrics) for start, *metrics in days]
    assert_rows(
        run("stream_chained_windows", events=make_user_events(*times)), expected
    )


@pytest.mark.parametrize("far", [MICROSECONDS, FAR_PAST])
@pytest.mark.parametrize(
    ("job", "key", "length_ms"),
    [
        ("stream_user_sessions", 1, 1_800_000),
        ("stream_sampling_windows", "view", 900_000),
    ],
)
def test_ordered_streams_keep_events_with_outlier_timestamps(
    run, far, job, key, length_ms
):
    expected = [(key, start, start + length_ms, 1, 1.0) for start in (0, far)]
    assert_rows(run(job, events=make_user_events(0, far)), expected)


def test_stream_message_files_counts_timestamps_at_bigint_limits(run):
    times = LONG_MIN, LONG_MAX - 58_000, LONG_MAX
    messages = [
        {
            "message_id": n,
            "arrival_ms": 0,
            "payload": f'{{"zone":"a","fare":1,"event_ms":{time}}}',
        }
        for n, time in enumerate(times)
    ]
    first = LONG_MIN + -LONG_MIN % 60_000
    last = LONG_MAX - LONG_MAX % 60_000
    bounds = (None, first), (last - 60_000, last), (last, None)
    actual = run("stream_message_files", trip_messages=messages)
    assert_rows(actual, [("a", *window, 1, 1.0) for window in bounds])


def test_published_fare_lookup(run):
    rows = [("a", 0), ("b", 60_499), ("a", 1), ("b", 60_500), ("a", 2), ("b", 0)]
    expected = [(seq, zone, None, None, None) for seq, (zone, _) in enumerate(rows, 1)]
    expected[4] = (5, "a", 60_000, 2, 2.0)
    assert_rows(run("published_fare_lookup", trips=trips(rows)), expected)


def test_ride_fare_settlement(run):
    rows = [
        ("a", 0, 7),
        ("a", 2499, 8),
        ("a", -9000, 7),
        ("a", 0, 7, None),
        ("a", 2500, None),
    ]
    rows += [("a", 0, 7), ("a", 1, 7), ("a", 2500, None)]
    expected = [
        ("settled", 1, 7, 3, 3.0, 2000, "watermark"),
        ("late", 6, 7, 1, 6.0, None, None),
    ]
    open_rides = (2, 8), (5, None), (7, 7), (8, None)
    expected += [
        ("settled", seq, ride, 1, float(seq), None, "flush") for seq, ride in open_rides
    ]
    assert_rows(
        run("ride_fare_settlement", trips=trips(rows, "trip_id", "fare")), expected
    )


def test_stream_busy_zone_spells(run):
    counts = {"a": [19, 20, 5, 21, 4, 20], "b": [20, 20, 20, 20, 20, 0]}
    rows = [
        (z, 60_000 * m) for m in range(6) for z in counts for _ in range(counts[z][m])
    ]
    marks = [{"seq": len(rows) + 1, "watermark_ms": 360_000, "gateway": "g"}]
    closed = [
        ("a", 60_000, 240_000, 46, 21, "watermark"),
        ("b", 0, 300_000, 100, 20, "watermark"),
    ]
    actual = run("stream_busy_zone_spells", trips=trips(rows), feed_marks=marks)
    assert_rows(actual, [*closed, ("a", 300_000, 360_000, 20, 20, "flush")])


def deliveries(columns, *rows):
    return [{"arrival_ms": 0} | dict(zip(columns.split(), row)) for row in rows]


def test_slowest_gateway_watermark(run):
    rows = [
        ("a", 5000, "fast"),
        ("a", 0, "fast"),
        ("b", 1499, "slow"),
        ("a", 1, "fast"),
    ]
    rows += [("b", 1500, "slow"), ("a", 999, "fast")]
    actual = run("slowest_gateway_watermark", trips=trips(rows, "gateway")).drop(
        "window_end_ms"
    )
    assert_rows(
        actual, [("a", 0, 2, 1, 6.0), ("a", 5000, 1, 0, 1.0), ("b", 1000, 2, 0, 8.0)]
    )


def test_open_window_profile(run):
    rows = [("a", 0, 0), (None, 999, 59_999), ("a", 1000, 60_000), ("b", 499, 60_000)]
    actual = run(
        "open_window_profile", trips=trips([*rows, ("a", 2500, 60_001)], "arrival_ms")
    )
    assert_rows(actual, [(0, 2, 4, 4), (60_000, 3, 6, 2)])


def test_conservation_audit(run):
    actual = run(
        "conservation_audit",
        trips=trips([("a", t) for t in (1500, 299, 300, 999, None)]),
    )
    by_type = {"tumbling": (0, 1, 3, 1.0, 9.0), "sliding": (0, 3, 5, 6.0, 14.0)}
    by_type["sampling"] = (3, 0, 1, 0.0, 2.0)
    assert_rows(
        actual,
        [
            (window_type, "a", 5, 1, *metrics)
            for window_type, metrics in by_type.items()
        ],
    )


def test_session_gap_sweep(run):
    actual = run(
        "session_gap_sweep", trips=trips([("a", 0), ("a", 50), ("a", 349), (None, 0)])
    )
    merged = [(gap, 2, 1, 3, gap + 174.5) for gap in (300, 1000, 2000, 10_000, 60_000)]
    assert_rows(actual, [(50, 4, 4, 1, 50.0), *merged])


def test_peak_concurrent_shifts(run):
    times = 0, HOUR_MS // 2, DAY_MS - HOUR_MS // 2, DAY_MS - 1
    shifts = deliveries("courier_id event_ms", *enumerate(times))
    expected = [(None, 0, 4, 2, DAY_MS - 1), (None, DAY_MS, 1, 1, DAY_MS)]
    assert_rows(run("peak_concurrent_shifts", deliveries=shifts), expected)


def test_local_day_windows(run):
    start = 1_711_839_600_000
    end = start + 23 * HOUR_MS
    midnight_utc = start + HOUR_MS
    rows = (1, start, 2), (1, end - 1, 4), (1, end, 5), (2, end, None)
    actual = run(
        "local_day_windows",
        cities=[{"city_id": 1, "time_zone": "Europe/Berlin"}],
        deliveries=deliveries("city_id event_ms duration_s", *rows),
    )
    dst_day = date(2024, 3, 31)
    next_day = date(2024, 4, 1)
    expected = [
        (1, dst_day, start, end, 2, 3.0),
        (1, next_day, end, end + DAY_MS, 1, 5.0),
    ]
    assert_rows(
        actual, [*expected, (2, dst_day, midnight_utc, midnight_utc + DAY_MS, 1, None)]
    )


def test_window_rollup_grains(run):
    rows = ("r", -1, 9), ("r", 0, 1), ("r", 1, 1), (None, 7 * DAY_MS - 1, 7)
    history = deliveries("route_key event_ms duration_s", *rows)
    weekly_df = run("window_rollup_grains", deliveries=history).filter(
        F.col("size_ms") == 7 * DAY_MS
    )
    expected = [
        ("route", "r", 0, 9.0),
        ("all", None, 0, 9.0),
        ("all", None, 7 * DAY_MS, 3.0),
    ]
    expected += [("route", "r", 7 * DAY_MS, 1.0), ("route", None, 7 * DAY_MS, 7.0)]
    assert_rows(
        weekly_df.select("scope", "route_key", "window_end_ms", "duration_avg"),
        expected,
    )


def test_late_backfill_repair(run):
    rows = [
        ("a", 60_499),
        ("a", 0),
        ("a", 60_500),
        ("a", 59_999),
        ("b", 1),
        ("a", 60_000),
    ]
    expected = [("a", 0, 60_000, 1, 2.0, 2, 3.0), ("b", 0, 60_000, 0, None, 1, 5.0)]
    assert_rows(run("late_backfill_repair", trips=trips(rows)), expected)


def test_watermark_does_not_advance_within_an_upload(run):
    week_ms = 7 * DAY_MS
    rows = (
        (1, week_ms + 500, None),
        (1, 0, 7),
        (1, 0, 9),
        (2, week_ms - 1, 1),
        (2, -1, 1),
    )
    uploads = deliveries("arrival_ms event_ms duration_s", *rows)
    actual = run("stream_exact_percentiles", deliveries=uploads).drop(
        "route_key", "window_end_ms"
    )
    assert_rows(
        actual,
        [(-week_ms, 0, 1, None, None), (0, 2, 1, 7, 9), (week_ms, 0, 0, None, None)],
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_rider_tabs", "trips"),
        ("stream_idle_gateways", "trips"),
        ("stream_session_fare_bands", "trips"),
        ("stream_exact_percentiles", "deliveries"),
        ("business_day_windows", "deliveries"),
        ("stream_click_windows", "events"),
        ("stream_stop_snapshot", "events"),
        ("stream_state_reconciliation", "events"),
    ],
)
def test_empty_input_returns_no_rows(run, name, table):
    assert_rows(run(name, **{table: []}), [])
