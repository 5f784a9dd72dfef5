"""Compare jobs with brute-force references where results are exact but not expressible in plain SQL."""

import json
import math
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate, count, pairwise
from pathlib import Path
from statistics import fmean

import pytest

from tests import brute_force
from tests.brute_force import (
    Event,
    aggregate_non_null_values,
    percentile,
    session_windows,
    with_watermarks,
)
from tests.comparing import assert_rows
from tideline.jobs import (
    custom_processing,
    fare_runs,
    ingestion,
    sessions,
    streams,
    tuning,
)


@pytest.fixture(scope="module")
def trips(duck):
    rows = duck.sql(
        "SELECT seq, zone_key, fare, event_ms FROM trips WHERE event_ms IS NOT NULL"
    )
    return sorted(Event(*row) for row in rows.fetchall())


@pytest.fixture(scope="module")
def bursts(trips):
    return session_windows(with_watermarks(trips, 500), 300)


@pytest.fixture(scope="module")
def zone_sessions(trips):
    return session_windows(with_watermarks(trips, 500), 2000)


def combine_windows_and_late_rows(outcome, agg_func):
    window_rows = [
        ("window", *row[:3], None, *row[3:]) for row in outcome.window_rows(agg_func)
    ]
    late_rows = [
        ("late", e.key, start, end, e.seq, 1, e.value) for e, start, end in outcome.late
    ]
    return window_rows + late_rows


def test_session_fare_job(spark, data_dir, bursts):
    assert_rows(
        fare_runs.session_fare_job(spark, data_dir),
        combine_windows_and_late_rows(bursts, fmean),
    )


def test_ride_fare_settlement(spark, data_dir, duck):
    rows = duck.sql("SELECT seq, trip_id, fare, event_ms FROM trips").fetchall()
    watermarked_trips = list(with_watermarks(map(Event._make, rows), 500))
    watermarks = list(
        accumulate((trip.event_ms - 500 for trip, _ in watermarked_trips), max)
    )
    expected = []
    for is_late, *row, due_ms, reason in brute_force.expected_hold_results(
        watermarked_trips, 2000, watermarks[-1]
    ):
        closing_watermark = (
            watermarks[bisect_left(watermarks, due_ms)]
            if reason == "watermark"
            else None
        )
        expected.append(
            ("late" if is_late else "settled", *row, closing_watermark, reason)
        )
    assert_rows(custom_processing.ride_fare_settlement(spark, data_dir), expected)


def test_stream_session_job(spark, data_dir, zone_sessions):
    assert_rows(
        streams.stream_session_job(spark, data_dir),
        combine_windows_and_late_rows(zone_sessions, sum),
    )


def test_stream_session_spread(spark, data_dir, bursts):
    expected = bursts.window_rows(
        lambda fares: max(fares) - min(fares),
        lambda fares: math.sqrt(fmean(f * f for f in fares)),
    )
    assert_rows(streams.stream_session_spread(spark, data_dir), expected)


def test_stream_session_fare_bands(spark, data_dir, zone_sessions):
    rows = zone_sessions.window_rows(brute_force.commonest_band)
    expected = [(*row, *(band or [None] * 3)) for *row, band in rows]
    assert_rows(streams.stream_session_fare_bands(spark, data_dir), expected)


def test_session_trip_outcomes(spark, data_dir, trips, bursts):
    expected = [(trip.seq, trip.key, *bursts.fates[trip.seq]) for trip in trips]
    assert {row[2] for row in expected} == {"late", "opened", "joined", "bridged"}
    assert_rows(sessions.session_trip_outcomes(spark, data_dir), expected)


def test_session_fare_percentiles(spark, data_dir, zone_sessions):
    rows = zone_sessions.window_rows(
        len, lambda f: percentile(f, 50), lambda f: percentile(f, 99)
    )
    expected = [(*row[:3], row[4] or 0, *row[5:]) for row in rows]
    assert_rows(sessions.session_fare_percentiles(spark, data_dir), expected)


def test_session_emission_log(spark, duck, data_dir, trips, zone_sessions):
    arrival_ms_by_seq = dict(duck.sql("SELECT seq, arrival_ms FROM trips").fetchall())
    watermarks = list(accumulate((trip.event_ms - 500 for trip in trips), max))
    expected = []
    for zone, start, end, n_trips in zone_sessions.window_rows():
        seq = trips[bisect_left(watermarks, end)].seq if end <= watermarks[-1] else None
        expected.append(
            (
                zone,
                start,
                end,
                n_trips,
                seq,
                None if seq is None else arrival_ms_by_seq[seq] - end,
            )
        )
    assert_rows(sessions.session_emission_log(spark, data_dir), expected)


def test_late_session_repair(spark, data_dir, trips, zone_sessions):
    published_window_by_seq = {
        t.seq: window
        for window, events in zone_sessions.windows.items()
        for t in events
    }
    expected = []
    for window, events in session_windows(with_watermarks(trips), 2000).windows.items():
        published_windows = [published_window_by_seq.get(trip.seq) for trip in events]
        n_published = len(set(published_windows) - {None})
        n_late = published_windows.count(None)
        if n_published > 1 or n_late:
            expected.append(
                (
                    *window,
                    len(events),
                    aggregate_non_null_values(events, sum),
                    n_published,
                    n_late,
                )
            )
    assert_rows(sessions.late_session_repair(spark, data_dir), expected)


def test_supplied_watermark_sessions(spark, duck, data_dir, trips):
    watermark_relation = duck.sql(
        "SELECT seq, watermark_ms FROM feed_marks WHERE watermark_ms NOTNULL"
    )
    watermarks = watermark_relation.fetchall()
    final_watermark = max(watermark for _, watermark in watermarks)
    rows = session_windows(with_watermarks(trips, marks=watermarks), 2000).window_rows(
        sum
    )
    expected = [
        (*row, "watermark" if row[2] <= final_watermark else "flush") for row in rows
    ]
    assert_rows(fare_runs.supplied_watermark_sessions(spark, data_dir), expected)


def test_resume_session_job(spark, data_dir, trips, zone_sessions):
    checkpoint_watermark = max(trip.event_ms for trip in trips[: len(trips) // 2]) - 500
    expected = [
        (*row, 1 if row[2] <= checkpoint_watermark else 2)
        for row in zone_sessions.window_rows(sum)
    ]
    assert_rows(fare_runs.resume_session_job(spark, data_dir), expected)


def test_configured_window_jobs(spark, duck, data_dir, folder, trips):
    agg_funcs = {"sum": sum, "avg": fmean, "min": min, "max": max, "count": None}
    defaults = ("tumbling", "sum", 1000, 500, 2000, 500)
    expected = []
    for spec_id, *overrides in duck.sql("FROM job_specs").fetchall():
        settings = (
            default if override is None else override
            for override, default in zip(overrides, defaults)
        )
        kind, agg, size, slide, gap, lateness = settings
        durations_by_kind = {
            "tumbling": (size, size),
            "sliding": (size, slide),
            "session": (gap,),
        }
        durations = durations_by_kind.get(kind)
        errors = {
            "bad_agg": agg not in agg_funcs,
            "bad_kind": durations is None,
            "bad_window": durations and min(durations) < 1,
            "bad_lateness": lateness < 0,
        }
        if any(errors.values()):
            expected.append(
                (spec_id, next(filter(errors.get, errors)), None, None, None)
            )
            continue
        assign_windows = (
            session_windows if kind == "session" else brute_force.fixed_windows
        )
        outcome = assign_windows(with_watermarks(trips, lateness), *durations)
        values = [
            (
                len(events)
                if agg == "count"
                else aggregate_non_null_values(events, agg_funcs[agg]) or 0
            )
            for events in outcome.windows.values()
        ]
        expected.append(
            (spec_id, "ok", len(values), len(outcome.late), math.fsum(values))
        )

    assert_rows(fare_runs.configured_window_jobs(spark, data_dir, folder), expected)
    output_dirs = {path.name for path in Path(folder).iterdir()}
    assert output_dirs == {f"spec-{row[0]}" for row in expected if row[1] == "ok"}


def test_rejects_invalid_job_settings_before_reading_input(spark):
    with pytest.raises(ValueError, match="size_ms"):
        fare_runs.tumbling_fare_job(spark, "nowhere", size_ms=0)
    with pytest.raises(ValueError, match="slide_ms"):
        fare_runs.sliding_fare_job(spark, "nowhere", slide_ms=-1)
    with pytest.raises(ValueError, match="lateness_ms"):
        fare_runs.session_fare_job(spark, "nowhere", lateness_ms=-1)


def test_session_holdback_search(spark, data_dir, trips):
    for lateness_ms in count(0, 250):
        outcome = session_windows(with_watermarks(trips, lateness_ms), 300)
        if len(outcome.late) * 50 <= len(trips):
            break
    expected = [(lateness_ms, len(outcome.late), len(outcome.windows))]
    assert_rows(tuning.session_holdback_search(spark, data_dir), expected)


def test_capped_courier_shifts(spark, duck, data_dir):
    rows = duck.sql(
        "SELECT delivery_id, courier_id, duration_s, event_ms FROM deliveries"
    )
    expected = brute_force.capped_sessions(
        map(Event._make, rows.fetchall()), 1_800_000, 7_200_000
    )
    assert_rows(custom_processing.capped_courier_shifts(spark, data_dir), expected)


def test_session_gap_fit(spark, duck, data_dir):
    couriers = duck.sql(
        "SELECT city_id, list(DISTINCT event_ms) FROM deliveries "
        "WHERE city_id NOTNULL AND courier_id NOTNULL AND event_ms NOTNULL "
        "GROUP BY city_id, courier_id"
    )
    gaps_by_city = defaultdict(list)
    for city, times in couriers.fetchall():
        gaps_by_city[city] += [
            later - earlier for earlier, later in pairwise(sorted(times))
        ]
    expected = [
        (city, *brute_force.fit_session_gap(gaps, 1.8e6))
        for city, gaps in gaps_by_city.items()
        if gaps
    ]
    assert_rows(tuning.session_gap_fit(spark, data_dir), expected)


def validate_payload(payload):
    try:
        body = json.loads(payload or "", parse_constant=int)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return "malformed", None, None, None
    zone = body.get("zone")
    fare = body.get("fare")
    event_ms = body.get("event_ms")
    if type(event_ms) is not int or not -(2**63) <= event_ms < 2**63:
        return "bad_time", None, None, None
    if not isinstance(zone, str):
        return "bad_zone", None, None, None
    if type(fare) not in (int, float) or math.isinf(float(str(fare))):
        return "bad_fare", None, None, None
    return "ok", zone, float(fare), event_ms


@pytest.fixture(scope="module")
def verdicts(duck):
    rows = duck.sql("SELECT DISTINCT message_id, payload FROM trip_messages").fetchall()
    return [(message_id, *validate_payload(payload)) for message_id, payload in rows]


def test_ingest_trip_messages_is_idempotent(spark, data_dir, folder, verdicts):
    for _ in range(2):
        assert_rows(ingestion.ingest_trip_messages(spark, data_dir, folder), verdicts)


def test_stream_message_files(spark, data_dir, verdicts):
    events = [Event(row[0], *row[2:]) for row in verdicts if row[1] == "ok"]
    expected = brute_force.fixed_windows(
        with_watermarks(events), 60_000, 60_000
    ).window_rows(sum)
    assert_rows(ingestion.stream_message_files(spark, data_dir), expected)
