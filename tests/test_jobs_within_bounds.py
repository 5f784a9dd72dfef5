"""Check that approximate, randomized and measurement jobs stay within their stated bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from tests.brute_force import assert_clusters_converged
from tideline import WindowedRun
from tideline.functions.times import DAY_MS
from tideline.jobs import (
    ingestion,
    percentiles,
    predictions,
    get_sql_specifications,
    streams,
    trip_windows,
)
from tideline.jobs.common import HISTORY_END_MS
from tideline.jobs.predictions import TRIP_TRAINING_END_MS


def floor_time_sql(step_ms):
    return f"event_ms - (event_ms % {step_ms} + {step_ms}) % {step_ms}"


def index_by_key(rows, n_key_columns=2):
    rows_by_key = {
        tuple(row[:n_key_columns]): tuple(row[n_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_binomial(observed, n, probability):
    assert abs(observed - n * probability) <= 5 * math.sqrt(
        n * probability * (1 - probability)
    )


def test_approx_distinct_riders(spark, duck, data_dir):
    reference = duck.sql(f"""
        SELECT zone_key, {floor_time_sql(300_000)} - back, count(*), count(DISTINCT rider_id)
        FROM (SELECT *, unnest([0, 300000]) AS back FROM trips WHERE event_ms NOTNULL)
        GROUP BY ALL""")
    expected = index_by_key(reference.fetchall())
    actual = index_by_key(
        trip_windows.approx_distinct_riders(spark, data_dir).collect()
    )
    assert actual.keys() == expected.keys()
    for key, (n, n_riders) in expected.items():
        assert actual[key][1:] == (n, pytest.approx(n_riders, rel=0.05, abs=2))


def test_approx_hot_zones(spark, duck, data_dir):
    reference = duck.sql(
        f"""
        SELECT {floor_time_sql(300_000)} AS opens, opens + 300000, zone_key,
               sum(count(*)) OVER (PARTITION BY opens), count(*)
        FROM trips WHERE event_ms NOTNULL AND zone_key NOTNULL GROUP BY opens, zone_key"""
    )
    expected = index_by_key(reference.fetchall(), 3)
    actual = index_by_key(trip_windows.approx_hot_zones(spark, data_dir).collect(), 3)
    assert {
        key for key, (total, n) in expected.items() if n >= 0.02 * total
    } <= actual.keys()
    for key, counts in actual.items():
        total, n = expected[key]
        assert n >= 0.015 * total and counts == (
            total,
            pytest.approx(n, abs=0.005 * total),
        )


@pytest.mark.parametrize(
    ("job", "key", "size_ms"),
    [
        (percentiles.approx_route_percentiles, "route_key", 604_800_000),
        (percentiles.stream_approx_percentiles, "city_id", 86_400_000),
    ],
)
def test_approx_percentiles_within_rank_tolerance(
    spark, duck, data_dir, job, key, size_ms
):
    reference = duck.sql(f"""
        SELECT {key}, {floor_time_sql(size_ms)}, list(duration_s ORDER BY duration_s)
        FROM deliveries WHERE event_ms NOTNULL AND duration_s NOTNULL GROUP BY ALL""")
    expected = index_by_key(reference.fetchall())
    actual = index_by_key(job(spark, data_dir).collect())
    assert actual.keys() == expected.keys()
    for group, (values,) in expected.items():
        _, n, *estimates = actual[group]
        assert n == len(values)
        for percentile, value in zip((50, 99), estimates):
            rank = math.ceil(percentile * n / 100)
            tolerance = math.ceil(n / 200)
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                value in values and min_rank - tolerance <= rank <= max_rank + tolerance
            )


def test_synthetic_events(spark, duck, data_dir):
    rows = sorted(ingestion.synthetic_events(spark, data_dir).collect())
    ((n,),) = duck.sql("SELECT count(*) FROM trips").fetchall()
    assert [(row.seq, row.event_ms) for row in rows] == [
        (i, 1_000_000 + i) for i in range(n)
    ]
    bucket_counts = Counter((row.zone_key, (row.fare - 1) // 11) for row in rows)
    assert set(bucket_counts) == {
        (f"zone-{zone}", band) for zone in range(8) for band in range(9)
    }
    for observed in bucket_counts.values():
        assert_binomial(observed, n, 1 / 72)


def test_inject_disorder(spark, duck, data_dir):
    rows = ingestion.inject_disorder(spark, data_dir).collect()
    originals = duck.sql(
        "SELECT event_id, epoch_us(ts) // 1000 FROM events WHERE ts NOTNULL"
    )
    assert sorted(row[:2] for row in rows) == sorted(originals.fetchall())
    assert_binomial(sum(row.delayed for row in rows), len(rows), 0.05)
    for delayed, low, high in [(True, -2000, -1), (False, -250, 250)]:
        shifts = [
            row.event_ms - row.original_ms for row in rows if row.delayed == delayed
        ]
        assert low <= min(shifts) and max(shifts) <= high
        standard_error = (high - low) / math.sqrt(12 * len(shifts))
        assert abs(fmean(shifts) - (low + high) / 2) <= 5 * standard_error


def test_late_count_nowcast_is_comparable_to_gateway_rate_baseline(
    spark, duck, data_dir
):
    reference = duck.sql(f"""
        WITH judged AS (
          SELECT gateway, {floor_time_sql(60_000)} AS minute_ms,
                 minute_ms < {TRIP_TRAINING_END_MS} AS past,
                 {floor_time_sql(1000)} + 1500 <= max(event_ms) OVER (ORDER BY seq) AS late
          FROM trips WHERE event_ms NOTNULL),
        rates AS (SELECT gateway, count_if(late) / count_if(NOT late) AS rate
                  FROM judged WHERE past GROUP BY ALL)
        SELECT gateway, minute_ms, rate, count_if(NOT late), count_if(late)
        FROM judged LEFT JOIN rates USING (gateway) WHERE NOT past GROUP BY ALL""")
    expected = index_by_key(reference.fetchall())
    actual = index_by_key(predictions.late_count_nowcast(spark, data_dir).collect())
    assert {k: row[:2] for k, row in actual.items()} == {
        k: row[1:] for k, row in expected.items()
    }
    error = sum((predicted - n_late) ** 2 for _, n_late, predicted in actual.values())
    assert error <= 1.05 * sum(
        ((rate or 0) * n - n_late) ** 2 for rate, n, n_late in expected.values()
    )


def test_route_demand_forecast_is_comparable_to_weekday_mean_baseline(
    spark, duck, data_dir
):
    days = duck.sql(
        f"SELECT route_key, {floor_time_sql(DAY_MS)} FROM deliveries WHERE event_ms NOTNULL"
    )
    counts = Counter(days.fetchall())
    week_ms = 7 * DAY_MS
    routes = {route for route, day in counts if 0 < HISTORY_END_MS - day <= 7 * week_ms}
    actual = index_by_key(predictions.route_demand_forecast(spark, data_dir).collect())
    assert set(actual) == {
        (r, HISTORY_END_MS + day * DAY_MS) for r in routes for day in range(7)
    }
    error = baseline_error = 0
    for (route, day), (n, predicted) in actual.items():
        assert n == counts[route, day] and predicted >= 0
        error += (predicted - n) ** 2
        baseline_error += (
            fmean(counts[route, day - lag * week_ms] for lag in range(1, 8)) - n
        ) ** 2
    assert error <= 1.05 * baseline_error


def test_delivery_time_baseline_is_no_worse_than_route_median(spark, duck, data_dir):
    reference = duck.sql(f"""
        WITH usable AS (FROM deliveries WHERE duration_s > 0),
        medians AS (SELECT route_key AS route, quantile_disc(duration_s, 0.5) AS overall
                    FROM usable WHERE event_ms < {HISTORY_END_MS} GROUP BY ALL)
        SELECT route_key, {floor_time_sql(3_600_000)}, overall, count(*), quantile_disc(duration_s, 0.5)
        FROM usable JOIN medians ON route_key IS NOT DISTINCT FROM route
        WHERE event_ms >= {HISTORY_END_MS} GROUP BY ALL""")
    expected = index_by_key(reference.fetchall())
    actual = index_by_key(predictions.delivery_time_baseline(spark, data_dir).collect())
    assert {k: row[1:3] for k, row in actual.items()} == {
        k: row[1:] for k, row in expected.items()
    }
    for _, n, median, predicted, is_slow in actual.values():
        assert predicted > 0 and is_slow == (n >= 3 and median > 2 * predicted)
    error = sum(
        abs(predicted - median) for _, _, median, predicted, _ in actual.values()
    )
    assert error <= sum(
        abs(route_median - median) for route_median, _, median in expected.values()
    )


def test_route_profile_clusters(spark, duck, data_dir):
    reference = duck.sql("""
        SELECT route_key, list((event_ms % 86400000 + 86400000) % 86400000 // 3600000)
        FROM deliveries WHERE event_ms NOTNULL GROUP BY ALL HAVING count(*) >= 20""")
    hours = dict(reference.fetchall())
    rows = predictions.route_profile_clusters(spark, data_dir).collect()
    routes, sizes, cluster_ids, distances = zip(*rows)
    assert dict(zip(routes, sizes)) == {
        route: len(route_hours) for route, route_hours in hours.items()
    }
    profiles = [
        [hours[r].count(hour) / len(hours[r]) for hour in range(24)] for r in routes
    ]
    assert_clusters_converged(profiles, cluster_ids, distances, k=4, tolerance=0.001)


@pytest.fixture(scope="module")
def default_run(duck):
    """Return the counts of all windows, flush-closed windows, aggregated trips and late trips."""
    return duck.sql(f"""
        SELECT count(closed_by), count_if(closed_by = 'flush'), sum(n) - count(seq), count(seq)
        FROM ({get_sql_specifications()["tumbling_fare_job"]})""").fetchall()[0]


def test_stream_restart_ledger_rewrites_a_batch_without_duplicates(
    spark, data_dir, monkeypatch
):
    journal_sizes = []
    write_batch = WindowedRun.write_batch

    def write_batch_spy(run, *args):
        journal_sizes.append(run.journal.size)
        return write_batch(run, *args)

    monkeypatch.setattr(WindowedRun, "write_batch", write_batch_spy)
    ledger_df = streams.stream_restart_ledger(spark, data_dir)
    assert journal_sizes == [0, 1, 1, 2]
    assert ledger_df.filter("n_published > 1").isEmpty()
