import random

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    Event,
    create_shuffled_df,
    generate_disordered_events,
    with_watermarks,
)
from tests.comparing import assert_rows
from tideline.models.clustering import cluster_kmeans
from tideline.models.expectations import forecast_week
from tideline.models.gap_fit import fit_gap
from tideline.operators.holdback import SessionTrial, search_session_holdback
from tideline.operators.watermarked_sessions import WatermarkedSessions


def test_fit_gap_matches_iterative_reference(spark, finely_split):
    rng = random.Random(51)
    groups = {"all short": [5, 7], "all long": [1000, 4000], None: [999, 1000]}
    for group_id in range(40):
        log_mean = rng.uniform(4, 10)
        groups[str(group_id)] = [
            1 + int(rng.lognormvariate(log_mean, 2)) for _ in range(40)
        ]
    rows = [(key, pause) for key, pauses in groups.items() for pause in pauses]
    assert_rows(
        fit_gap(
            create_shuffled_df(spark, rows, "key string, pause_ms bigint"),
            ["key"],
            1000,
        ),
        [
            (key, *brute_force.fit_session_gap(pauses, 1000.0))
            for key, pauses in groups.items()
        ],
    )


@pytest.mark.parametrize(("permille", "step_ms"), [(120, 100), (990, 50)])
def test_holdback_search_finds_minimum_lateness_meeting_target(
    spark, permille, step_ms
):
    events = generate_disordered_events(52, 600)
    for lateness_ms in range(0, 10**6, step_ms):
        expected = brute_force.session_windows(with_watermarks(events, lateness_ms), 40)
        if len(expected.late) * 1000 <= permille * len(expected.fates):
            break
    actual = search_session_holdback(
        create_shuffled_df(spark, events), ["key"], 40, permille, step_ms
    )
    assert actual == SessionTrial(
        lateness_ms, len(expected.late), len(expected.windows)
    )


def generate_feed_with_late_events(keys, delay_probability):
    rng = random.Random(54)
    delays = (
        rng.randrange(600) * (rng.random() < delay_probability) for _ in range(2000)
    )
    times = (5 * seq - 3000 - delay for seq, delay in enumerate(delays))
    return [Event(seq, rng.choice(keys), 1.0, time) for seq, time in enumerate(times)]


def find_min_holdback(events, gap_ms, permille, step_ms):
    for lateness_ms in range(0, 10**6, step_ms):
        result = brute_force.session_windows(
            with_watermarks(events, lateness_ms), gap_ms
        )
        if len(result.late) * 1000 <= permille * len(result.fates):
            return SessionTrial(lateness_ms, len(result.late), len(result.windows))


def test_holdback_trial_processes_only_delayed_events_and_their_sessions(
    spark, monkeypatch
):
    input_counts = []

    def sessions_spy(events_df, keys, gap_ms, aggregates=None, open_states=None):
        input_counts.append(
            events_df.count() + (open_states.count() if open_states else 0)
        )
        return WatermarkedSessions(events_df, keys, gap_ms, aggregates, open_states)

    monkeypatch.setattr("tideline.operators.holdback.WatermarkedSessions", sessions_spy)
    monkeypatch.setattr("tideline.operators.sessions.BLOCK_GAPS", 25)
    events = generate_feed_with_late_events(["a", "b", "c", "d", None], 0.05)
    actual = search_session_holdback(
        create_shuffled_df(spark, events), ["key"], 40, 20, 50
    )
    assert actual == find_min_holdback(events, 40, 20, 50)
    assert len(input_counts) > 1 and max(input_counts) < len(events) / 5


def test_holdback_search_finds_low_lateness_when_most_delayed_events_join_open_sessions(
    spark,
):
    events = generate_feed_with_late_events(["busy"] * 30 + ["quiet"], 0.3)
    actual = search_session_holdback(
        create_shuffled_df(spark, events), ["key"], 40, 20, 200
    )
    assert actual == find_min_holdback(events, 40, 20, 200)
    assert actual.lateness_ms == 200


def create_points_df(spark, vectors):
    return create_shuffled_df(
        spark, list(enumerate(vectors)), "id bigint, vector array<double>"
    )


def test_kmeans_converges_and_is_independent_of_partitioning(spark):
    points_df = create_points_df(
        spark, np.random.default_rng(53).random((120, 3)).tolist()
    )
    rows = cluster_kmeans(points_df, ["id"], "vector", 4, tolerance=0.01).collect()
    _, vectors, cluster_ids, distances = zip(*rows)
    brute_force.assert_clusters_converged(
        vectors, cluster_ids, distances, k=4, tolerance=0.01
    )
    repartitioned_rows = cluster_kmeans(
        points_df.repartition(3), ["id"], "vector", 4, tolerance=0.01
    ).collect()
    assert sorted(repartitioned_rows) == sorted(rows)


@pytest.mark.parametrize(
    "vectors", [[], [[0.1, 0.9]] * 3, [[0.1, 0.9], [0.7, 0.3], [0.1, 0.9]]]
)
def test_kmeans_assigns_one_cluster_per_distinct_point_when_fewer_than_k(
    spark, vectors
):
    rows = cluster_kmeans(
        create_points_df(spark, vectors), ["id"], "vector", 4, tolerance=0.001
    ).collect()
    assert {row.cluster_no for row in rows} == set(range(len(set(map(tuple, vectors)))))
    assert [row.distance for row in rows] == pytest.approx([0] * len(vectors))


def test_forecast_ignores_events_outside_training_window(spark):
    day_ms = 86_400_000

    def forecast(*days):
        events_df = create_shuffled_df(
            spark, [(0, None, None, day * day_ms) for day in days]
        )
        return (
            forecast_week(events_df, ["key"], 14 * day_ms, n_weeks=2)
            .orderBy("day_ms")
            .collect()
        )

    predictions = forecast(2, 2, 9, 13)
    assert max(predictions, key=lambda row: row.predicted_n).day_ms == 16 * day_ms
    assert sum(row.predicted_n for row in predictions) == pytest.approx(2)
    assert forecast(-1, 2, 2, 9, 13, 14, 15) == predictions
