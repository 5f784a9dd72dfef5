"""End-to-end tests of batch queries against hand-computed cases and a brute-force reference."""

import random
from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import (
    Event,
    create_shuffled_df,
    generate_disordered_events,
    with_watermarks,
)
from tests.comparing import assert_rows
from tideline import (
    HoldBack,
    Session,
    Sliding,
    Supplied,
    Tumbling,
    WindowedQuery,
    interleave,
)
from tideline.functions.aggregates import count, build_measures, total
from tideline.operators import lateness, rescues
from tideline.operators.audit import reconcile_events
from tideline.operators.intervals import join_periods, peak_overlap
from tideline.operators.sessions import label_sessions
from tideline.operators.watermarked_sessions import WatermarkedSessions
from tideline.operators.watermarks import store_stamped
from tideline.runtime.scratch import materialize

WATERMARK_SCHEMA = "seq bigint, watermark_ms bigint"

# Each scenario lists events (value@time) and watermarks (W<time>) in arrival order. It maps to
# the expected sum for each window and the expected values of the late events.
TUMBLING_CASES = {
    "10@500 7@1500 W1000": ({(0, 1000): 10, (1000, 2000): 7}, []),
    "1@100 W1000 99@200": ({(0, 1000): 1}, [99]),
    "10@900 W950 5@800": ({(0, 1000): 15}, []),
    "W1000 W0 3@999 4@1000": ({(1000, 2000): 4}, [3]),
}
SLIDING_CASES = {
    "W1000 5@700": ({(500, 1500): 5}, [5]),
    "W1500 5@700": ({}, [5, 5]),
}
SESSION_CASES = {
    "1@0 2@500 3@1400": ({(0, 2400): 6}, []),
    "1@0 2@1000": ({(0, 1000): 1, (1000, 2000): 2}, []),
    "10@0 20@1500 5@800": ({(0, 2500): 35}, []),
    "1@0 2@3000 W2000 3@3500": ({(0, 1000): 1, (3000, 4500): 5}, []),
    "1@0 W5000 99@200": ({(0, 1000): 1}, [99]),
    "1@1000 W1500 2@1200": ({(1000, 2200): 3}, []),
    "1@1000 2@1900 4@2800 W2800 8@500": ({(500, 3800): 15}, []),
    "1@1000 2@1900 4@2800 W2800 8@500 16@-400": ({(-400, 3800): 31}, []),
    "1@1000 2@1900 4@2800 W2800 16@-400 8@500": ({(500, 3800): 15}, [16]),
    "1@0 2@1200 W1200 4@900": ({(0, 1000): 1, (900, 2200): 6}, []),
    "1@0 2@1000 W1000 4@500 8@0": ({(0, 1000): 1, (0, 2000): 14}, []),
    "W1000 1@-100 2@500 4@-100": ({(-100, 1500): 6}, [1]),
}


@pytest.mark.parametrize(
    ("windows", "cases"),
    [
        (Tumbling(1000), TUMBLING_CASES),
        (Sliding(1000, 500), SLIDING_CASES),
        (Sliding(300, 1000), {"W5000 5@500 6@100": ({}, [6])}),
        (Session(1000), SESSION_CASES),
    ],
)
def test_hand_computed_cases(spark, windows, cases):
    events = []
    watermarks = []
    sum_rows = []
    late_rows = []
    for case_index, (scenario, (expected_sums, expected_late)) in enumerate(
        cases.items()
    ):
        offset = case_index * 100_000
        for seq, step in enumerate(scenario.split(), offset):
            if step.startswith("W"):
                watermarks.append((seq, offset + int(step[1:])))
            else:
                value, event_ms = step.split("@")
                events.append(
                    Event(seq, scenario, float(value), offset + int(event_ms))
                )
        sum_rows += [
            (scenario, offset + s, offset + e, float(v))
            for (s, e), v in expected_sums.items()
        ]
        late_rows += [(scenario, float(value)) for value in expected_late]

    feed = interleave(
        create_shuffled_df(spark, events),
        create_shuffled_df(spark, watermarks, WATERMARK_SCHEMA),
    )
    result = WindowedQuery(
        ["key"], windows, {"sum": total("value")}, Supplied()
    ).evaluate(feed)
    assert_rows(result.windows, sum_rows)
    assert_rows(result.late.select("key", "value"), late_rows)
    assert_rows(result.untimed, [])


def assert_matches_brute_force(spark, events, windows, lateness_ms):
    expected = brute_force.run(events, windows, lateness_ms)
    watermark = None if lateness_ms is None else HoldBack(lateness_ms)
    query = WindowedQuery(
        ["key"], windows, build_measures("value", "sum", "max"), watermark
    )
    result = query.evaluate(create_shuffled_df(spark, events))
    assert_rows(result.windows, expected.window_rows(sum, max))
    assert_rows(result.late, expected.late_rows())
    assert_rows(result.untimed, [event for event in events if event.event_ms is None])


@pytest.mark.parametrize("lateness_ms", [None, 0, 150])
@pytest.mark.parametrize(
    "windows",
    [
        Sliding(100, 100),
        Sliding(1000, 60),
        Sliding(30, 100),
        Session(1),
        Session(60),
        Session(250),
    ],
    ids=repr,
)
def test_out_of_order_events_match_brute_force(
    spark, finely_split, windows, lateness_ms
):
    assert_matches_brute_force(
        spark, generate_disordered_events(lateness_ms or 7), windows, lateness_ms
    )


@pytest.mark.parametrize("windows", [Sliding(100, 50), Session(100)], ids=repr)
def test_far_future_event_closes_windows_for_all_keys(spark, windows):
    events = generate_disordered_events(8, 300)
    events[100] = events[100]._replace(event_ms=10**14)
    assert_matches_brute_force(spark, events, windows, 0)


@pytest.mark.parametrize("windows", [Sliding(100, 50), Session(100)], ids=repr)
def test_handles_all_null_event_times(spark, windows):
    assert_matches_brute_force(spark, [Event(1, "z", 1.0, None)], windows, 10)


def test_handles_window_ends_exceeding_broadcast_limit(
    spark, finely_split, monkeypatch
):
    monkeypatch.setattr(lateness, "MAX_BROADCAST_ENDS", 0)
    assert_matches_brute_force(
        spark, generate_disordered_events(9), Sliding(100, 50), 40
    )


@pytest.mark.parametrize("queue_rows", [60, 1000])
def test_reverse_ordered_backlog_is_rescued_across_queues(
    spark, monkeypatch, queue_rows
):
    monkeypatch.setattr(rescues, "QUEUE_ROWS", queue_rows)
    rng = random.Random(10)
    event_times = [0, 50, *(-30 * i - rng.randrange(60) for i in range(300)), -(10**6)]
    events = [
        Event(seq, "z", 1.0, event_ms) for seq, event_ms in enumerate(event_times)
    ]
    assert len(brute_force.session_windows(with_watermarks(events, 0), 100).late) == 1
    assert_matches_brute_force(spark, events, Session(100), 0)


@pytest.mark.parametrize(("gap_ms", "lateness_ms"), [(50, 0), (60, 400), (200, 100)])
def test_per_event_session_outcomes_match_brute_force(
    spark, finely_split, gap_ms, lateness_ms
):
    events = generate_disordered_events(gap_ms)
    expected_outcomes = brute_force.session_windows(
        with_watermarks(events, lateness_ms), gap_ms
    ).fates
    watermarked = store_stamped(
        HoldBack(lateness_ms).feed(create_shuffled_df(spark, events))
    )
    outcomes_df = WatermarkedSessions(watermarked, ["key"], gap_ms).outcomes()
    assert_rows(
        outcomes_df.select("seq", "outcome", "rescued"),
        [(seq, *outcome) for seq, outcome in expected_outcomes.items()],
    )


@pytest.mark.parametrize("gap_ms", [3, 8])
def test_sessions_match_brute_force_for_many_small_dense_feeds(
    spark, finely_split, gap_ms
):
    rng, rows, expected_windows, expected_outcomes = random.Random(gap_ms), [], [], {}
    for key in map(str, range(2000)):
        watermarks = accumulate(rng.choices([0, 0, 1, 2, 5], k=12), initial=-12)
        watermarked_events = [
            (
                Event(
                    len(rows) + i,
                    key,
                    2.0**i,
                    watermark + rng.randint(-3 * gap_ms, 2 * gap_ms),
                ),
                watermark,
            )
            for i, watermark in enumerate(watermarks)
        ]
        reference = brute_force.session_windows(watermarked_events, gap_ms)
        rows += [(*event, watermark) for event, watermark in watermarked_events]
        expected_windows += reference.window_rows(sum)
        expected_outcomes |= reference.fates
    events_df = create_shuffled_df(
        spark, rows, f"{brute_force.SCHEMA}, wm_before bigint"
    )
    materialized_df = materialize(events_df, "feeds").rows
    sessions = WatermarkedSessions(
        materialized_df, ["key"], gap_ms, build_measures("value", "sum")
    )
    assert_rows(sessions.states(), expected_windows)
    outcomes_df = sessions.outcomes().select("seq", "outcome", "rescued")
    assert_rows(
        outcomes_df, [(seq, *outcome) for seq, outcome in expected_outcomes.items()]
    )


def test_query_reports_missing_columns(spark):
    query = WindowedQuery(["key"], Tumbling(10), {"n": count()}, HoldBack(0))
    with pytest.raises(ValueError, match="seq"):
        query.evaluate(create_shuffled_df(spark, []).drop("seq"))


def test_events_are_labelled_with_session_bounds_and_number(spark, finely_split):
    events = generate_disordered_events(11)
    sessions = brute_force.session_windows(with_watermarks(events), 120).windows
    expected = [
        (
            event.seq,
            start,
            end,
            len(session_events),
            sum(k == key and s <= start for k, s, _ in sessions),
        )
        for (key, start, end), session_events in sessions.items()
        for event in session_events
    ]
    labelled_df = label_sessions(
        create_shuffled_df(spark, events), ["key"], 120, {"n": count()}
    )
    columns = ["seq", "window_start_ms", "window_end_ms", "n", "session_no"]
    assert_rows(labelled_df.select(*columns), expected)


def test_join_periods_matches_events_to_periods_of_any_length(spark):
    bounds = [(0, 1), (-50, 50), (-50, 50), (50, 4000), (-(2**63), 2**63 - 1)]
    bounds += [(9, 9), (9, -9), (None, 5)]
    periods = [(period_id, *interval) for period_id, interval in enumerate(bounds)]
    events = generate_disordered_events(12, 400)
    expected = [
        (event.seq, period_id)
        for event in events
        for period_id, start, end in periods
        if None not in (start, event.event_ms) and start <= event.event_ms < end
    ]
    periods_df = create_shuffled_df(
        spark, periods, "period bigint, opens bigint, closes bigint"
    )
    joined_df = join_periods(
        create_shuffled_df(spark, events), periods_df, "opens", "closes"
    )
    assert_rows(joined_df.select("seq", "period"), expected)
    assert_rows(
        join_periods(
            create_shuffled_df(spark, events), periods_df.limit(0), "opens", "closes"
        ),
        [],
    )


def test_adjacent_spans_do_not_overlap(spark, finely_split):
    spans = [
        (None, -10, 20),
        (None, 20, 40),
        (None, 30, 200),
        (None, 35, 36),
        (None, 90, 100),
    ]
    spans_df = create_shuffled_df(
        spark, spans, "key string, window_start_ms bigint, window_end_ms bigint"
    )
    assert_rows(
        peak_overlap(spans_df, ["key"], 100),
        [(None, -100, 1, 1, -10), (None, 0, 5, 3, 35), (None, 100, 1, 1, 100)],
    )


@pytest.mark.parametrize(
    "tamper",
    [
        lambda df: df.filter("not is_late"),
        lambda df: df.withColumn("value", F.col("value") + 0.01),
    ],
)
def test_reconciliation_fails_on_missing_or_modified_output(spark, tamper):
    events_df = create_shuffled_df(spark, generate_disordered_events(13, 200))
    windows = Sliding(100, 50)
    assigned_df = lateness.assign_windows(HoldBack(0).feed(events_df), windows)
    assert (
        reconcile_events(events_df, assigned_df, ["key"], "value", windows).count() == 5
    )
    with pytest.raises(SparkRuntimeException, match="do not balance"):
        reconcile_events(
            events_df, tamper(assigned_df), ["key"], "value", windows
        ).count()
