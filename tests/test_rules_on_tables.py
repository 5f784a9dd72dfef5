"""Tests for keyed state and timers on batch input."""

import math

import pytest

from tests import brute_force
from tests.brute_force import (
    SCHEMA,
    Event,
    create_shuffled_df,
    generate_disordered_events,
)
from tests.comparing import assert_rows
from tideline import HoldBack, Supplied, apply_rules, interleave
from tideline.jobs.custom_processing import zone_outage_notices
from tideline.processors.escalation import InactivityAlerter
from tideline.processors.tabs import TabProcessor


@pytest.fixture
def small_chunks(spark, finely_split):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def expected_outage_notices(events, lateness_ms, timeout_ms):
    """Compute expected notices without timers by checking every key on each watermark advance."""
    last_seen, alert_levels, notices, watermark = {}, {}, [], -math.inf
    for _, key, _, event_ms in sorted(
        event for event in events if event.event_ms is not None
    ):
        if event_ms + timeout_ms > watermark:
            if alert_levels.get(key):
                notices.append(
                    (key, last_seen[key], alert_levels[key], "recovered", event_ms)
                )
            last_seen[key], alert_levels[key] = (
                max(last_seen.get(key, event_ms), event_ms),
                0,
            )
        if event_ms - lateness_ms > watermark:
            watermark = event_ms - lateness_ms
            for key, last_seen_ms in last_seen.items():
                while (
                    deadline_ms := last_seen_ms + timeout_ms * 2 ** alert_levels[key]
                ) <= watermark:
                    alert_levels[key] += 1
                    notices.append(
                        (key, last_seen_ms, alert_levels[key], "alert", deadline_ms)
                    )
    return notices + [
        (key, last_seen[key], level, "unresolved", watermark)
        for key, level in alert_levels.items()
        if level
    ]


@pytest.mark.parametrize("per_event", [True, False])
def test_tab_processor_handles_hot_key_across_arrow_batches(
    spark, small_chunks, per_event
):
    events = [
        e if e.seq % 2 else e._replace(key="hot")
        for e in generate_disordered_events(72, 600)
    ]
    # The extra column must pass through unchanged, even though its name collides with an internal
    # column and its IDs cannot be represented exactly as doubles.
    rows_by_seq = {
        event.seq: (*event, 2**62 + 1 if event.seq % 3 else None) for event in events
    }
    events_df = create_shuffled_df(
        spark, list(rows_by_seq.values()), f"{SCHEMA}, wm_before bigint"
    )
    output = apply_rules(
        events_df, ["key"], TabProcessor("value", 60, 4), HoldBack(20, per_event)
    )

    batches = [[event] for event in sorted(events)] if per_event else [events]
    expected = brute_force.expected_tab_results(batches, 20, 60, 4)
    billed_rows = [
        (key, seq, *rest) for seq, key, *rest in expected if rest[-1] != "late"
    ]
    assert (len(billed_rows) < len(expected)) == per_event
    assert_rows(output.results, billed_rows)
    assert_rows(
        output.late, [rows_by_seq[row[0]] for row in expected if row[-1] == "late"]
    )
    assert_rows(output.untimed, [row for row in rows_by_seq.values() if row[3] is None])


def test_supplied_watermarks_fire_idle_key_timers_at_deadline(spark):
    arrivals = [(1, None, 0), (2, "b", 1), (4, None, 10), (5, None, 11)]
    events = [Event(seq, key, None, event_ms) for seq, key, event_ms in arrivals]
    watermarks_df = create_shuffled_df(
        spark, [(3, 20), (6, 5)], "seq bigint, watermark_ms bigint"
    )
    feed = interleave(create_shuffled_df(spark, events), watermarks_df)
    output = apply_rules(feed, ["key"], InactivityAlerter(10), Supplied())
    null_key_notices = [
        (None, 0, 1, "alert", 10),
        (None, 0, 2, "alert", 20),
        (None, 0, 2, "recovered", 11),
    ]
    assert_rows(
        output.results,
        [*null_key_notices, ("b", 1, 1, "alert", 11), ("b", 1, 1, "unresolved", 20)],
    )
    assert_rows(output.late, [events[2]])
    assert output.untimed.isEmpty()


def test_accepts_empty_input_and_rejects_missing_column(spark):
    empty_df = create_shuffled_df(spark, [])
    assert all(
        df.isEmpty()
        for df in apply_rules(empty_df, ["key"], InactivityAlerter(1), HoldBack(0))
    )
    with pytest.raises(ValueError, match="seq"):
        apply_rules(empty_df.drop("seq"), ["key"], InactivityAlerter(1), HoldBack(0))


def test_zone_outage_notices(spark, duck, data_dir):
    trips = duck.sql("SELECT seq, zone_key, fare, event_ms FROM trips").fetchall()
    expected = expected_outage_notices([Event(*trip) for trip in trips], 500, 60_000)
    assert {row[3] for row in expected} == {"alert", "recovered", "unresolved"}
    assert_rows(zone_outage_notices(spark, data_dir), expected)
