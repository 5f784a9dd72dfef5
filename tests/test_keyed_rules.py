"""Tests for keyed state and timers backed by Spark's state store."""

from collections import defaultdict
from dataclasses import dataclass

import pytest

from tests import brute_force
from tests.brute_force import SCHEMA, Event, generate_disordered_events
from tests.comparing import assert_rows
from tests.feeding import play, create_replay
from tideline import KeyedRules, KeyedRun
from tideline.jobs.live_state import stream_rider_tabs
from tideline.processors.tabs import TabProcessor
from tideline.sinks.commits import IncompatibleStateError


@dataclass(frozen=True)
class RecordingProcessor(KeyedRules):
    """Emit a row per callback. An event's value is the alarm timer delay in ms; null cancels it."""

    output = "what string, time_ms bigint"

    def on_event(self, key, event):
        key.emit(what="event", time_ms=event["event_ms"])
        if event["value"] is None:
            key.cancel_timer("alarm")
        else:
            key.set_timer(event["event_ms"] + int(event["value"]), "alarm")

    def on_timer(self, key, name, time_ms):
        key.emit(what=name, time_ms=time_ms)
        if name == "alarm":
            key.set_timer(time_ms + 50, "snooze")

    def on_flush(self, key):
        key.emit(what="flush", time_ms=key.watermark_ms)


def test_tabs_match_brute_force_across_restarts(spark, folder):
    events = generate_disordered_events(71, 300)
    events = [e if e.seq % 3 else e._replace(key=f"rider {e.seq % 40}") for e in events]
    batches = [events[:100], events[100:200], events[200:]]
    # Use ids that are null or not representable as a double to check side outputs are unchanged.
    rows_by_seq = {
        event.seq: (*event, 2**62 + 1 if event.seq % 2 else None) for event in events
    }
    rows = [[rows_by_seq[event.seq] for event in batch] for batch in batches]
    replay = create_replay(spark, rows, f"{folder}/in", f"{SCHEMA}, id bigint")
    for n_batches in 1, 2:
        run = KeyedRun(
            replay.stream(), ["key"], TabProcessor("value", 60, 4), 20, folder
        )
        play(replay, run, n_batches)
    run.flush()

    expected = brute_force.expected_tab_results(batches, 20, 60, 4)
    assert {row[-1] for row in expected} == {"count", "timer", "flush", "late"}
    closed_tabs = [
        (key, seq, *rest) for seq, key, *rest in expected if rest[-1] != "late"
    ]
    assert_rows(run.results(), closed_tabs)
    assert_rows(
        run.late(), [rows_by_seq[row[0]] for row in expected if row[-1] == "late"]
    )
    assert_rows(run.untimed(), [row for row in rows_by_seq.values() if row[3] is None])
    with pytest.raises(IncompatibleStateError):
        KeyedRun(replay.stream(), ["key"], TabProcessor("value", 60, 5), 20, folder)
    with pytest.raises(ValueError, match="flushed"):
        play(replay, run)


def test_timers_fire_at_watermark_and_idle_keys_are_not_updated(spark, folder):
    idle = [(f"idle {n}", 5000, -1000) for n in range(50)]
    first = [
        ("on", 1000, -1000),
        ("after", 1001, -1000),
        ("moved", 5, -1000),
        (None, 5, -1000),
    ]
    second = [("moved", 900, -500), (None, None, 0), ("overdue", 10, -2000)]
    batches = [
        [Event(n, *row) for n, row in enumerate(rows)]
        for rows in (idle + first, second)
    ]
    replay = create_replay(spark, batches, f"{folder}/in")
    run = KeyedRun(replay.stream(), ["key"], RecordingProcessor(), 0, folder)
    play(replay, run, 1)
    play(replay, run)

    fired_timers = [
        ("on", "alarm", 0),
        ("overdue", "alarm", -1990),
        ("overdue", "snooze", -1940),
    ]
    assert_rows(run.results().where("what <> 'event'"), fired_timers)
    metrics_df = (
        run.reports().orderBy("batch_id").select("operators.applyInPandasWithState")
    )
    assert [row[0][:2] for row in metrics_df.collect()] == [
        (54, 54),
        (54, 0),
        (53, 1),
        (53, 1),
    ]
    run.flush()
    pending_keys = [*(key for key, _, _ in idle), "on", "after", "moved"]
    assert_rows(
        run.results().where("what = 'flush'"),
        [(key, "flush", 0) for key in pending_keys],
    )


def test_stream_rider_tabs(spark, duck, data_dir):
    batches = defaultdict(list)
    trips = duck.sql(
        "SELECT arrival_ms, seq, rider_id, fare, event_ms FROM trips ORDER BY 1"
    )
    for arrival_ms, *trip in trips.fetchall():
        batches[arrival_ms // 300_000].append(Event(*trip))
    expected = brute_force.expected_tab_results(batches.values(), 500, 600_000, 5)
    assert_rows(stream_rider_tabs(spark, data_dir), expected)
