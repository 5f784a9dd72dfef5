"""Tests for keyed state and timers backed by a changelog table."""

from pathlib import Path

import pytest
from pyspark import cloudpickle

from tests import brute_force, test_keyed_rules
from tests.brute_force import SCHEMA, Event, generate_disordered_events
from tests.comparing import assert_rows
from tests.feeding import play, create_replay
from tests.test_keyed_rules import RecordingProcessor
from tideline import BulkKeyedRun, KeyedRun
from tideline.processors.tabs import TabProcessor
from tideline.runtime.session import fallback_settings
from tideline.sinks.commits import IncompatibleStateError
from tideline.streaming import keyed_bulk

cloudpickle.register_pickle_by_value(test_keyed_rules)


def get_state_metrics(run):
    """Return the number of keys held in state, written and removed for each batch."""
    metrics_df = run.reports().orderBy("batch_id").select("operators.changes")
    return [tuple(row[0]) for row in metrics_df.collect()]


def test_tabs_match_brute_force_across_restarts_and_batch_retry(spark, folder):
    events = generate_disordered_events(71, 300)
    events = [e if e.seq % 3 else e._replace(key=f"rider {e.seq % 40}") for e in events]
    batches = [events[:100], events[100:200], events[200:]]
    rows_by_seq = {
        event.seq: (*event, 2**62 + 1 if event.seq % 2 else None) for event in events
    }
    rows = [[rows_by_seq[event.seq] for event in batch] for batch in batches]
    replay = create_replay(spark, rows, f"{folder}/in", f"{SCHEMA}, id bigint")

    def create_run(run_class=BulkKeyedRun):
        return run_class(
            replay.stream(), ["key"], TabProcessor("value", 60, 4), 20, folder
        )

    # Use a small batch size so that a key's rows span several Arrow batches.
    with fallback_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        run = create_run()
        assert run.results().collect() == []
        play(replay, run, 2)
        # Simulate a crash after a batch is written but before Spark commits it to the checkpoint.
        for commit_file in Path(run.checkpoint.path, "commits").glob("*1*"):
            commit_file.unlink()
        play(replay, create_run())
        run = create_run()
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
        create_run(KeyedRun)
    with pytest.raises(ValueError, match="flushed"):
        play(replay, run)


def test_timers_fire_in_same_batch_and_idle_keys_are_not_rewritten(spark, folder):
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
    run = BulkKeyedRun(replay.stream(), ["key"], RecordingProcessor(), 0, folder)
    play(replay, run)

    fired_timers = [
        ("on", "alarm", 0),
        ("overdue", "alarm", -1990),
        ("overdue", "snooze", -1940),
    ]
    assert_rows(run.results().filter("what <> 'event'"), fired_timers)
    assert get_state_metrics(run) == [(54, 54, 0), (53, 2, 1)]
    run.flush()
    pending_keys = [*(key for key, _, _ in idle), "on", "after", "moved"]
    assert_rows(
        run.results().filter("what = 'flush'"),
        [(key, "flush", 0) for key in pending_keys],
    )


def test_snapshot_prunes_changelog_without_restoring_closed_tabs(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_bulk, "MAX_CHANGE_BATCHES", 2)
    keys_per_batch = [["idle", "full"], ["full"], ["other"], ["full"]]
    batches = [
        [Event(n, key, 1.0, n) for key in keys] for n, keys in enumerate(keys_per_batch)
    ]
    replay = create_replay(spark, batches, f"{folder}/in")
    run = BulkKeyedRun(
        replay.stream(), ["key"], TabProcessor("value", 100, 2), 0, folder
    )
    play(replay, run)
    assert get_state_metrics(run) == [(2, 2, 0), (1, 0, 1), (2, 2, 0), (3, 1, 0)]
    assert sorted(
        int(path.parent.name) for path in Path(folder).glob("commits/*/changes")
    ) == [2, 3]
    run.flush()
    flushed = [(key, 1, "flush") for key in ("idle", "other", "full")]
    assert_rows(
        run.results().select("key", "n", "closed_by"), [("full", 2, "count"), *flushed]
    )
