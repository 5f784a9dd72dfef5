"""Tests for incremental runs: restarts, retries, failure recovery and flushing."""

import json
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests import brute_force
from tests.brute_force import Event, create_shuffled_df, generate_disordered_events
from tests.comparing import assert_rows
from tideline import (
    HoldBack,
    JobSettings,
    Session,
    Sliding,
    Supplied,
    Tumbling,
    WindowedQuery,
    WindowedRun,
    interleave,
    run_to_folder,
)
from tideline.functions.aggregates import build_measures
from tideline.plans.run import RunSummary
from tideline.plans.settings import InvalidSettingsError
from tideline.sinks.commits import IncompatibleStateError


def sums(windows, lateness_ms=0, aggregate="sum"):
    watermark = None if lateness_ms is None else HoldBack(lateness_ms)
    return WindowedQuery(
        ["key"], windows, build_measures("value", aggregate), watermark
    )


def batch(spark, *events):
    return create_shuffled_df(
        spark, [Event(seq, "z", 1.0, event_ms) for seq, event_ms in events]
    )


@pytest.mark.parametrize("lateness_ms", [None, 150])
@pytest.mark.parametrize(
    "windows", [Sliding(300, 100), Sliding(700, 40), Session(90)], ids=repr
)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, folder, windows, lateness_ms
):
    events = generate_disordered_events(21, 900)
    for batch_id, (start, end) in enumerate(
        [(0, 310), (310, 310), (310, 313), (313, 900)]
    ):
        run = WindowedRun(spark, sums(windows, lateness_ms), folder)
        run.process(create_shuffled_df(spark, events[start:end]), batch_id)
    run.flush()

    expected = brute_force.run(events, windows, lateness_ms)
    assert_rows(run.windows().drop("closed_by"), expected.window_rows(sum))
    assert_rows(run.late(), expected.late_rows())
    assert_rows(run.untimed(), [event for event in events if event.event_ms is None])


def test_window_is_emitted_once_when_watermark_reaches_window_end(spark, folder):
    run = WindowedRun(spark, sums(Tumbling(1000), 500), folder)
    run.process(batch(spark, (1, 100), (2, 1499), (3, None)), 0)
    assert run.summary() == RunSummary(n_windows=0, n_late=0, n_untimed=1)
    run.process(batch(spark, (4, 1500), (5, 200)), 1)
    first_window = ("z", 0, 1000, 1, 1.0, "watermark")
    assert_rows(run.windows(), [first_window])
    run.flush()
    run.flush()
    assert_rows(run.windows(), [first_window, ("z", 1000, 2000, 2, 2.0, "flush")])
    assert run.summary() == RunSummary(n_windows=2, n_late=1, n_untimed=1)
    with pytest.raises(ValueError, match="flushed"):
        run.process(batch(spark, (6, 9000)), 2)


def test_persisted_sessions_merge_and_accept_events_behind_watermark(spark, folder):
    settings = JobSettings("session", gap_ms=1000, lateness_ms=600)
    run = WindowedRun(spark, settings.query(["key"], "value"), folder)
    run.process(batch(spark, (1, 0), (2, 1500)), 0)
    run.process(
        batch(spark, (3, -1700), (4, -900), (5, 800), (6, -1700)), 1, flush=True
    )
    assert_rows(run.windows(), [("z", -1700, 2500, 5.0, "flush")])
    assert_rows(run.late().select("seq"), [(3,)])


@pytest.mark.parametrize("windows", [Tumbling(1000), Session(1000)], ids=repr)
def test_watermark_does_not_apply_to_event_with_same_seq_in_later_batch(
    spark, folder, windows
):
    run = WindowedRun(
        spark,
        WindowedQuery(["key"], windows, build_measures("value"), Supplied()),
        folder,
    )
    batches = [([(1, 0)], [(5, 1000)]), ([], []), ([(5, 0), (6, 0)], [])]
    for batch_id, (events, watermarks) in enumerate(batches):
        watermarks = create_shuffled_df(
            spark, watermarks, "seq bigint, watermark_ms bigint"
        )
        run.process(interleave(batch(spark, *events), watermarks), batch_id)
    assert_rows(run.windows(), [("z", 0, 1000, 2, "watermark")])
    assert_rows(run.late().select("seq"), [(6,)])


def test_superseded_state_is_removed_and_reader_is_isolated_from_later_batches(
    spark, folder
):
    run = WindowedRun(spark, sums(Tumbling(1000)), folder)
    for batch_id in range(3):
        reader = WindowedRun(spark, sums(Tumbling(1000)), folder)
        run.process(batch(spark, (batch_id, 1000 * batch_id)), batch_id)
    assert len(list(Path(folder).glob("commits/*/state"))) == 1
    assert (reader.windows().count(), run.windows().count()) == (1, 2)


def test_uncommitted_writes_are_not_visible(spark, folder):
    events_df = batch(spark, (1, 100), (2, 5000), (3, 200))
    WindowedRun(spark, sums(Tumbling(1000)), folder).write_batch(events_df, flush=True)
    assert list(Path(folder).rglob("*.parquet"))
    for _ in range(2):
        run = run_to_folder(sums(Tumbling(1000)), events_df, folder)
    assert (run.windows().count(), run.late().count()) == (2, 1)
    summary = json.loads(Path(folder, "summary.json").read_text())
    assert summary == {"n_windows": 2, "n_late": 1, "n_untimed": 0}


@pytest.mark.parametrize("windows", [Sliding(300, 100), Session(90)], ids=repr)
def test_task_retries_do_not_affect_output(spark, folder, windows):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise ConnectionError("made-up loss of an executor")

    events = generate_disordered_events(22, 400)
    events_df = create_shuffled_df(spark, events).coalesce(2)
    run = run_to_folder(
        sums(windows),
        events_df.mapInArrow(fail_first_attempt, events_df.schema),
        folder,
    )
    expected = brute_force.run(events, windows, 0)
    assert_rows(run.windows().drop("closed_by"), expected.window_rows(sum))
    assert run.summary().n_late == run.late().count() == len(expected.late)


def test_rejects_state_from_different_query(spark, folder):
    WindowedRun(spark, sums(Tumbling(1000)), folder).process(batch(spark, (1, 0)), 0)
    for other_query in (
        sums(Tumbling(999)),
        sums(Tumbling(1000), 1),
        sums(Tumbling(1000), 0, "max"),
    ):
        with pytest.raises(IncompatibleStateError):
            WindowedRun(spark, other_query, folder)


@pytest.mark.parametrize("seq", [4, None])
def test_rejects_out_of_order_or_null_seq(spark, folder, seq):
    run = WindowedRun(spark, sums(Tumbling(1000)), folder)
    run.process(batch(spark, (5, 0)), 0)
    with pytest.raises(ValueError, match="seq"):
        run.process(batch(spark, (seq, 0)), 1)


@pytest.mark.parametrize(
    ("values", "status"),
    [
        ({"agg_name": "SUM", "window_kind": "hopping", "size_ms": 0}, "bad_agg"),
        ({"window_kind": "session ", "lateness_ms": -1}, "bad_kind"),
        ({"window_kind": ""}, "bad_kind"),
        ({"size_ms": 0, "lateness_ms": -1}, "bad_window"),
        ({"window_kind": "sliding", "slide_ms": -250}, "bad_window"),
        ({"window_kind": "session", "gap_ms": 0}, "bad_window"),
        ({"lateness_ms": -1}, "bad_lateness"),
    ],
)
def test_settings_report_first_validation_error(values, status):
    with pytest.raises(InvalidSettingsError) as exc_info:
        JobSettings.from_mapping(values)
    assert exc_info.value.status == status


def test_settings_apply_defaults_and_ignore_fields_unused_by_window_kind():
    settings = JobSettings.from_mapping(
        {"size_ms": None, "slide_ms": 0, "gap_ms": -1, "id": 7}
    )
    assert (settings.windows(), settings.watermark()) == (Tumbling(1000), HoldBack(500))
