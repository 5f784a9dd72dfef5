"""Tests for windows on Spark's state store: snapshots, flushes, stream joins, progress reports."""

from pathlib import Path
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import (
    Event,
    generate_disordered_events,
    aggregate_non_null_values,
)
from tests.comparing import assert_rows
from tests.feeding import play, create_replay
from tideline import (
    AnnouncedWindows,
    HoldBack,
    NativeRun,
    Session,
    Sliding,
    WindowedQuery,
)
from tideline.functions.aggregates import (
    first_by,
    build_measures,
    sample_stddev,
    total,
    value_range,
)
from tideline.streaming.ledger import ReconciliationError, ledger, reconcile
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.reports import ProgressRecorder


def build_native_query(windows, aggregates, lateness_ms=10):
    return WindowedQuery(
        ["key"], windows, aggregates, HoldBack(lateness_ms, per_event=False)
    )


def at(*key_time_pairs):
    return [Event(0, key, 1.0, event_ms) for key, event_ms in key_time_pairs]


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    "windows", [Sliding(900, 400), Sliding(300, 400), Session(90)], ids=repr
)
def test_stopped_stream_exposes_open_windows_and_resumes(spark, folder, windows):
    events = [
        event
        for event in generate_disordered_events(81, 400)
        if event.event_ms is not None
    ]
    early_events = [event for event in events if event.event_ms < -900]
    replay = create_replay(
        spark, [early_events, list(set(events) - set(early_events))], f"{folder}/in"
    )
    stream_df = replay.stream().withColumn(
        "cents", F.col("value").cast("decimal(9, 2)")
    )
    aggregates = build_measures("value", "sum", "avg", "min") | {
        "exact": total("cents")
    }
    aggregates |= {"spread": value_range("value"), "first": first_by(["seq"])}

    def assert_windows_match(actual_df, input_events):
        expected = brute_force.run(input_events, windows, None)
        rows = expected.window_rows(
            sum, fmean, min, sum, lambda values: max(values) - min(values)
        )
        first_seqs = (
            min(window_events)[:1] for window_events in expected.windows.values()
        )
        actual_df = actual_df.withColumn("exact", F.col("exact").cast("double"))
        assert_rows(
            actual_df, [(*row, first_seq) for row, first_seq in zip(rows, first_seqs)]
        )

    run = NativeRun(stream_df, build_native_query(windows, aggregates), folder)
    assert run.windows().count() == run.open_windows().count() == 0
    play(replay, run, 1)
    checkpoint_files = read_folder_contents(run.checkpoint.path)
    watermark_ms = max(e.event_ms for e in early_events) - 10
    open_windows_df = run.open_windows()
    assert_windows_match(
        open_windows_df.union(run.windows().drop("closed_by")), early_events
    )
    assert (
        open_windows_df.agg(F.min("window_end_ms")).first()[0]
        > watermark_ms
        == run.watermark_ms
    )
    assert run.windows().agg(F.max("window_end_ms")).first()[0] <= watermark_ms
    assert read_folder_contents(run.checkpoint.path).items() >= checkpoint_files.items()

    run = NativeRun(stream_df, build_native_query(windows, aggregates), folder)
    play(replay, run)
    run.flush()
    run.flush()
    assert_windows_match(run.windows().drop("closed_by"), events)
    assert run.open_windows().count() == 0


def test_unsupported_queries_are_rejected_at_construction(spark, folder):
    stream_df = create_replay(spark, [], f"{folder}/in").stream()
    with pytest.raises(ValueError, match="stddev"):
        NativeRun(
            stream_df,
            build_native_query(Session(5), {"spread": sample_stddev("value")}),
            folder,
        )
    with pytest.raises(ValueError, match="per_event"):
        NativeRun(
            stream_df,
            WindowedQuery([], Session(5), build_measures("value"), HoldBack(0)),
            folder,
        )


def test_ledger_reconciles_after_batch_retry_and_lost_progress_reports(
    spark, folder, monkeypatch
):
    # The first watermark (-200) equals the session end for key "a" and is 1 ms before that of "b".
    first_batch = at(("a", -300), ("b", -299), (None, -190))
    second_batch = at(("a", 0), ("a", 100), ("a", 950))
    third_batch = at(("a", 1049), ("c", 1060))
    replay = create_replay(
        spark, [first_batch, second_batch, third_batch], f"{folder}/in"
    )

    def create_run():
        return NativeRun(
            replay.stream(),
            build_native_query(Session(100), build_measures("value")),
            folder,
        )

    def commit_then_fail(batch_df, batch_id):
        NativeRun._commit(failing_run, batch_df, batch_id)
        raise RuntimeError("made-up failure between the output's commit and Spark's")

    failing_run = create_run()
    failing_run._commit = commit_then_fail
    with pytest.raises(StreamingQueryException):
        play(replay, failing_run, 1)
    with pytest.raises(RuntimeError, match="finished its last batch"):
        create_run().flush()
    play(replay, create_run(), 0)
    with monkeypatch.context() as patch:
        patch.setattr(ProgressRecorder, "add", lambda *args, **kwargs: None)
        play(replay, create_run(), 1)
    run = create_run()
    play(replay, run)
    run.flush()

    reports_df = run.reports()
    sessions_df = run.windows()
    assert_rows(
        reports_df.select("batch_id", "recovered"), [(n, n in (2, 3)) for n in range(6)]
    )
    ledger_df = ledger(reports_df, 1000, 10)
    assert_rows(
        ledger_df, [(-1, -200, 3, 3, 1, 2), (0, 940, 3, 3, 4, 1), (1, 1050, 2, 1, 0, 2)]
    )
    reconcile(ledger_df, sessions_df, "n")
    shifted_df = sessions_df.withColumn("window_end_ms", F.col("window_end_ms") + 1)
    for invalid_df in sessions_df.filter("key <> 'b'"), shifted_df:
        with pytest.raises(ReconciliationError):
            reconcile(ledger_df, invalid_df, "n")
    with pytest.raises(ReconciliationError):
        ledger(reports_df.filter("batch_id <> 3"), 1000, 10)


def create_announced_windows(spark, folder, click_batches, purchase_batches, length_ms):
    replays = create_replay(spark, click_batches, f"{folder}/a"), create_replay(
        spark, purchase_batches, f"{folder}/b"
    )
    streams = map(FileStreamReplay.stream, replays)
    aggregates = build_measures("value", "sum")
    return *replays, AnnouncedWindows(
        *streams, ["key"], length_ms, aggregates, 10, folder
    )


def test_announced_windows_are_half_open_wait_for_both_streams_and_evict_state(
    spark, folder, monkeypatch
):
    clicks = [at(("a", 0), ("a", 0), ("b", 50), (None, 0)), at(("b", 50), ("a", 5000))]
    purchases = [
        at(("a", -1), ("a", 0), (None, 7)),
        at(("a", 99), ("a", 100), ("c", 109)),
    ]
    clicks = [*clicks, at(("a", 5000))]
    purchases = [*purchases, at(("c", 112))]
    click_replay, purchase_replay, run = create_announced_windows(
        spark, folder, clicks, purchases, 100
    )
    with run.running() as query:
        purchase_replay.play(query, 1)
        click_replay.play(query, 2)
        purchase_replay.play(query, 1)
    assert run.watermark_ms == 99 and run.windows().count() == 0
    click_replay.land()
    monkeypatch.setattr(ProgressRecorder, "record", lambda *args: None)
    play(purchase_replay, run)

    closed_windows = [
        ("a", 0, 100, 2, 2.0, "watermark"),
        (None, 0, 100, 1, 1.0, "watermark"),
    ]
    assert_rows(run.windows(), closed_windows)
    state_sizes = [
        tuple(row[2:]) for row in run.holdings().orderBy("batch_id").collect()
    ]
    assert (
        state_sizes[0] == (0, 3)
        and max(state_sizes) == (4, 6)
        and state_sizes[-1] == (2, 2)
    )
    run.flush()
    empty_windows = [
        ("b", 50, 150, 0, None, "flush"),
        ("a", 5000, 5100, 0, None, "flush"),
    ]
    assert_rows(run.windows(), closed_windows + empty_windows)


def test_announced_windows_match_brute_force_when_event_stream_is_ahead(spark, folder):
    events = sorted(
        (e for e in generate_disordered_events(91, 600) if e.event_ms is not None),
        key=lambda e: e[3],
    )
    clicks = events[::3]
    purchases = events[1::3] + events[2::3]
    purchase_batches = [
        [e for e in purchases if (e.event_ms > 0) == is_positive]
        for is_positive in (False, True)
    ]
    click_replay, purchase_replay, run = create_announced_windows(
        spark, folder, [clicks[:90], clicks[90:]], purchase_batches, 400
    )
    purchase_replay.land(2)
    click_replay.land()
    play(click_replay, run)
    run.flush()
    expected = [
        (
            key,
            start,
            start + 400,
            len(window_events),
            aggregate_non_null_values(window_events, sum),
        )
        for key, start in {(click.key, click.event_ms) for click in clicks}
        for window_events in [
            [e for e in purchases if e.key == key and start <= e.event_ms < start + 400]
        ]
    ]
    assert_rows(run.windows().drop("closed_by"), expected)
