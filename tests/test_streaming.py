import math
from threading import Event as Flag

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import (
    SCHEMA,
    Event,
    create_shuffled_df,
    generate_disordered_events,
)
from tests.comparing import assert_rows
from tideline import (
    HoldBack,
    Session,
    Sliding,
    Tumbling,
    WindowedQuery,
    WindowTable,
    run_for,
)
from tideline.functions.aggregates import build_measures
from tideline.functions.times import long
from tideline.plans.run import ProcessorRun
from tideline.processors.capped_sessions import CappedSessionizer
from tideline.processors.reorder import ReorderBuffer
from tideline.streaming.health import weighted_percentile
from tideline.streaming.native import (
    CLOCK_COL,
    aggregate_closed_windows,
    with_watermark_clock,
)
from tideline.streaming.processors import start_processor
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.retries import start_deduplicated_upsert
from tideline.streaming.start import start_parquet_append, start_foreach_batch


def test_replay_delivers_batches_in_order_and_resumes_after_restart(spark, folder):
    df = spark.range(-20, 100).repartition(4)
    batch_stats = []

    def record_batch_stats(batch_df, batch_id):
        batch_stats.append(
            (batch_id, *batch_df.agg(F.min("id"), F.max("id"), F.count("*")).first())
        )

    for n_batches in (1, None):
        replay = FileStreamReplay(df, F.floor(F.col("id") / 50), folder)
        query = start_foreach_batch(
            replay.stream(), record_batch_stats, f"{folder}/checkpoint"
        )
        replay.play_and_stop(query, n_batches)
    assert batch_stats == [(0, -20, -1, 20), (1, 0, 49, 50), (2, 50, 99, 50)]


@pytest.mark.parametrize(
    "windows", [Sliding(700, 300), Sliding(130, 700), Session(100)], ids=repr
)
def test_native_windows_match_brute_force_including_pre_epoch_times(
    spark, folder, windows
):
    events = generate_disordered_events(41, 600)
    replay = FileStreamReplay.in_order(
        create_shuffled_df(spark, events), ["event_ms"], folder, n_landings=2
    )
    watermarked_df = with_watermark_clock(replay.stream(), lateness_ms=0)
    closed_windows_df = aggregate_closed_windows(
        watermarked_df, ["key"], windows, build_measures("value", "sum")
    )
    query = start_parquet_append(
        closed_windows_df.drop(CLOCK_COL), f"{folder}/results", f"{folder}/checkpoint"
    )
    replay.play(query)
    replay.land_row("end", event_ms=long(10**6))
    replay.play_and_stop(query)
    expected = brute_force.run(events, windows, None)
    assert_rows(spark.read.parquet(f"{folder}/results"), expected.window_rows(sum))


def test_watermark_clock_rejects_out_of_range_event_time(spark):
    watermarked_df = with_watermark_clock(
        create_shuffled_df(spark, [Event(0, "z", 1.0, -(10**14))]), 0
    )
    with pytest.raises(PySparkException, match="cannot hold this time"):
        watermarked_df.agg(F.count(CLOCK_COL)).collect()


@pytest.mark.parametrize("origin", [0, 1_710_520_800 * 10**9, -(10**17)])
def test_stream_processor_handles_late_events_restart_and_flush(spark, folder, origin):
    arrivals = [
        ("idle", -50),
        ("z", 100),
        ("z", 300),
        ("z", 150),
        ("z", 250),
        ("z", 900),
    ]
    events = [
        Event(seq, key, 1.0, origin + time) for seq, (key, time) in enumerate(arrivals)
    ]
    processor_args = ["key"], ReorderBuffer(), HoldBack(100), folder
    replay = FileStreamReplay(
        create_shuffled_df(spark, events), F.floor(F.col("seq") / 3), folder
    )
    replay.play_with_restart(
        lambda stream_df: start_processor(stream_df, *processor_args)
    )
    before_flush = [
        ("idle", 0, False, 1, None, "watermark"),
        ("z", 1, False, 1, None, "watermark"),
        ("z", 3, True, None, None, None),
        ("z", 4, False, 2, 150, "watermark"),
        ("z", 2, False, 3, 50, "watermark"),
    ]
    run = ProcessorRun(spark, *processor_args)
    assert_rows(run.results().drop("event_ms"), before_flush)
    run.flush()
    assert_rows(
        run.results().drop("event_ms"),
        [*before_flush, ("z", 5, False, 4, 600, "flush")],
    )
    assert_rows(run.late(), [events[3]])


def test_watermark_closes_capped_session_of_idle_key(spark, folder):
    arrivals = [("idle", 0), ("z", 10), ("z", 90), ("z", 170), ("z", 250), ("z", 330)]
    events = [Event(seq, key, 2, time) for seq, (key, time) in enumerate(arrivals)]
    events_df = create_shuffled_df(spark, events, SCHEMA.replace("double", "bigint"))
    replay = FileStreamReplay(events_df, F.floor(F.col("seq") / 3), folder)
    processor_args = ["key"], CappedSessionizer("value", 100, 200), HoldBack(0), folder
    replay.play_and_stop(start_processor(replay.stream(), *processor_args))
    expected = [("idle", 0, 0, 1, 2), ("z", 10, 170, 3, 6)]
    assert_rows(ProcessorRun(spark, *processor_args).results(), expected)


def test_retries_are_deduplicated_within_batch_and_across_restart(spark, folder):
    arrivals = [
        ("a", 1.0),
        ("a", 2.0),
        (None, 4.0),
        ("b", 8.0),
        (None, 16.0),
        ("a", 32.0),
    ]
    events = [
        Event(seq, key, value, seq * 400) for seq, (key, value) in enumerate(arrivals)
    ]

    def open_table():
        return WindowTable(
            spark, folder, [], Tumbling(1000), build_measures("value", "sum")
        )

    FileStreamReplay(
        create_shuffled_df(spark, events), F.floor(F.col("seq") / 3), folder
    ).play_with_restart(
        lambda stream_df: start_deduplicated_upsert(
            stream_df, "key", open_table(), f"{folder}/checkpoint"
        )
    )
    assert_rows(open_table().results(), [(0, 1000, 2, 5.0), (1000, 2000, 2, 24.0)])


def test_new_id_with_out_of_order_seq_fails_stream_instead_of_being_dropped(
    spark, folder
):
    events_df = create_shuffled_df(
        spark, [Event(2, "a", 1.0, 0), Event(1, "b", 1.0, 0)]
    )
    replay = FileStreamReplay(events_df, -F.col("seq"), folder)
    table = WindowTable(spark, folder, [], Tumbling(1000), build_measures("value"))
    query = start_deduplicated_upsert(
        replay.stream(), "key", table, f"{folder}/checkpoint"
    )
    with pytest.raises(
        StreamingQueryException, match="follows those of earlier batches"
    ):
        replay.play_and_stop(query)


def test_cancelled_run_drains_available_input_and_flushes(spark, folder):
    events = [
        Event(seq, "z", 1.0, time)
        for seq, time in enumerate([100, 1200, 50, 1300, 9000])
    ]
    replay = FileStreamReplay(
        create_shuffled_df(spark, events), F.floor(F.col("seq") / 2), folder
    )
    cancelled = Flag()

    def deliver_batch_and_cancel(elapsed_s):
        replay.land()
        cancelled.set()

    query = WindowedQuery(["key"], Tumbling(1000), build_measures("value"), HoldBack(0))
    run = run_for(
        replay.stream(), query, folder, math.inf, cancelled, deliver_batch_and_cancel
    )
    assert_rows(
        run.windows(), [("z", 0, 1000, 1, "watermark"), ("z", 1000, 2000, 2, "flush")]
    )
    assert_rows(run.late().select("seq"), [(2,)])


def test_weighted_percentile_handles_large_sample_counts():
    counts = {900.0: 1001, 10.0: 50_000, 20.0: 48_999}
    assert (weighted_percentile(counts, 50), weighted_percentile(counts, 99)) == (
        10.0,
        900.0,
    )


def test_starting_stream_leaves_spark_conf_unchanged(spark, folder):
    original_conf = spark.conf.getAll
    replay = FileStreamReplay(spark.range(0), long(0), folder)
    replay.play_and_stop(
        start_foreach_batch(replay.stream(), lambda *_: None, f"{folder}/checkpoint")
    )
    assert spark.conf.getAll == original_conf
