"""Streaming jobs that emit each window once, driven by replaying the stored tables."""

from __future__ import annotations

import math
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, WINDOW_END, SEQ, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import (
    count,
    first_by,
    maximum,
    build_measures,
    root_mean_square,
    total,
    value_range,
)
from tideline.functions.histogram import HistogramMode
from tideline.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    long,
)
from tideline.functions.windows import Session, Sliding, Tumbling, Windows
from tideline.jobs.common import (
    BURST_GAP_MS,
    DEFAULT_LATENESS_MS,
    DEFAULT_WATERMARK,
    SHIFT_GAP_MS,
    ZONE_KEYS,
    ZONE_GAP_MS,
    resolve_output_folder,
    read_timed_trips,
    read_trips_with_watermarks,
    union_windows_and_late_trips,
)
from tideline.operators.watermarks import HoldBack, Supplied, WatermarkPolicy
from tideline.plans.query import WindowedQuery
from tideline.plans.run import WindowedRun
from tideline.sources.events import to_events
from tideline.sources.tables import read_table
from tideline.streaming.health import HealthMonitor
from tideline.streaming.lossless import get_checkpoint_path, run_for, start_windowed
from tideline.streaming.ordered import WindowStage, replay_in_time_order
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.start import start_foreach_batch

INJECTED_FAILURE_MESSAGE = "recovery drill: this batch fails on purpose"


def stream_tumbling_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the default streaming job: one-second fare totals and late trips, across a restart.

    The stream is stopped midway, resumed from its output folder and flushed at the end. The output
    matches a batch run of the same query over the stored table.
    """
    trips = read_table(spark, data_dir, "trips")
    query = _build_fare_totals_query(Tumbling(SECOND_MS))
    return union_windows_and_late_trips(
        _run_streaming_query(trips, query, output), "fare_sum"
    )


def stream_sliding_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream sliding-window fare totals across a restart, with one late row per missed window."""
    trips = read_table(spark, data_dir, "trips")
    query = _build_fare_totals_query(Sliding(SECOND_MS, 500))
    return union_windows_and_late_trips(
        _run_streaming_query(trips, query, output), "fare_sum"
    )


def stream_session_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream fare totals per zone session across a restart.

    Open sessions are persisted between batches and can grow, merge and accept trips that would
    otherwise be late. A closed session is emitted once and never extended.
    """
    trips = read_table(spark, data_dir, "trips")
    query = _build_fare_totals_query(Session(ZONE_GAP_MS))
    return union_windows_and_late_trips(
        _run_streaming_query(trips, query, output), "fare_sum"
    )


def stream_session_spread(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream custom aggregates (fare range and root mean square) per session across a restart.

    Aggregate state is persisted with the open sessions and merged when a trip bridges two of them.
    """
    aggregates = {
        "n": count(),
        "fare_range": value_range("fare"),
        "fare_rms": root_mean_square("fare"),
    }
    query = WindowedQuery(
        ZONE_KEYS, Session(BURST_GAP_MS), aggregates, DEFAULT_WATERMARK
    )
    return (
        _run_streaming_query(read_table(spark, data_dir, "trips"), query, output)
        .windows()
        .drop(CLOSED_BY)
    )


def stream_session_fare_bands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the most frequent fare band per zone session, using a user-defined sketch.

    An open session stores a histogram of at most 16 bins instead of individual fares. Histograms
    are persisted across a restart and merged when a trip bridges two sessions.
    """
    aggregates = {"n": count(), "band": HistogramMode(max_bands=16).over("fare")}
    query = WindowedQuery(
        ZONE_KEYS, Session(ZONE_GAP_MS), aggregates, DEFAULT_WATERMARK
    )
    run = _run_streaming_query(read_table(spark, data_dir, "trips"), query, output)
    return run.windows().select(*ZONE_KEYS, WINDOW_START, WINDOW_END, "n", "band.*")


def stream_supplied_watermarks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream one-second fare totals, closing windows on gateway-supplied watermarks.

    Trips and watermark records are interleaved in one stream, and the watermark is persisted across
    a restart.
    """
    query = _build_fare_totals_query(Tumbling(SECOND_MS), Supplied())
    return union_windows_and_late_trips(
        _run_streaming_query(
            read_trips_with_watermarks(spark, data_dir), query, output
        ),
        "fare_sum",
    )


def stream_batch_watermark(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Window a feed delivered in five-minute batches, advancing the watermark only between them.

    This suits sources with no arrival order within a file drop: whether a trip is late depends only
    on earlier batches.
    """
    query = _build_fare_totals_query(
        Tumbling(SECOND_MS), HoldBack(DEFAULT_LATENESS_MS, per_event=False)
    )
    folder = resolve_output_folder(spark, output)
    batch_key = floor_to("arrival_ms", 5 * MINUTE_MS)
    replay = FileStreamReplay(
        read_table(spark, data_dir, "trips"), batch_key, f"{folder}/replay"
    )
    replay.play_and_stop(start_windowed(replay.stream(), query, folder))
    return union_windows_and_late_trips(_flush_run(spark, query, folder), "fare_sum")


def stream_restart_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject a failure between a batch's write and commit, then restart and reconcile all trips.

    The failed batch is written again after the restart. The reconciliation uses only the window
    output and the side output. It shows, per zone and window, that each trip is in exactly one of
    them and that no window was published twice.
    """
    query = _build_fare_totals_query(Tumbling(SECOND_MS))
    folder = resolve_output_folder(spark, output)
    replay = _replay_by_arrival(read_table(spark, data_dir, "trips"), folder)
    failing_run = WindowedRun(spark, query, folder)
    failing_batch_id = len(replay.pending()) // 2

    def process_with_injected_failure(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == failing_batch_id:
            failing_run.write_batch(batch_df)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        failing_run.process(batch_df, batch_id)

    failing_query = start_foreach_batch(
        replay.stream(), process_with_injected_failure, get_checkpoint_path(folder)
    )
    try:
        replay.play_and_stop(failing_query)
    except StreamingQueryException as exc:
        if INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
    replay.play_and_stop(start_windowed(replay.stream(), query, folder))

    is_published = F.col("kind") == "window"
    return (
        union_windows_and_late_trips(_flush_run(spark, query, folder), "fare_sum")
        .groupBy(*ZONE_KEYS, WINDOW_START, WINDOW_END)
        .agg(
            F.sum("n").alias("n"),
            F.sum("fare_sum").alias("fare_sum"),
            F.sum(F.when(is_published, F.col("n")).otherwise(0)).alias("n_counted"),
            F.count_if(~is_published).alias("n_late"),
            F.count_if(is_published).alias("n_published"),
        )
    )


def stream_timed_drain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    duration_s: float = 3.0,
    cancelled: Event | None = None,
) -> DataFrame:
    """Run the default job for a set time or until cancelled, then drain, flush and report counts.

    The entire feed is replayed over ``duration_s``, so trips are left unread only on cancellation.
    """
    folder = resolve_output_folder(spark, output)
    replay = _replay_by_arrival(read_table(spark, data_dir, "trips"), folder)
    n_batches = len(replay.pending())

    def release_due_batches(elapsed_s: float) -> None:
        progress = elapsed_s / duration_s if elapsed_s < duration_s else 1
        n_released = n_batches - len(replay.pending())
        replay.land(math.floor(progress * n_batches) + 1 - n_released)

    query = _build_fare_totals_query(Tumbling(SECOND_MS))
    run = run_for(
        replay.stream(), query, folder, duration_s, cancelled, release_due_batches
    )
    stopped_by = "cancel" if cancelled and cancelled.is_set() else "deadline"
    summary = run.summary()
    return run.windows().agg(
        F.lit(stopped_by).alias("stopped_by"),
        F.count("*").alias("n_windows"),
        F.count_if(F.col(CLOSED_BY) == "flush").alias("n_flushed"),
        F.zeroifnull(F.sum("n")).alias("n_counted"),
        long(summary.n_late).alias("n_late"),
        long(summary.n_untimed).alias("n_untimed"),
    )


def stream_health_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record throughput, watermark lag, state size and latency per batch of the default job.

    A row is appended to a table after each batch, so metrics can be queried while the stream runs.
    Watermark lag is measured against the latest arrival time.
    """
    folder = resolve_output_folder(spark, output)
    run = WindowedRun(spark, _build_fare_totals_query(Tumbling(SECOND_MS)), folder)
    monitor = HealthMonitor(spark, run, f"{folder}/health", "arrival_ms")
    replay = _replay_by_arrival(read_table(spark, data_dir, "trips"), folder)
    replay.play_and_stop(
        start_foreach_batch(
            replay.stream(), monitor.process, get_checkpoint_path(folder)
        )
    )
    run.flush()
    return monitor.table()


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize a time-ordered stream of user events, appending each session once.

    Uses Spark's built-in watermark and state store; ordered input needs no side output. A gap of
    exactly 30 minutes starts a new session.
    """
    session_stage = WindowStage(
        ["user_id"], Session(SHIFT_GAP_MS), build_measures("value", "sum")
    )
    return _replay_user_events(spark, data_dir, [session_stage], output)


def stream_sampling_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the first 15 minutes of each hour per event type from a time-ordered stream.

    Each window is appended once. Events in the other 45 minutes belong to no window but still
    advance the watermark.
    """
    sampling_stage = WindowStage(
        ["event_type"], Sliding(15 * MINUTE_MS, HOUR_MS), build_measures("value", "sum")
    )
    return _replay_user_events(spark, data_dir, [sampling_stage], output)


def stream_chained_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each event type's peak hour per day by chaining hourly and daily windows in one stream.

    Ties go to the earliest hour. Both stages are flushed at the end of the input.
    """
    hourly_stage = WindowStage(["event_type"], Tumbling(HOUR_MS), {"n": count()})
    daily_aggregates = {
        "n_hours": count(),
        "n": total("n"),
        "peak_n": maximum("n"),
        "peak": first_by(["quietness", "hour_ms"]),
    }
    ranking_columns = {"quietness": -F.col("n"), "hour_ms": F.col(WINDOW_START)}
    daily_stage = WindowStage(
        hourly_stage.keys, Tumbling(DAY_MS), daily_aggregates, ranking_columns
    )
    daily_peaks = _replay_user_events(
        spark, data_dir, [hourly_stage, daily_stage], output
    )
    return daily_peaks.withColumn("peak_hour_ms", F.col("peak.hour_ms")).drop("peak")


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    silence_ms: int = MINUTE_MS,
) -> DataFrame:
    """Emit one alert each time the watermark shows a zone has had no trips for ``silence_ms``.

    Inactivity is detected when a session with that gap closes. The stream is not flushed, because
    the end of the input does not imply that a zone became inactive.
    """
    folder = resolve_output_folder(spark, output)
    trips = read_timed_trips(spark, data_dir).select(*ZONE_KEYS, EVENT_TIME)
    session_stage = WindowStage(
        ZONE_KEYS, Session(silence_ms), {"last_event_ms": maximum(EVENT_TIME)}
    )
    closed_sessions = replay_in_time_order(
        trips, [session_stage], folder, DEFAULT_LATENESS_MS, flush=False
    )
    return closed_sessions.select(
        *ZONE_KEYS, "last_event_ms", F.col(WINDOW_END).alias("alert_ms")
    )


def _build_fare_totals_query(
    windows: Windows, watermark: WatermarkPolicy = DEFAULT_WATERMARK
) -> WindowedQuery:
    return WindowedQuery(ZONE_KEYS, windows, build_measures("fare", "sum"), watermark)


def _replay_by_arrival(feed: DataFrame, folder: str) -> FileStreamReplay:
    return FileStreamReplay.in_order(feed, [SEQ], f"{folder}/replay")


def _replay_user_events(
    spark: SparkSession, data_dir: str, stages: list[WindowStage], output: str | None
) -> DataFrame:
    raw_events = read_table(spark, data_dir, "events").drop("props")
    events = to_events(raw_events, stages[0].keys, "value", "ts")
    return replay_in_time_order(events, stages, resolve_output_folder(spark, output))


def _run_streaming_query(
    feed: DataFrame, query: WindowedQuery, output: str | None
) -> WindowedRun:
    folder = resolve_output_folder(feed.sparkSession, output)
    replay = _replay_by_arrival(feed, folder)
    replay.play_with_restart(lambda stream: start_windowed(stream, query, folder))
    return _flush_run(feed.sparkSession, query, folder)


def _flush_run(spark: SparkSession, query: WindowedQuery, folder: str) -> WindowedRun:
    run = WindowedRun(spark, query, folder)
    run.flush()
    return run
