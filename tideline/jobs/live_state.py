"""Streaming jobs on Spark's state store: timers, stream-stream joins, snapshots and reconciliation."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.columns import CLOSED_BY, WINDOW_END, SEQ, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import count, build_measures, minimum, total
from tideline.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    floor_div,
    long,
)
from tideline.functions.windows import Session, Sliding, filter_timed_rows
from tideline.jobs.common import (
    DEFAULT_LATENESS_MS,
    SHIFT_GAP_MS,
    resolve_output_folder,
)
from tideline.operators.ranges import MAX_RANGES, RANGE
from tideline.operators.watermarks import HoldBack
from tideline.plans.query import WindowedQuery
from tideline.processors.tabs import TabProcessor
from tideline.runtime.scratch import materialize
from tideline.sinks.journal import Journal
from tideline.sources.events import to_events
from tideline.sources.tables import read_table
from tideline.streaming.announced import AnnouncedWindows
from tideline.streaming.keyed_bulk import BulkKeyedRun
from tideline.streaming.ledger import ledger, reconcile
from tideline.streaming.native_run import NativeRun
from tideline.streaming.replay import FileStreamReplay, assign_chunks
from tideline.streaming.stateful import StatefulRun

USER_KEYS = ("user_id",)
PER_BATCH_WATERMARK = HoldBack(DEFAULT_LATENESS_MS, per_event=False)

# Event-time cutoff for the first of two runs over the user events: 2024-01-15 18:00 UTC.
FIRST_STOP_MS = 1_705_341_600_000

# Number of (click, purchase) input chunks per micro-batch, chosen so the streams alternate in leading.
_INTERLEAVE_SCHEDULE = ((2, 1), (1, 3), (2, 1))


def stream_rider_tabs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bill each rider per tab, closing a tab after five trips or ten minutes of inactivity.

    Input arrives in five-minute chunks and the stream restarts midway. Each micro-batch processes
    only riders with new trips or an expired timer. ``outcome`` is the reason the tab closed. A trip
    that arrived too late to open a tab is read from the side output and listed as its own tab.
    """
    output_dir = resolve_output_folder(spark, output)
    processor = TabProcessor("fare", 10 * MINUTE_MS, max_events=5)
    chunk_id = floor_div("arrival_ms", 5 * MINUTE_MS)
    replay = FileStreamReplay(
        read_table(spark, data_dir, "trips"), chunk_id, f"{output_dir}/replay"
    )
    run = BulkKeyedRun(
        replay.stream(), ["rider_id"], processor, DEFAULT_LATENESS_MS, output_dir
    )
    _replay_with_restart_and_flush(replay, run)

    deadline_ms = F.col(EVENT_TIME) + processor.hold_ms
    late_trips = run.late().select(
        SEQ, "rider_id", deadline_ms, long(1), "fare", F.lit("late")
    )
    billed_tabs = run.results().select(
        SEQ, "rider_id", "deadline_ms", "n", "total", CLOSED_BY
    )
    return billed_tabs.union(late_trips).withColumnsRenamed(
        {"total": "fare_sum", CLOSED_BY: "outcome"}
    )


def stream_click_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join click and purchase streams to aggregate each user's purchases within a day of each click.

    Clicks without a purchase are included. The streams alternate in leading and restart midway.
    The number of windows and purchases in state after each micro-batch is written to ``holdings``.
    """
    output_dir = resolve_output_folder(spark, output)
    events = _read_user_events(spark, data_dir).dropna(subset=USER_KEYS)
    click_replay, purchase_replay = (
        FileStreamReplay.in_order(
            events.filter(events.event_type == kind),
            [EVENT_TIME],
            f"{output_dir}/{kind}",
            5,
        )
        for kind in ("click", "purchase")
    )
    aggregates = {
        "n": count(),
        "first_purchase_ms": minimum(EVENT_TIME),
        "value_sum": total("value"),
    }
    run = AnnouncedWindows(
        click_replay.stream(),
        purchase_replay.stream(),
        USER_KEYS,
        DAY_MS,
        aggregates,
        DEFAULT_LATENESS_MS,
        output_dir,
    )
    schedule = cycle(_INTERLEAVE_SCHEDULE)

    def process_next_batch(query: StreamingQuery) -> None:
        for replay, n_chunks in zip((click_replay, purchase_replay), next(schedule)):
            replay.land(n_chunks)
        query.processAllAvailable()

    if not run.flushed:
        with run.running() as query:
            process_next_batch(query)
        with run.running() as query:
            query.processAllAvailable()
            while click_replay.pending() or purchase_replay.pending():
                process_next_batch(query)
        run.flush()
    Journal(spark, f"{output_dir}/holdings", {}).append(
        "all", {"holdings": run.holdings()}
    )
    return run.windows().drop(CLOSED_BY)


def stream_stop_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot each user's one-day average, sliding every twelve hours, after each of two stream runs.

    Each snapshot reads the open windows from the checkpointed state that the next run resumes from.
    A window that is ``open`` after the first run therefore reappears in the second with more events.
    """
    output_dir = resolve_output_folder(spark, output)
    events = assign_chunks(_read_user_events(spark, data_dir), [EVENT_TIME], at_least=4)
    # Chunks that belong to the first run get negative IDs.
    chunk_id = F.col(RANGE) - F.when(
        F.col(EVENT_TIME) < FIRST_STOP_MS, MAX_RANGES
    ).otherwise(0)
    replay = FileStreamReplay(events, chunk_id, f"{output_dir}/replay")
    aggregates = build_measures("value", "avg")
    daily_avg_query = WindowedQuery(
        USER_KEYS, Sliding(DAY_MS, 12 * HOUR_MS), aggregates, PER_BATCH_WATERMARK
    )
    snapshots = Journal(spark, f"{output_dir}/stops", daily_avg_query.describe())

    for run_no, n_chunks in (1, len(replay.pending(below=0))), (2, None):
        if snapshots.has(run_no):
            continue
        run = NativeRun(replay.stream(), daily_avg_query, output_dir)
        with run.running() as query:
            replay.play(query, n_chunks)
        since_last_snapshot = F.col(WINDOW_END) > long(
            snapshots.latest.get("watermark_ms")
        )
        closed_windows = (
            run.windows()
            .filter(F.coalesce(since_last_snapshot, F.lit(True)))
            .drop(CLOSED_BY)
        )
        snapshot_df = closed_windows.withColumn("status", F.lit("closed")).union(
            run.open_windows().withColumn("status", F.lit("open"))
        )
        write_metadata = snapshots.write(
            {"windows": snapshot_df.withColumn("run_no", F.lit(run_no))}
        )
        snapshots.commit(run_no, **write_metadata, watermark_ms=run.watermark_ms)
    return snapshots.output("windows").select(
        "run_no", *USER_KEYS, WINDOW_START, WINDOW_END, "status", *aggregates
    )


def stream_state_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report input events and sessions opened, emitted and in state per weekly chunk of a stream.

    The metrics come from the streaming query's progress reports, recorded across a restart. The job
    fails if they do not match the sessions that were written.
    """
    output_dir = resolve_output_folder(spark, output)
    replay = FileStreamReplay(
        _read_user_events(spark, data_dir),
        floor_div(EVENT_TIME, WEEK_MS),
        f"{output_dir}/replay",
    )
    session_query = WindowedQuery(
        USER_KEYS, Session(SHIFT_GAP_MS), {"n": count()}, PER_BATCH_WATERMARK
    )
    run = NativeRun(replay.stream(), session_query, output_dir)
    _replay_with_restart_and_flush(replay, run)
    weekly_metrics = materialize(
        ledger(run.reports(), WEEK_MS, DEFAULT_LATENESS_MS), "ledger"
    ).rows
    reconcile(weekly_metrics, run.windows(), "n")
    return weekly_metrics.withColumnRenamed("period", "landing_no")


def _read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = to_events(read_table(spark, data_dir, "events"), USER_KEYS, "value", "ts")
    return filter_timed_rows(events).select(
        *USER_KEYS, "event_type", "value", EVENT_TIME
    )


def _replay_with_restart_and_flush(replay: FileStreamReplay, run: StatefulRun) -> None:
    if not run.flushed:
        for n_chunks in (len(replay.pending()) + 1) // 2, None:
            with run.running() as query:
                replay.play(query, n_chunks)
        run.flush()
