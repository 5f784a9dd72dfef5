"""Jobs that maintain window tables incrementally from batch loads, streams and late events."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, IS_LATE, SEQ, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import count, finish, mean, build_measures, total
from tideline.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from tideline.functions.windows import (
    Session,
    Tumbling,
    nested,
    open_ended_tumbling,
    filter_timed_rows,
)
from tideline.jobs.common import (
    COURIER_KEYS,
    DEFAULT_WATERMARK,
    HISTORY_END_MS,
    ROUTE_KEYS,
    SHIFT_GAP_MS,
    ZONE_KEYS,
    resolve_output_folder,
    read_timed_deliveries,
)
from tideline.operators.fixed_windows import roll_up_panes
from tideline.operators.joins import join_on_keys
from tideline.operators.lateness import assign_windows
from tideline.sinks.aging_table import TieredRollupTable, RetentionTier
from tideline.sinks.journal import Journal
from tideline.sinks.window_table import WindowTable
from tideline.sources.tables import read_table
from tideline.streaming.lossless import get_checkpoint_path
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.retries import start_deduplicated_upsert
from tideline.streaming.start import start_foreach_batch

# Per-minute tables are sharded by hour, since trips rarely arrive more than an hour late.
MINUTE_SHARD_MS = HOUR_MS


def merge_partials_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store hourly route aggregates, upsert an incremental load, and report how each row changed.

    The incremental load holds uploads from April onward, including late data for earlier hours. It
    is merged using only the stored partial aggregates, and the result matches a full recompute.
    """
    aggregates = build_measures(
        "duration_s", "sum", "avg", "min", "max", prefix="duration"
    )
    table = WindowTable(
        spark,
        resolve_output_folder(spark, output),
        ROUTE_KEYS,
        Tumbling(HOUR_MS),
        aggregates,
    )
    return _upsert_in_two_loads(table, read_table(spark, data_dir, "deliveries")).drop(
        "n_absorbed"
    )


def merge_sessions_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store courier shifts, then upsert a load whose late data extends and merges them.

    ``n_new`` counts a shift's deliveries from that load. ``n_absorbed`` counts the stored shifts
    it replaced: zero for a new shift, two or more when shifts were merged.
    """
    aggregates = {
        "n": count(),
        "n_new": total("is_new"),
        "duration_avg": mean("duration_s"),
    }
    output_dir = resolve_output_folder(spark, output)
    table = WindowTable(
        spark, output_dir, COURIER_KEYS, Session(SHIFT_GAP_MS), aggregates
    )
    return _upsert_in_two_loads(table, read_table(spark, data_dir, "deliveries")).drop(
        "row_state"
    )


def window_rollup_grains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store hourly route aggregates and roll them up to daily, weekly and all-route totals.

    ``scope`` distinguishes per-route rows from all-route rows. Averages weight every delivery
    equally. Weeks are aligned to the epoch, so they start on Thursdays.
    """
    aggregates = build_measures(
        "duration_s", "sum", "avg", "min", "max", prefix="duration"
    )
    hourly_table = WindowTable(
        spark,
        resolve_output_folder(spark, output),
        ROUTE_KEYS,
        Tumbling(HOUR_MS),
        aggregates,
    )
    hourly_table.upsert(read_table(spark, data_dir, "deliveries"), "history")
    hourly_states = hourly_table.states()
    rollups = [
        ("route", hourly_states),
        (
            "route",
            roll_up_panes(
                hourly_states, ROUTE_KEYS, nested(DAY_MS, WEEK_MS), aggregates
            ),
        ),
        (
            "all",
            roll_up_panes(
                hourly_states, [], nested(HOUR_MS, DAY_MS, WEEK_MS), aggregates
            ),
        ),
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    states = reduce(
        union, (df.withColumn("scope", F.lit(scope)) for scope, df in rollups)
    )
    size_ms = (F.col(WINDOW_END) - F.col(WINDOW_START)).alias("size_ms")
    return finish(states, aggregates).select(
        "scope", size_ms, *ROUTE_KEYS, WINDOW_START, WINDOW_END, *aggregates
    )


def late_backfill_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish watermarked per-minute aggregates, backfill late trips, and return the changed rows.

    This gives low-latency results first and complete results later. The repaired table matches a
    run without a watermark, and the backfill reads only the late trips from the side output.
    """
    output_dir = resolve_output_folder(spark, output)
    windows = Tumbling(MINUTE_MS)
    aggregates = {"n": count(), "avg": mean("fare")}
    table = WindowTable(
        spark, f"{output_dir}/windows", ZONE_KEYS, windows, aggregates, MINUTE_SHARD_MS
    )
    side_output = Journal(
        spark, f"{output_dir}/side-output", {"windows": repr(windows)}
    )

    trips = read_table(spark, data_dir, "trips")
    windowed_trips = assign_windows(DEFAULT_WATERMARK.feed(trips), windows)
    table.upsert(windowed_trips.filter(~F.col(IS_LATE)), "published")
    side_output.append(
        "published", {"late": windowed_trips.filter(IS_LATE).select(*trips.columns)}
    )
    table.upsert(side_output.output("late"), "repair")

    def suffix_measures(df: DataFrame, stage: str) -> DataFrame:
        measures = (F.col(name).alias(f"{name}_{stage}") for name in aggregates)
        return df.select(*ZONE_KEYS, WINDOW_START, WINDOW_END, *measures)

    published = suffix_measures(table.results(version=0), "published")
    repaired = suffix_measures(
        table.changes().filter(F.col("row_state") != "unchanged"), "repaired"
    )
    changed = join_on_keys(
        repaired, published, [*ZONE_KEYS, WINDOW_START, WINDOW_END], "left"
    ).fillna({"n_published": 0})
    return changed.select(*published.columns, "n_repaired", "avg_repaired")


def stream_window_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert hourly route aggregates from a stream of uploads, across a query restart.

    There is no watermark, so an hourly window is updated whenever one of its deliveries arrives.
    """
    aggregates = build_measures("duration_s", "sum", "avg", "max", prefix="duration")
    output_dir = resolve_output_folder(spark, output)
    open_table = partial(
        WindowTable, spark, output_dir, ROUTE_KEYS, Tumbling(HOUR_MS), aggregates
    )
    return _stream_uploads(
        read_table(spark, data_dir, "deliveries"), open_table, output_dir
    )


def stream_shift_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert courier shifts from a stream in which late uploads extend and merge them.

    Extending or merging a shift leaves no stale row, even across a query restart.
    """
    aggregates = build_measures("duration_s", "avg", prefix="duration")
    output_dir = resolve_output_folder(spark, output)
    open_table = partial(
        WindowTable, spark, output_dir, COURIER_KEYS, Session(SHIFT_GAP_MS), aggregates
    )
    return _stream_uploads(
        read_table(spark, data_dir, "deliveries"), open_table, output_dir
    )


def stream_retry_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream per-minute zone totals, deduplicating trips by keeping the first to arrive.

    A retry is dropped even if it has a different fare or arrives after a restart. Trips without a
    ``trip_id`` cannot be deduplicated and are all counted.
    """
    output_dir = resolve_output_folder(spark, output)
    trips = read_table(spark, data_dir, "trips").select(
        SEQ, "trip_id", *ZONE_KEYS, "fare", EVENT_TIME
    )
    FileStreamReplay.in_order(trips, [SEQ], f"{output_dir}/replay").play_with_restart(
        lambda stream: start_deduplicated_upsert(
            filter_timed_rows(stream),
            "trip_id",
            open_zone_minute_table(spark, output_dir),
            get_checkpoint_path(output_dir),
        )
    )
    return open_zone_minute_table(spark, output_dir).results()


def window_table_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retain route aggregates hourly for a week, daily for five weeks, then as a single total.

    Uploads are loaded in arrival order. After each load, expired rows are rolled up into their new
    tier and their files are deleted, so the table does not grow over time.
    """
    output_dir = resolve_output_folder(spark, output)
    tiers = [
        RetentionTier("hour", HOUR_MS, WEEK_MS),
        RetentionTier("day", DAY_MS, 5 * WEEK_MS),
    ]
    aggregates = build_measures(
        "duration_s", "sum", "avg", "min", "max", prefix="duration"
    )
    table = TieredRollupTable(
        spark, output_dir, ROUTE_KEYS, tiers, aggregates, clock="arrival_ms"
    )
    uploads = read_timed_deliveries(spark, data_dir).select(
        *ROUTE_KEYS, "duration_s", EVENT_TIME, "arrival_ms"
    )
    replay = FileStreamReplay.in_order(uploads, ["arrival_ms"], f"{output_dir}/replay")
    replay.play_and_stop(
        start_foreach_batch(
            replay.stream(), table.upsert, get_checkpoint_path(output_dir)
        )
    )
    return table.results()


def open_zone_minute_table(spark: SparkSession, table_dir: str) -> WindowTable:
    """Open the table of trip counts and fare totals per zone and minute in ``table_dir``."""
    windows = open_ended_tumbling(MINUTE_MS)
    aggregates = build_measures("fare", "sum")
    return WindowTable(
        spark, table_dir, ZONE_KEYS, windows, aggregates, MINUTE_SHARD_MS
    )


def _upsert_in_two_loads(table: WindowTable, deliveries: DataFrame) -> DataFrame:
    is_new = F.col("arrival_ms") >= HISTORY_END_MS
    deliveries = deliveries.withColumn("is_new", is_new.cast("long"))
    table.upsert(deliveries.filter(~is_new), "history")
    table.upsert(deliveries.filter(is_new), "new")
    return table.changes()


def _stream_uploads(
    deliveries: DataFrame, open_table: Callable[[], WindowTable], output_dir: str
) -> DataFrame:
    uploads = deliveries.select(
        *open_table().keys, "duration_s", EVENT_TIME, "arrival_ms"
    )
    FileStreamReplay.in_order(
        uploads, ["arrival_ms"], f"{output_dir}/replay"
    ).play_with_restart(
        lambda stream: start_foreach_batch(
            stream, open_table().upsert, get_checkpoint_path(output_dir)
        )
    )
    return open_table().results()
