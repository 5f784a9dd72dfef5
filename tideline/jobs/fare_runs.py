"""Batch jobs over the stored trip feed that write windows and late trips to separate outputs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, WINDOW_END, SEQ, WINDOW_START, WM_BEFORE
from tideline.functions.aggregates import build_measures, total
from tideline.functions.times import MINUTE_MS, SECOND_MS, long
from tideline.functions.windows import Session, Sliding, Tumbling, filter_timed_rows
from tideline.jobs.common import (
    BURST_GAP_MS,
    DEFAULT_LATENESS_MS,
    DEFAULT_WATERMARK,
    ZONE_KEYS,
    ZONE_GAP_MS,
    resolve_output_folder,
    read_watermarked_trips,
    read_trips_with_watermarks,
    union_windows_and_late_trips,
)
from tideline.operators.fixed_windows import aggregate_windows
from tideline.operators.lateness import with_latest_published
from tideline.operators.outline import FeedOutline
from tideline.operators.running import Frame, running_sum, with_running_aggregates
from tideline.operators.watermarks import HoldBack, Supplied
from tideline.plans.query import WindowedQuery
from tideline.plans.run import WINDOWS, WindowedRun, run_to_folder
from tideline.plans.settings import VALUE_COL, InvalidSettingsError, JobSettings
from tideline.runtime.scratch import create_dataframe_from_records, materialize
from tideline.runtime.session import map_concurrently
from tideline.sinks.ordered import export_ordered
from tideline.sources.tables import read_table


def tumbling_fare_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size_ms: int = SECOND_MS,
    lateness_ms: int = DEFAULT_LATENESS_MS,
) -> DataFrame:
    """Run the default job: sum fares per zone in tumbling windows and report late trips.

    Windows, late trips and trips without an event time are written to ``output`` in one commit. The
    result contains the first two, distinguished by ``kind``. ``closed_by`` indicates whether the
    watermark or the final flush closed a window.
    """
    query = WindowedQuery(
        ZONE_KEYS,
        Tumbling(size_ms),
        build_measures("fare", "sum"),
        HoldBack(lateness_ms),
    )
    return union_windows_and_late_trips(
        _run_trips_query(spark, data_dir, query, output), "fare_sum", CLOSED_BY
    )


def sliding_fare_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size_ms: int = SECOND_MS,
    slide_ms: int = 500,
    lateness_ms: int = DEFAULT_LATENESS_MS,
) -> DataFrame:
    """Compute the maximum fare per zone in sliding windows, with one late row per missed window.

    Lateness is evaluated per window, so a trip can be on time for one window and late for another.
    """
    window_spec = Sliding(size_ms, slide_ms)
    query = WindowedQuery(
        ZONE_KEYS, window_spec, build_measures("fare", "max"), HoldBack(lateness_ms)
    )
    return union_windows_and_late_trips(
        _run_trips_query(spark, data_dir, query, output), "fare_max"
    )


def session_fare_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap_ms: int = BURST_GAP_MS,
    lateness_ms: int = DEFAULT_LATENESS_MS,
) -> DataFrame:
    """Compute the average fare per zone in session windows and report late trips.

    A trip can merge two open sessions, and an otherwise late trip is accepted if it overlaps an open
    session. Closed sessions are never extended, so a zone's sessions are identified by their end.
    """
    query = WindowedQuery(
        ZONE_KEYS, Session(gap_ms), build_measures("fare", "avg"), HoldBack(lateness_ms)
    )
    return union_windows_and_late_trips(
        _run_trips_query(spark, data_dir, query, output), "fare_avg"
    )


def zone_minute_fares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute all five built-in aggregates per zone and minute under the default watermark.

    Late trips are excluded from the aggregates and written to the side output.
    """
    aggregates = build_measures("fare", "sum", "avg", "min", "max")
    query = WindowedQuery(ZONE_KEYS, Tumbling(MINUTE_MS), aggregates, DEFAULT_WATERMARK)
    return _run_trips_query(spark, data_dir, query, output).windows().drop(CLOSED_BY)


def published_fare_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its zone's latest one-minute average fare as of the trip's arrival.

    This point-in-time join matches what a streaming consumer would have seen, so it can feed a model
    without data leakage. The aggregates are null until the zone's first window has closed.
    """
    window_spec = Tumbling(MINUTE_MS)
    trips = read_watermarked_trips(spark, data_dir, "fare")
    is_on_time = F.coalesce(F.col(WINDOW_END) > F.col(WM_BEFORE), F.lit(True))
    on_time_trips = window_spec.assign(trips).filter(is_on_time)
    windows = aggregate_windows(
        on_time_trips, ZONE_KEYS, window_spec, build_measures("fare", "avg")
    ).drop(WINDOW_START)
    enriched_trips = with_latest_published(
        trips, materialize(windows, "minutes").rows, ZONE_KEYS
    )
    return enriched_trips.select(SEQ, *ZONE_KEYS, "published.*")


def supplied_watermark_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize trips per zone using gateway-supplied watermarks; late trips go to the side output.

    Trips do not advance the watermark, and watermark regressions are ignored.
    """
    query = WindowedQuery(
        ZONE_KEYS, Session(ZONE_GAP_MS), build_measures("fare", "sum"), Supplied()
    )
    feed = read_trips_with_watermarks(spark, data_dir)
    return run_to_folder(query, feed, resolve_output_folder(spark, output)).windows()


def configured_window_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every submitted spec, run each valid one into its own folder, and summarize them.

    An invalid spec reports its rejection reason, writes nothing and does not block the others. All
    runs with fixed windows share one watermark pass.
    """
    output_dir = resolve_output_folder(spark, output)
    trips = read_table(spark, data_dir, "trips")
    queries, rejections = {}, []
    # Collecting to the driver is safe: this is a config table with one row per job.
    for spec in read_table(spark, data_dir, "job_specs").collect():
        try:
            queries[spec.spec_id] = JobSettings.from_mapping(spec.asDict()).query(
                ZONE_KEYS, "fare"
            )
        except InvalidSettingsError as error:
            rejections.append({"spec_id": spec.spec_id, "status": error.status})

    fixed_window_queries = [
        query for query in queries.values() if not isinstance(query.windows, Session)
    ]
    step_ms = math.gcd(
        *(
            math.gcd(q.windows.pane_ms, q.watermark.lateness_ms)
            for q in fixed_window_queries
        )
    )
    shared_outline = (
        FeedOutline.of(HoldBack(0).feed(trips), step_ms)
        if fixed_window_queries
        else None
    )

    def run_spec(spec_id: int) -> dict:
        query = queries[spec_id]
        outline = (
            shared_outline.held_back(query.watermark.lateness_ms)
            if query in fixed_window_queries
            else None
        )
        run = run_to_folder(query, trips, f"{output_dir}/spec-{spec_id}", outline)
        (value_total,) = run.windows().agg(F.sum(VALUE_COL).cast("double")).first()
        return dict(
            vars(run.summary()), spec_id=spec_id, status="ok", value_total=value_total
        )

    schema = "spec_id bigint, status string, n_windows bigint, n_late bigint, value_total double"
    return create_dataframe_from_records(
        spark, map_concurrently(spark, run_spec, queries) + rejections, schema
    )


def resume_session_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the feed in two runs, the second resuming from the output folder alone.

    The first run processes half of the timestamped trips and stops without flushing. The sessions
    match those of an uninterrupted run, and ``run_no`` identifies the run that emitted each one.
    """
    query = WindowedQuery(
        ZONE_KEYS,
        Session(ZONE_GAP_MS),
        build_measures("fare", "sum"),
        DEFAULT_WATERMARK,
    )
    output_dir = resolve_output_folder(spark, output)
    trips = read_table(spark, data_dir, "trips")
    in_first_half = F.coalesce(
        F.col(SEQ) <= long(_get_midpoint_seq(filter_timed_rows(trips))), F.lit(False)
    )

    WindowedRun(spark, query, output_dir).process(trips.filter(in_first_half), 1)
    resumed_run = WindowedRun(spark, query, output_dir)
    resumed_run.process(trips.filter(~in_first_half), 2, flush=True)

    first_run_windows, second_run_windows = (
        resumed_run.journal.output(WINDOWS, run_no).withColumn("run_no", F.lit(run_no))
        for run_no in (1, 2)
    )
    return first_run_windows.unionByName(second_run_windows).drop(CLOSED_BY)


def ordered_window_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the default job's windows sorted by zone (bytewise) and start, and late trips by arrival.

    The sort order is total, so two exports of the same feed can be compared file by file. ``row_no``
    is each window's position in that order.
    """
    query = WindowedQuery(
        ZONE_KEYS, Tumbling(SECOND_MS), {"fare_sum": total("fare")}, DEFAULT_WATERMARK
    )
    result = query.evaluate(read_table(spark, data_dir, "trips"))
    output_dir = resolve_output_folder(spark, output)
    exports = {
        "windows": (result.windows, [*ZONE_KEYS, WINDOW_START, WINDOW_END]),
        "late": (result.late, [SEQ]),
    }

    def export_output(name: str) -> DataFrame:
        df, order_by = exports[name]
        materialized_df, n_rows = materialize(df, name)
        return export_ordered(materialized_df, order_by, f"{output_dir}/{name}", n_rows)

    return map_concurrently(spark, export_output, exports)[0]


def _run_trips_query(
    spark: SparkSession, data_dir: str, query: WindowedQuery, output: str | None
) -> WindowedRun:
    return run_to_folder(
        query,
        read_table(spark, data_dir, "trips"),
        resolve_output_folder(spark, output),
    )


def _get_midpoint_seq(events: DataFrame) -> int | None:
    """Return the last ``seq`` in the first half of the events, or None if that half is empty."""
    n_events = events.count()
    row_number_agg = {"arrival_no": running_sum(long(1), Frame.THROUGH)}
    numbered_events = with_running_aggregates(
        events.select(SEQ), [SEQ], row_number_agg, n_rows=n_events
    )
    return (
        numbered_events.filter(F.col("arrival_no") == n_events // 2)
        .agg(F.max(SEQ))
        .first()[0]
    )
