"""Delivery time and arrival delay percentiles: exact, streaming and sketch-based."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import Aggregates, count, finish, total
from tideline.functions.sketches import approx_percentiles
from tideline.functions.times import DAY_MS, HOUR_MS, WEEK_MS, floor_to
from tideline.functions.windows import Sliding, Tumbling
from tideline.jobs.common import (
    CITY_KEYS,
    DEFAULT_WATERMARK,
    ROUTE_KEYS,
    with_upload_seq,
    resolve_output_folder,
    read_timed_deliveries,
    read_timed_trips,
    windows_with_late_counts,
)
from tideline.operators.fixed_windows import roll_up_panes
from tideline.operators.percentiles import percentile_curve, percentiles
from tideline.plans.percentile_query import PercentileQuery
from tideline.plans.run import WindowedRun
from tideline.sinks.window_table import WindowTable
from tideline.sources.tables import read_table
from tideline.streaming.lossless import get_checkpoint_path, start_windowed
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.start import start_foreach_batch

DURATION_PERCENTILES = {"p50_s": 50, "p99_s": 99}


def route_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and p99 delivery time per route and day.

    Uses the nearest-rank method, so each percentile is an observed duration.
    """
    windowed = Tumbling(DAY_MS).assign(_read_deliveries_with_duration(spark, data_dir))
    return percentiles(
        windowed,
        [*ROUTE_KEYS, WINDOW_START, WINDOW_END],
        "duration_s",
        DURATION_PERCENTILES,
        {"n": count()},
    )


def sliding_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles per city over 24-hour windows that slide every six hours.

    This produces a small number of very large groups.
    """
    windows = Sliding(DAY_MS, 6 * HOUR_MS)
    pane_start = floor_to(EVENT_TIME, windows.pane_ms).alias(EVENT_TIME)
    duration_counts = (
        _read_deliveries_with_duration(spark, data_dir)
        .groupBy(*CITY_KEYS, pane_start, "duration_s")
        .count()
    )
    windowed = windows.assign(duration_counts)
    group_keys = [*CITY_KEYS, WINDOW_START, WINDOW_END]
    percents = {"p50_s": 50, "p90_s": 90, "p99_s": 99}
    return percentiles(
        windowed,
        group_keys,
        "duration_s",
        percents,
        {"n": total("count")},
        weight="count",
    )


def feed_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip arrival delay at every percentile from 0 to 100.

    The delay is arrival time minus event time. It is negative when a clock runs ahead and very
    large when a clock was reset; both cases are included.
    """
    delay = (F.col("arrival_ms") - F.col(EVENT_TIME)).alias("delay_ms")
    return percentile_curve(read_timed_trips(spark, data_dir).select(delay), "delay_ms")


def stream_exact_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each route's exact weekly median and p99 once, from a stream that is restarted.

    An open window stores a count per distinct duration rather than individual deliveries.
    Deliveries uploaded after their window closes go to the side output and are counted in
    ``n_late``.
    """
    folder = resolve_output_folder(spark, output)
    query = PercentileQuery(
        ROUTE_KEYS,
        Tumbling(WEEK_MS),
        {"n_durations": count("duration_s")},
        DEFAULT_WATERMARK,
        value="duration_s",
        percents=DURATION_PERCENTILES,
    )
    deliveries = read_table(spark, data_dir, "deliveries")
    replay = FileStreamReplay.in_order(deliveries, ["arrival_ms"], f"{folder}/replay")
    replay.play_with_restart(
        lambda stream: start_windowed(with_upload_seq(stream), query, folder)
    )
    run = WindowedRun(spark, query, folder)
    run.flush()
    return windows_with_late_counts(run, "n_durations")


def approx_route_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one sketch per route and day, and merge them into weekly medians and p99s.

    The weekly rollup reads only the sketches, so it is cheap to rebuild. Weeks are aligned to the
    epoch and therefore start on Thursdays.
    """
    aggregates = _duration_sketch_aggregates()
    daily_table = WindowTable(
        spark,
        resolve_output_folder(spark, output),
        ROUTE_KEYS,
        Tumbling(DAY_MS),
        aggregates,
    )
    daily_table.upsert(_read_deliveries_with_duration(spark, data_dir), "history")
    weekly_stats = finish(
        roll_up_panes(daily_table.states(), ROUTE_KEYS, Tumbling(WEEK_MS), aggregates),
        aggregates,
    )
    return weekly_stats.select(
        *ROUTE_KEYS, WINDOW_START, WINDOW_END, "n", "durations.*"
    )


def stream_approx_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the median and p99 from a stream, using one sketch per city and day.

    Uploads are never dropped as late, and state per day is bounded regardless of delivery volume.
    """
    folder = resolve_output_folder(spark, output)
    table = WindowTable(
        spark, folder, CITY_KEYS, Tumbling(DAY_MS), _duration_sketch_aggregates()
    )
    deliveries = _read_deliveries_with_duration(spark, data_dir).select(
        *CITY_KEYS, "duration_s", EVENT_TIME, "arrival_ms"
    )
    replay = FileStreamReplay.in_order(deliveries, ["arrival_ms"], f"{folder}/replay")
    replay.play_and_stop(
        start_foreach_batch(replay.stream(), table.upsert, get_checkpoint_path(folder))
    )
    return table.results().select(
        *CITY_KEYS, WINDOW_START, WINDOW_END, "n", "durations.*"
    )


def _read_deliveries_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_timed_deliveries(spark, data_dir).filter(
        F.col("duration_s").isNotNull()
    )


def _duration_sketch_aggregates() -> Aggregates:
    return {
        "n": count(),
        "durations": approx_percentiles("duration_s", DURATION_PERCENTILES),
    }
