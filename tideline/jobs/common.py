"""Keys, defaults and output schemas shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import (
    CLOSED_BY,
    WINDOW_END,
    IS_LATE,
    SEQ,
    WINDOW_START,
    EVENT_TIME,
)
from tideline.functions.times import MINUTE_MS, long
from tideline.functions.windows import filter_timed_rows
from tideline.operators.watermarks import HoldBack, interleave, store_stamped
from tideline.plans.run import WindowedRun
from tideline.runtime.scratch import new_scratch_path
from tideline.sources.tables import read_table

ZONE_KEYS = ("zone_key",)
ROUTE_KEYS = ("route_key",)
COURIER_KEYS = ("courier_id",)
CITY_KEYS = ("city_id",)

DEFAULT_LATENESS_MS = 500
DEFAULT_WATERMARK = HoldBack(DEFAULT_LATENESS_MS)

# Session gaps for trip bursts within a zone, zone sessions, and shifts or user visits.
BURST_GAP_MS = 300
ZONE_GAP_MS = 2000
SHIFT_GAP_MS = 30 * MINUTE_MS

# Cutoff for the stored or training history of deliveries: midnight UTC on 1 April 2024.
HISTORY_END_MS = 1_711_929_600_000


def read_timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_timed_rows(read_table(spark, data_dir, "trips"))


def read_watermarked_trips(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read trips that have an event time and materialize them with a watermark column.

    Selects the sequence number, zone, event time and ``extra_cols``.
    """
    trips_df = read_timed_trips(spark, data_dir).select(
        SEQ, *ZONE_KEYS, EVENT_TIME, *extra_cols
    )
    return store_stamped(DEFAULT_WATERMARK.feed(trips_df))


def read_timed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_timed_rows(read_table(spark, data_dir, "deliveries"))


def with_upload_seq(deliveries_df: DataFrame) -> DataFrame:
    """Use the upload time as ``seq``. Deliveries with equal ``seq`` cannot make each other late."""
    return deliveries_df.withColumn(SEQ, F.col("arrival_ms"))


def read_trips_with_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips and gateway watermarks, interleaved into a single feed."""
    watermarks_df = read_table(spark, data_dir, "feed_marks")
    return interleave(read_table(spark, data_dir, "trips"), watermarks_df)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def union_windows_and_late_trips(
    run: WindowedRun, fare_col: str, *extra_cols: str
) -> DataFrame:
    """Union a run's window results and late trips, distinguished by the ``kind`` column.

    Each late trip row has its ``seq``, the window it missed, a count of 1 and its own fare in
    ``fare_col``.
    """
    key_cols = [*ZONE_KEYS, WINDOW_START, WINDOW_END]
    windows_df = run.windows().select(
        F.lit("window").alias("kind"),
        *key_cols,
        long(None).alias(SEQ),
        "n",
        fare_col,
        *extra_cols,
    )
    late_df = run.late().select(
        F.lit("late").alias("kind"),
        *key_cols,
        SEQ,
        long(1).alias("n"),
        F.col("fare").alias(fare_col),
    )
    return windows_df.unionByName(late_df, allowMissingColumns=True)


def windows_with_late_counts(run: WindowedRun, count_col: str) -> DataFrame:
    """Return every fixed window that received an event, with ``n_late`` added after ``count_col``.

    If all of a window's events were late, ``count_col`` is 0 and the other aggregates are null.
    """
    key_cols = [*run.query.windows.labels, *run.query.keys, WINDOW_START, WINDOW_END]
    windows_df = run.windows().drop(CLOSED_BY)
    combined_df = windows_df.unionByName(
        run.late().select(*key_cols, long(1).alias("n_late")), True
    )
    count_exprs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in (count_col, "n_late")
    )
    other_exprs = (
        F.max(name).alias(name)
        for name in windows_df.drop(*key_cols, count_col).columns
    )
    return combined_df.groupBy(key_cols).agg(*count_exprs, *other_exprs)


def aggregate_zone_windows(windowed_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute on-time and late trip counts and the on-time fare total per zone and window."""
    is_late = F.col(IS_LATE)
    return windowed_df.groupBy(*ZONE_KEYS, WINDOW_START, WINDOW_END).agg(
        F.count_if(~is_late).alias("n"),
        F.count_if(is_late).alias("n_late"),
        F.sum(F.when(~is_late, F.col("fare"))).alias("fare_sum"),
        *extra_aggs,
    )
