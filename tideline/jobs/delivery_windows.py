"""Sliding, cumulative, calendar and custom-period aggregations over the delivery history."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import partial_agg_exprs, finish, build_measures
from tideline.functions.business_days import (
    EASTER_MONDAY_OFFSET,
    GOOD_FRIDAY_OFFSET,
    BusinessCalendar,
)
from tideline.functions.calendars import (
    cumulative_windows,
    local_date,
    local_midnight,
    in_calendar_range,
    region_or_utc,
    weeks_and_months,
)
from tideline.functions.times import DAY_MS, HOUR_MS, WEEK_MS
from tideline.functions.windows import Sliding
from tideline.jobs.common import (
    CITY_KEYS,
    DEFAULT_WATERMARK,
    ROUTE_KEYS,
    with_upload_seq,
    resolve_output_folder,
    read_timed_deliveries,
    windows_with_late_counts,
)
from tideline.operators.fixed_windows import aggregate_windows
from tideline.operators.intervals import aggregate_periods
from tideline.plans.query import WindowedQuery
from tideline.plans.run import run_to_folder
from tideline.sources.tables import read_table

# The head office is closed at New Year, over Easter, on 1 May and at Christmas.
HEAD_OFFICE_CALENDAR = BusinessCalendar(
    zone="Europe/Berlin",
    opens=time(8),
    closes=time(18),
    fixed_holidays=((1, 1), (5, 1), (12, 25), (12, 26)),
    easter_holidays=(GOOD_FRIDAY_OFFSET, EASTER_MONDAY_OFFSET),
)


def trailing_week_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries per route over seven-day windows that slide hourly.

    Each delivery is aggregated once rather than once for each of its 168 windows. Every non-empty
    window has a row, including those that extend beyond the range of the data.
    """
    aggregates = build_measures("duration_s", "avg", "min", "max", prefix="duration")
    deliveries = read_timed_deliveries(spark, data_dir)
    return aggregate_windows(
        deliveries, ROUTE_KEYS, Sliding(WEEK_MS, HOUR_MS), aggregates
    )


def cumulative_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-date totals per city and route at the end of each hour of the UTC day.

    Once a route has had a delivery, every later hour of that day has a row.
    """
    aggregates = build_measures("duration_s", "sum", prefix="duration")
    deliveries = read_timed_deliveries(spark, data_dir)
    return aggregate_windows(
        deliveries,
        [*CITY_KEYS, *ROUTE_KEYS],
        cumulative_windows(DAY_MS, HOUR_MS),
        aggregates,
    )


def calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries per route by calendar week and month.

    Both are in UTC and weeks start on Monday. Times outside the years 1900 to 2999 are excluded.
    """
    aggregates = build_measures("duration_s", "avg", prefix="duration")
    deliveries = read_timed_deliveries(spark, data_dir).filter(
        in_calendar_range(EVENT_TIME)
    )
    windows = aggregate_windows(deliveries, ROUTE_KEYS, weeks_and_months(), aggregates)
    return windows.select("grain", *ROUTE_KEYS, WINDOW_START, WINDOW_END, *aggregates)


def local_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries per city and local day, using UTC for cities without a time zone.

    Window bounds are the instants at which the local date begins and ends, so a day lasts 23 to 25
    hours with daylight saving time. Times outside the years 1900 to 2999 are excluded.
    """
    aggregates = build_measures("duration_s", "avg", prefix="duration")
    time_zone_col = F.col("time_zone")
    date_col = F.col("local_date")
    cities = read_table(spark, data_dir, "cities").withColumn(
        "time_zone", region_or_utc(time_zone_col)
    )
    daily_partials = (
        read_timed_deliveries(spark, data_dir)
        .filter(in_calendar_range(EVENT_TIME))
        .join(cities, list(CITY_KEYS), "left")
        .fillna({"time_zone": "UTC"})
        .groupBy(
            *CITY_KEYS,
            time_zone_col,
            local_date(EVENT_TIME, time_zone_col).alias("local_date"),
        )
        .agg(*partial_agg_exprs(aggregates))
    )
    window_start = local_midnight(date_col, time_zone_col).alias(WINDOW_START)
    window_end = local_midnight(F.date_add(date_col, 1), time_zone_col).alias(
        WINDOW_END
    )
    return finish(daily_partials, aggregates).select(
        *CITY_KEYS, date_col, window_start, window_end, *aggregates
    )


def business_day_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate deliveries per route over each business day's office hours and settlement period.

    A settlement period runs from one close of business to the next, across weekends and holidays.
    A delivery uploaded after a window closed is counted in that window's ``n_late``. Times
    outside the years 1900 to 2999 are excluded.
    """
    aggregates = build_measures("duration_s", "avg", prefix="duration")
    query = WindowedQuery(
        ROUTE_KEYS, HEAD_OFFICE_CALENDAR.windows(HOUR_MS), aggregates, DEFAULT_WATERMARK
    )
    deliveries = with_upload_seq(
        read_timed_deliveries(spark, data_dir).filter(in_calendar_range(EVENT_TIME))
    )
    run = run_to_folder(query, deliveries, resolve_output_folder(spark, output))
    return windows_with_late_counts(run, "n")


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries per route over manually maintained reporting periods.

    Periods may overlap, and a delivery counts in every period that contains it. Empty, reversed or
    unbounded periods match no deliveries.
    """
    aggregates = build_measures("duration_s", "avg", prefix="duration")
    periods = read_table(spark, data_dir, "report_periods").drop("period_name")
    deliveries = read_timed_deliveries(spark, data_dir)
    return aggregate_periods(
        deliveries, ROUTE_KEYS, periods, ("start_ms", "end_ms"), aggregates
    )
