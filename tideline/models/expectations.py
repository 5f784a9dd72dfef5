"""Per-key baselines and forecasts for window metrics.

Each shrinks a fine-grained estimate towards a coarser one, more strongly for smaller samples.
``prior_weight`` is the sample size at which the two are weighted equally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import WINDOW_START, EVENT_TIME
from tideline.functions.aggregates import count
from tideline.functions.times import DAY_MS, HOUR_MS, WEEK_MS, floor_to, long
from tideline.functions.windows import in_window
from tideline.operators.joins import join_on_keys
from tideline.operators.percentiles import percentiles


def estimate_late_rates(
    history: DataFrame, keys: Sequence[str], prior_weight: int = 20
) -> tuple[DataFrame, float]:
    """Estimate late events per counted event: a ``rate`` per key and a fallback for unseen keys.

    ``history`` has ``n_counted`` and ``n_late`` per key and window. Windows with no counted events,
    such as those caused by clock resets, are excluded: never published, they are not representative.
    """
    published = history.filter(F.col("n_counted") > 0)
    n_late = F.sum("n_late")
    n_counted = F.sum("n_counted")
    global_rate = published.agg(n_late / n_counted).first()[0] or 0.0
    rate = _shrink_estimate(
        n_late / n_counted, F.lit(global_rate), n_counted, prior_weight
    )
    return published.groupBy(*keys).agg(rate.alias("rate")), global_rate


def forecast_week(
    events: DataFrame,
    keys: Sequence[str],
    start_ms: int,
    n_weeks: int,
    prior_weight: int = 10,
) -> DataFrame:
    """Forecast ``predicted_n`` per key and ``day_ms`` for the seven days starting at ``start_ms``.

    The forecast is the key's mean count for that weekday over the previous ``n_weeks``, shrunk
    towards its overall daily mean. Keys with no events in those weeks get no forecast.
    """
    history = events.filter(
        in_window(EVENT_TIME, long(start_ms - n_weeks * WEEK_MS), long(start_ms))
    )
    day_offset = floor_to(F.pmod(F.col(EVENT_TIME) - start_ms, WEEK_MS), DAY_MS)
    weekly_mean = F.count("*") / n_weeks

    def forecast_day(offset_ms: int) -> Column:
        predicted = _shrink_estimate(
            F.count_if(day_offset == offset_ms) / n_weeks,
            weekly_mean / 7,
            weekly_mean,
            prior_weight,
        )
        return F.struct(
            long(start_ms + offset_ms).alias("day_ms"), predicted.alias("predicted_n")
        )

    daily_forecasts = F.array(*map(forecast_day, range(0, WEEK_MS, DAY_MS))).alias(
        "days"
    )
    return history.groupBy(*keys).agg(daily_forecasts).select(*keys, F.inline("days"))


def with_hourly_baseline(
    windows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    value_col: str,
    prior_weight: int = 10,
) -> DataFrame:
    """Add ``usual``: the key's median positive value for the UTC hour in which the window starts.

    That median is shrunk, on a log scale, towards the key's median over all hours of ``history``.
    Windows whose key has no history are dropped.
    """

    def hour_of_day_ms(time_col: str) -> Column:
        return floor_to(F.pmod(time_col, DAY_MS), HOUR_MS)

    key_medians = percentiles(history, keys, value_col, {"_overall": 50})
    history_with_hour = history.withColumn("_hour", hour_of_day_ms(EVENT_TIME))
    hourly_medians = percentiles(
        history_with_hour, [*keys, "_hour"], value_col, {"_hourly": 50}, {"_n": count()}
    )
    matched_windows = join_on_keys(windows, key_medians, keys).withColumn(
        "_hour", hour_of_day_ms(WINDOW_START)
    )
    baseline = F.exp(
        _shrink_estimate(F.log("_hourly"), F.log("_overall"), F.col("_n"), prior_weight)
    )
    return join_on_keys(
        matched_windows, hourly_medians, [*keys, "_hour"], "left"
    ).select(*windows.columns, F.coalesce(baseline, "_overall").alias("usual"))


def _shrink_estimate(
    estimate: Column, prior: Column, sample_size: Column, prior_weight: int
) -> Column:
    return (estimate * sample_size + prior * prior_weight) / (
        sample_size + prior_weight
    )
