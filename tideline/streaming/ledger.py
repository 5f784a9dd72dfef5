"""Summarize a windowed stream's progress reports and reconcile them with its output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, WINDOW_END, WATERMARK
from tideline.functions.times import floor_div
from tideline.operators.running import (
    Frame,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tideline.runtime.scratch import materialize


class ReconciliationError(RuntimeError):
    """Raised when a stream's progress reports cannot be reconciled with its outputs."""


def ledger(reports: DataFrame, period_ms: int, lateness_ms: int) -> DataFrame:
    """Aggregate batch reports by the ``period`` containing the maximum event time seen so far.

    Each row has the ``watermark_ms`` after the period's batches and counts of events read
    (``n_in``), windows opened (``n_opened``), windows emitted by that watermark (``n_emitted``)
    and windows still open (``n_open``). A watermark takes effect one batch later, so the windows
    it emits are attributed to the period that set it.
    """
    reports, n_reports = materialize(reports, "reports")
    last_batch_id, n_dropped = reports.agg(
        F.max("batch_id"), F.sum("n_dropped")
    ).first()
    if n_reports and (n_reports != last_batch_id + 1 or n_dropped):
        raise ReconciliationError(
            f"{n_reports} reports of {last_batch_id + 1}, {n_dropped} rows dropped"
        )

    max_time_aggs = {
        "before": running_max("latest_ms"),
        "after": running_max("latest_ms", Frame.THROUGH),
    }
    previous_counts = reports.select(F.col("batch_id") + 1, "n_held").toDF(
        "batch_id", "had"
    )
    batches = with_running_aggregates(
        reports, ["batch_id"], max_time_aggs, (), n_reports
    )
    batches = batches.join(previous_counts, "batch_id", "left")
    n_opened = F.col("n_held") - F.zeroifnull("had") + F.col("n_emitted")
    entries = batches.select(
        floor_div("after", period_ms).alias("period"),
        (F.col("after") - lateness_ms).alias(WATERMARK),
        F.col("n_read").alias("n_in"),
        n_opened.alias("n_opened"),
    ).unionByName(
        batches.select(floor_div("before", period_ms).alias("period"), "n_emitted"),
        True,
    )

    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_in", "n_opened", "n_emitted")
    )
    periods = (
        entries.dropna(subset="period")
        .groupBy("period")
        .agg(F.max(WATERMARK).alias(WATERMARK), *sum_exprs)
    )
    open_count_agg = {
        "n_open": running_sum(F.col("n_opened") - F.col("n_emitted"), Frame.THROUGH)
    }
    return with_running_aggregates(periods, ["period"], open_count_agg, (), n_reports)


def reconcile(periods: DataFrame, windows: DataFrame, event_count_col: str) -> None:
    """Raise :class:`ReconciliationError` unless a flushed run's windows match its :func:`ledger`.

    The number of windows ending at or before each watermark must equal the cumulative emitted
    count, the flush must have written the remaining open windows, and ``event_count_col`` must sum
    to the number of rows read.
    """
    is_flushed = F.col(CLOSED_BY) == "flush"
    reported = periods.agg(
        F.sum("n_in"), F.sum("n_opened") - F.sum("n_emitted")
    ).first()
    written = windows.agg(
        F.sum(event_count_col), F.sum(is_flushed.cast("long"))
    ).first()
    if tuple(reported) != tuple(written):
        raise ReconciliationError(
            f"events and open windows: {[*reported]} reported, {[*written]} written"
        )

    counts_by_end = (
        windows.filter(~is_flushed)
        .groupBy(F.col(WINDOW_END).alias(WATERMARK))
        .agg(F.count("*").alias("change"))
    )
    emissions = periods.select(
        WATERMARK, (-F.col("n_emitted")).alias("change"), "period"
    )
    deltas, n_rows = materialize(
        counts_by_end.unionByName(emissions, allowMissingColumns=True), "emissions"
    )
    surplus_agg = {"surplus": running_sum("change", Frame.THROUGH)}
    running_totals = with_running_aggregates(
        deltas, [WATERMARK, F.col("period").isNotNull()], surplus_agg, (), n_rows
    )
    if (
        mismatch := running_totals.dropna(subset="period")
        .filter("surplus <> 0")
        .orderBy(WATERMARK)
        .first()
    ):
        raise ReconciliationError(
            f"period {mismatch.period} is off by {mismatch.surplus:+} windows"
        )
