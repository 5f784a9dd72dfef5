"""Watermark hold-back (delay) tuning: compare settings and find the smallest that meets a target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, SEQ, EVENT_TIME, WM_BEFORE
from tideline.functions.times import floor_div, floor_to, long
from tideline.functions.windows import Tumbling, require_at_least, filter_timed_rows
from tideline.operators.percentiles import (
    N_CUMULATIVE,
    N_VALUES,
    value_at_rank,
    rank_values,
)
from tideline.operators.sessions import ISOLATED, merge_confirmed_sessions
from tideline.operators.watermarked_sessions import WatermarkedSessions
from tideline.operators.watermarks import HoldBack, stamp, store_stamped
from tideline.runtime.scratch import materialize, scratch_scope

# The smallest hold-back with which an event is on time.
_REQUIRED_LATENESS = "needed_ms"

# Trials initially allow for this many events per mille behind the watermark beyond the late-event
# target. This affects performance only, not the result.
HEADROOM_PERMILLE = 40


@dataclass(frozen=True)
class SessionTrial:
    """The result of sessionizing with one hold-back setting."""

    lateness_ms: int
    n_late: int
    n_sessions: int


def compare_holdbacks(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    windows: Tumbling,
    holdbacks_ms: Sequence[int],
) -> DataFrame:
    """Return ``n_windows``, ``n_counted``, ``n_late`` and ``late_sum`` for each ``lateness_ms``.

    One pass covers all settings: an event is late exactly when it requires a larger hold-back.
    """
    for lateness_ms in holdbacks_ms:
        require_at_least(0, lateness_ms=lateness_ms)
    window_aggs = [
        F.count("*").alias("n"),
        F.min(_REQUIRED_LATENESS).alias("least_needed"),
    ]
    summaries = []
    for i, lateness_ms in enumerate(holdbacks_ms):
        is_late = F.col(_REQUIRED_LATENESS) > lateness_ms
        window_aggs += [
            F.count_if(is_late).alias(f"n_late_{i}"),
            F.sum(F.when(is_late, F.col(value_col))).alias(f"late_sum_{i}"),
        ]
        summaries.append(
            F.struct(
                long(lateness_ms).alias("lateness_ms"),
                F.count_if(F.col("least_needed") <= lateness_ms).alias("n_windows"),
                F.zeroifnull(F.sum("n") - F.sum(f"n_late_{i}")).alias("n_counted"),
                F.zeroifnull(F.sum(f"n_late_{i}")).alias("n_late"),
                F.zeroifnull(F.sum(f"late_sum_{i}")).alias("late_sum"),
            )
        )
    return (
        _with_required_lateness(
            windows.assign(_with_max_event_time(events)), F.col(WINDOW_END)
        )
        .groupBy(*keys, WINDOW_END)
        .agg(*window_aggs)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )


def holdbacks_for_targets(
    events: DataFrame, windows: Tumbling, target_permilles: Sequence[int]
) -> DataFrame:
    """Return the smallest ``lateness_ms`` that meets each ``target_permille`` of late events.

    ``n_allowed`` is the maximum late-event count for the target, and ``n_late`` is the actual count.
    """
    required_lateness = _with_required_lateness(
        windows.assign(_with_max_event_time(events)), F.col(WINDOW_END)
    )
    return _min_lateness_per_target(required_lateness, target_permilles)


def search_session_holdback(
    events: DataFrame,
    keys: Sequence[str],
    gap_ms: int,
    target_permille: int,
    step_ms: int,
) -> SessionTrial:
    """Find the smallest multiple of ``step_ms`` that meets the late-event target for sessions.

    An otherwise late event can join a session kept open by others, so candidates must be simulated.
    The hold-back required without this effect is an upper bound and is usually close. The search
    steps down from it exponentially, then bisects. Results common to all candidates are computed
    once, so each trial processes only the events behind the watermark and the sessions they overlap.
    """
    require_at_least(1, gap_ms=gap_ms, step_ms=step_ms)
    events = store_stamped(HoldBack(0).feed(events.select(*keys, SEQ, EVENT_TIME)))
    required_lateness = _with_required_lateness(events, F.col(EVENT_TIME) + gap_ms)
    rounded_up = required_lateness.withColumn(
        _REQUIRED_LATENESS, floor_to(F.col(_REQUIRED_LATENESS) + (step_ms - 1), step_ms)
    )
    upper_bound, relaxed_bound = _min_lateness_per_target(
        rounded_up, [target_permille, min(target_permille + HEADROOM_PERMILLE, 1000)]
    ).collect()

    high = upper_bound["lateness_ms"] // step_ms
    low = -1
    stride = 1
    min_lateness_ms = min(
        relaxed_bound["lateness_ms"] + gap_ms, max(high - 1, 0) * step_ms
    )
    runner = _SessionTrialRunner(events, keys, gap_ms, min_lateness_ms)
    best_trial = None
    while high - low > 1:
        n_steps = max(high - stride, (high + low) // 2)
        if n_steps * step_ms < runner.least_ms:
            runner = _SessionTrialRunner(events, keys, gap_ms, (low + 1) * step_ms)
        trial = runner.run(n_steps * step_ms)
        if trial.n_late <= upper_bound["n_allowed"]:
            best_trial = trial
            high = n_steps
            stride = stride * 2
        else:
            low = n_steps
    return best_trial or runner.run(high * step_ms)


def _with_max_event_time(events: DataFrame) -> DataFrame:
    """Add ``wm_before`` with zero hold-back, i.e. the maximum event time seen before each event."""
    return stamp(HoldBack(0).feed(filter_timed_rows(events)))


def _with_required_lateness(watermarked: DataFrame, window_end: Column) -> DataFrame:
    return watermarked.withColumn(
        _REQUIRED_LATENESS, F.greatest(F.col(WM_BEFORE) - window_end + 1, F.lit(0))
    )


def _min_lateness_per_target(
    required_lateness: DataFrame, target_permilles: Sequence[int]
) -> DataFrame:
    def summarize_target(permille: int) -> Column:
        n = F.col(N_VALUES)
        n_allowed = floor_div(n * permille, 1000)
        return F.struct(
            F.lit(permille).alias("target_permille"),
            F.zeroifnull(F.max(n_allowed)).alias("n_allowed"),
            F.zeroifnull(value_at_rank(_REQUIRED_LATENESS, n - n_allowed)).alias(
                "lateness_ms"
            ),
            F.zeroifnull(F.max(n) - value_at_rank(N_CUMULATIVE, n - n_allowed)).alias(
                "n_late"
            ),
        )

    targets = F.array(*map(summarize_target, target_permilles)).alias("targets")
    return (
        rank_values(required_lateness, [], _REQUIRED_LATENESS)
        .agg(targets)
        .select(F.inline("targets"))
    )


class _SessionTrialRunner:
    """Runs sessionization trials for any hold-back of at least ``min_lateness_ms``.

    An event that is not behind the watermark at that minimum is not behind it at a larger hold-back.
    Such events are merged once, and their sessions are only counted unless another event overlaps them.
    """

    def __init__(
        self, events: DataFrame, keys: Sequence[str], gap_ms: int, min_lateness_ms: int
    ):
        self._keys = keys
        self._gap_ms = gap_ms
        self.least_ms = min_lateness_ms
        is_behind_watermark = F.coalesce(
            F.col(EVENT_TIME) < F.col(WM_BEFORE) - min_lateness_ms, F.lit(False)
        )
        self._stragglers = materialize(
            events.filter(is_behind_watermark), "behind"
        ).rows
        observation = Observation()
        sessions = merge_confirmed_sessions(events, keys, gap_ms, is_behind_watermark)
        sessions = sessions.observe(observation, F.count_if(ISOLATED).alias("n"))
        self._nearby = materialize(
            sessions.filter(~F.col(ISOLATED)).drop(ISOLATED), "nearby"
        ).rows
        self._n_isolated = observation.get["n"]

    def run(self, lateness_ms: int) -> SessionTrial:
        watermarked = self._stragglers.withColumn(
            WM_BEFORE, F.col(WM_BEFORE) - lateness_ms
        )
        with scratch_scope(watermarked.sparkSession):
            trial_sessions = WatermarkedSessions(
                watermarked, self._keys, self._gap_ms, None, self._nearby
            )
            n_sessions = self._n_isolated + trial_sessions.n_sessions
            return SessionTrial(lateness_ms, trial_sessions.late().count(), n_sessions)
