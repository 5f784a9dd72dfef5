"""Event-at-a-time reference implementations of the windowing rules, and test data generators."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from statistics import geometric_mean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tideline import Session, Sliding
from tideline.runtime.scratch import create_dataframe_from_records

SCHEMA = "seq bigint, key string, value double, event_ms bigint"


class Event(NamedTuple):
    seq: int
    key: str | None
    value: float | None
    event_ms: int | None


@dataclass
class Outcome:
    """Events by ``(key, start, end)``, late ``(event, start, end)`` rows, and per-event status."""

    windows: dict[tuple, list[Event]] = field(default_factory=dict)
    late: list[tuple[Event, int, int]] = field(default_factory=list)
    fates: dict[int, tuple[str, bool]] = field(default_factory=dict)

    def window_rows(self, *agg_funcs: Callable) -> list[tuple]:
        """Return each window's key, bounds, event count and aggregates of its non-null values."""
        return [
            (
                *window,
                len(events),
                *(
                    aggregate_non_null_values(events, agg_func)
                    for agg_func in agg_funcs
                ),
            )
            for window, events in self.windows.items()
        ]

    def late_rows(self) -> list[tuple]:
        return [(*event, start, end) for event, start, end in self.late]


def aggregate_non_null_values(events: Iterable[Event], agg_func: Callable):
    values = [event.value for event in events if event.value is not None]
    return agg_func(values) if values else None


def percentile(values: list, percent: float):
    return sorted(values)[max(math.ceil(percent / 100 * len(values)), 1) - 1]


def with_watermarks(
    events: Iterable[Event],
    lateness_ms: float = math.inf,
    marks: Iterable[tuple[int, int]] = (),
) -> Iterator[tuple[Event, float]]:
    """Yield ``(event, watermark)`` in arrival order, skipping events with a null event time.

    The watermark is derived from earlier events and the explicit watermarks in ``marks``.
    """
    watermark = -math.inf
    pending_marks = sorted(marks, reverse=True)
    for event in sorted(event for event in events if event.event_ms is not None):
        while pending_marks and pending_marks[-1][0] < event.seq:
            watermark = max(watermark, pending_marks.pop()[1])
        yield event, watermark
        watermark = max(watermark, event.event_ms - lateness_ms)


def fixed_windows(
    stamped: Iterable[tuple[Event, float]], size: int, slide: int
) -> Outcome:
    outcome = Outcome()
    for event, watermark in stamped:
        for start in range(
            event.event_ms // slide * slide, event.event_ms - size, -slide
        ):
            if start + size <= watermark:
                outcome.late.append((event, start, start + size))
            else:
                outcome.windows.setdefault((event.key, start, start + size), []).append(
                    event
                )
    return outcome


def session_windows(stamped: Iterable[tuple[Event, float]], gap: int) -> Outcome:
    outcome = Outcome()
    sessions_by_key = defaultdict(set)
    for event, watermark in stamped:
        event_window = (event.event_ms, event.event_ms + gap)
        open_sessions = {
            bounds for bounds in sessions_by_key[event.key] if bounds[1] > watermark
        }
        overlapping = {
            bounds
            for bounds in open_sessions
            if max(bounds[0], event_window[0]) < min(bounds[1], event_window[1])
        }
        is_expired = event_window[1] <= watermark
        status = ("late" if is_expired else "opened", "joined", "bridged")[
            min(len(overlapping), 2)
        ]
        outcome.fates[event.seq] = (status, is_expired and bool(overlapping))
        if status == "late":
            outcome.late.append((event, *event_window))
            continue
        starts, ends = zip(event_window, *overlapping)
        merged_events = [
            e
            for bounds in overlapping
            for e in outcome.windows.pop((event.key, *bounds))
        ]
        outcome.windows[event.key, min(starts), max(ends)] = [*merged_events, event]
        sessions_by_key[event.key] = open_sessions - overlapping | {
            (min(starts), max(ends))
        }
    return outcome


def run(
    events: Iterable[Event], windows: Sliding | Session, lateness_ms: int | None
) -> Outcome:
    """Compute the expected result of a windowed query. ``lateness_ms=None`` disables the watermark."""
    stamped = with_watermarks(events, math.inf if lateness_ms is None else lateness_ms)
    if isinstance(windows, Session):
        return session_windows(stamped, windows.gap_ms)
    return fixed_windows(stamped, windows.size_ms, windows.slide_ms)


def capped_sessions(
    events: Iterable[Event], gap: int, max_duration_ms: int
) -> list[tuple]:
    sessions_by_key = defaultdict(list)
    for event in sorted(
        (e for e in events if e.event_ms is not None), key=lambda e: e.event_ms
    ):
        sessions, event_ms = sessions_by_key[event.key], event.event_ms
        current = sessions[-1] if sessions else []
        if not current or event_ms >= min(
            current[-1].event_ms + gap, current[0].event_ms + max_duration_ms
        ):
            sessions.append([])
        sessions[-1].append(event)
    return [
        (
            key,
            session[0].event_ms,
            session[-1].event_ms,
            len(session),
            aggregate_non_null_values(session, sum),
        )
        for key, sessions in sessions_by_key.items()
        for session in sessions
    ]


def expected_hold_results(
    stamped: list[tuple[Event, float]], hold_ms: int, final_watermark: float
) -> list[tuple]:
    """Return ``(is_late, seq, key, count, last_value, deadline, close_reason)`` rows.

    There is one row per hold and one per late event.
    """
    holds, latest_hold_by_key, late_rows = [], {}, []
    for event, watermark in stamped:
        if (
            event.key is not None
            and latest_hold_by_key.get(event.key, (-math.inf,))[0] > watermark
        ):
            latest_hold_by_key[event.key][1].append(event)
        elif event.event_ms + hold_ms <= watermark:
            late_rows.append((True, event.seq, event.key, 1, event.value, None, None))
        else:
            latest_hold_by_key[event.key] = event.event_ms + hold_ms, [event]
            holds.append(latest_hold_by_key[event.key])
    return late_rows + [
        (
            False,
            *events[0][:2],
            len(events),
            aggregate_non_null_values(events, list.pop),
            deadline,
            reason,
        )
        for deadline, events in holds
        for reason in ["watermark" if deadline <= final_watermark else "flush"]
    ]


def generate_disordered_events(
    seed: int, n_events: int = 1500, step_ms: int = 20
) -> list[Event]:
    """Generate out-of-order events with both negative and positive timestamps.

    Covers a hot key, null and empty keys, tied timestamps, late events, and null values and times.
    """
    rng = random.Random(seed)
    events, seq = [], -1000
    for i in range(n_events):
        seq += rng.choice([1, 1, 7, 10**9])
        event_ms = (i - n_events // 3) * step_ms
        event_ms -= rng.randrange(step_ms * rng.choice([3, 3, 3, 20, 20, 150]))
        candidate_times = [
            event_ms,
            event_ms // 100 * 100,
            event_ms + 300,
            -(10**12),
            None,
        ]
        event_ms = rng.choices(candidate_times, [80, 17, 1, 1, 1])[0]
        key = rng.choices(["hot", "warm", "Warm", "", None], [10, 4, 2, 1, 1])[0]
        value = rng.choices([rng.randrange(-500, 5000) / 100, None], [9, 1])[0]
        events.append(Event(seq, key, value, event_ms))
    return events


def create_shuffled_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows in random order, since results must not depend on it."""
    column_names = [column.split()[0] for column in schema.split(",")]
    records = [dict(zip(column_names, row)) for row in rows]
    random.Random(0).shuffle(records)
    return create_dataframe_from_records(spark, records, schema)


def fit_session_gap(gaps: list[int], threshold: float) -> tuple[float, int, int]:
    n_short = None
    while True:
        short_gaps = [gap for gap in gaps if gap < threshold]
        long_gaps = [gap for gap in gaps if gap >= threshold]
        if not short_gaps or not long_gaps or len(short_gaps) == n_short:
            return threshold, len(short_gaps), len(long_gaps)
        n_short, threshold = len(short_gaps), geometric_mean(
            map(geometric_mean, (short_gaps, long_gaps))
        )


def assert_clusters_converged(
    vectors, cluster_ids, distances, k: int, tolerance: float
) -> None:
    vectors, cluster_ids = np.array(vectors), np.array(cluster_ids)
    assert set(cluster_ids) == set(range(k))
    centroids = np.array(
        [vectors[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(k)]
    )
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distances,
        squared_distances[np.arange(len(cluster_ids)), cluster_ids],
        atol=1e-10,
    )
    assert (np.array(distances) - squared_distances.min(axis=1)).max() <= tolerance


def commonest_band(
    values: list[float], max_bands: int = 16
) -> tuple[float, float, int]:
    width = 1
    while (
        len(histogram := Counter(Fraction(value) // width for value in values))
        > max_bands
    ):
        width *= 2
    modal_band = min(histogram, key=lambda band: (-histogram[band], band))
    return float(width), float(modal_band * width), histogram[modal_band]


def expected_tab_results(
    batches: Iterable[list[Event]], lateness_ms: int, timeout_ms: int, max_events: int
) -> list[tuple]:
    """Return ``(first_seq, key, deadline, count, total, close_reason)`` for each per-key buffer.

    Each late event gets its own row with the reason ``late``.
    """
    open_buffers, closed_buffers, watermark = {}, [], -math.inf

    def get_deadline(events: list[Event]) -> int:
        return max(event.event_ms for event in events) + timeout_ms

    for batch in batches:
        valid_events = sorted(event for event in batch if event.event_ms is not None)
        for event in valid_events:
            if event.key not in open_buffers and get_deadline([event]) <= watermark:
                closed_buffers.append(([event], "late"))
                continue
            open_buffers.setdefault(event.key, []).append(event)
            if len(open_buffers[event.key]) == max_events:
                closed_buffers.append((open_buffers.pop(event.key), "count"))
        watermark = max(
            [watermark, *(event.event_ms - lateness_ms for event in valid_events)]
        )
        expired_keys = [
            key
            for key, events in open_buffers.items()
            if get_deadline(events) <= watermark
        ]
        closed_buffers += [(open_buffers.pop(key), "timer") for key in expired_keys]
    closed_buffers += [(events, "flush") for events in open_buffers.values()]
    return [
        (
            *events[0][:2],
            get_deadline(events),
            len(events),
            aggregate_non_null_values(events, sum),
            reason,
        )
        for events, reason in closed_buffers
    ]
