"""Per-key burst detection with separate start and end thresholds (hysteresis)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, WINDOW_END, WINDOW_START, EVENT_TIME, WM_BEFORE
from tideline.functions.times import floor_to, long
from tideline.functions.windows import Tumbling, require_at_least
from tideline.operators.processors import Chunk, HoldingProcessor


class _WindowSpan(NamedTuple):
    """A window and its event count, or an in-progress burst if ``peak_n`` is positive."""

    start: int
    end: int
    n: int
    peak_n: int


class BurstDetector(HoldingProcessor):
    """Detect bursts of activity from event counts in tumbling windows.

    A window with at least ``busy_from`` events starts a burst, and one with fewer than
    ``calm_below`` ends it. An empty window also ends it, so a burst is emitted as soon as the
    watermark closes the following window, without waiting for the key's next event. Events that
    arrive after their window has closed are late.
    """

    inputs = (WINDOW_START, WINDOW_END, "n", "peak_n")
    order_by = (WINDOW_START,)
    output = f"{WINDOW_START} bigint, {WINDOW_END} bigint, n bigint, peak_n bigint, {CLOSED_BY} string"

    def __init__(self, size_ms: int, busy_from: int, calm_below: int):
        require_at_least(1, size_ms=size_ms, calm_below=calm_below)
        require_at_least(calm_below, busy_from=busy_from)
        self._size_ms = size_ms
        self._busy_from = busy_from
        self._calm_below = calm_below

    def start(self, carry_in: Mapping[str, Any]) -> None:
        self._open: deque[_WindowSpan] = deque()
        self._spell: _WindowSpan | None = None

    def on_events(self, events: Chunk) -> tuple[()]:
        self._open += map(_WindowSpan, *(events[name].tolist() for name in self.inputs))
        if self._open[0].peak_n:
            self._spell = self._open.popleft()
        return ()

    def on_watermark(
        self, watermark_ms: float, reason: str = "watermark"
    ) -> Iterator[Chunk]:
        closed_bursts = []
        while self._open and self._open[0].end <= watermark_ms:
            window, burst = self._open.popleft(), self._spell
            if burst and window.start == burst.end and window.n >= self._calm_below:
                peak_n = max(burst.peak_n, window.n)
                self._spell = _WindowSpan(
                    burst.start, window.end, burst.n + window.n, peak_n
                )
            else:
                closed_bursts += [burst] if burst else []
                starts_burst = window.n >= self._busy_from
                self._spell = window._replace(peak_n=window.n) if starts_burst else None
        if self._spell and self._spell.end + self._size_ms <= watermark_ms:
            closed_bursts.append(self._spell)
            self._spell = None
        if closed_bursts:
            yield {
                **self._as_chunk(closed_bursts),
                CLOSED_BY: np.full(len(closed_bursts), reason),
            }

    def next_deadline(self) -> int:
        return self._spell.end + self._size_ms if self._spell else self._open[0].end

    def flush(self) -> Iterator[Chunk]:
        return self.on_watermark(np.inf, "flush")

    def held(self) -> Iterator[Chunk]:
        if spans := list(filter(None, [self._spell, *self._open])):
            yield self._as_chunk(spans)

    def prepare(self, events: DataFrame) -> DataFrame:
        windowed_events = Tumbling(self._size_ms).assign(
            events.filter(~self._is_late())
        )
        return windowed_events.withColumns({"n": long(1), "peak_n": long(0)})

    def late(self, events: DataFrame, output: DataFrame) -> DataFrame:
        return events.filter(self._is_late())

    def split(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate counts before the shuffle, so even a hot key has one row per window."""
        return events.groupBy(*keys, WINDOW_START, WINDOW_END, "peak_n").agg(
            F.sum("n").alias("n")
        )

    def _is_late(self) -> Column:
        window_end = floor_to(EVENT_TIME, self._size_ms) + self._size_ms
        return F.coalesce(window_end <= F.col(WM_BEFORE), F.lit(False))

    def _as_chunk(self, spans: list[_WindowSpan]) -> Chunk:
        return dict(zip(self.inputs, np.array(spans, np.int64).T))
