"""Sort an out-of-order stream by event time, as far as its watermark allows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import IS_LATE, SEQ, EVENT_TIME, WM_BEFORE
from tideline.functions.times import LONG_MAX, LONG_MIN, long
from tideline.operators.processors import Chunk, HoldingProcessor, split_by_range
from tideline.operators.running import running_max, running_sum

# Positive only in summary state rows, where it counts the released events. The row's event time is
# that of the last event released.
_N_RELEASED = "n_released"


class ReorderBuffer(HoldingProcessor):
    """Buffer events until the watermark passes them, then release them by event time and ``seq``.

    An event that arrives behind the watermark is emitted immediately and flagged as late. On-time
    events get a 1-based ``release_no`` per key, ``pause_ms`` (the event-time gap since the
    previous release) and ``released_by``.
    """

    inputs = (SEQ, EVENT_TIME, WM_BEFORE, _N_RELEASED)
    output = (
        "seq bigint, event_ms bigint, is_late boolean, release_no bigint, pause_ms bigint, "
        "released_by string"
    )

    def start(self, carry_in: Mapping[str, Any]) -> None:
        self._n_carried = self._n_released = carry_in.get("n_before", 0)
        self._last_ms = carry_in.get("last_ms", LONG_MIN)
        self._seqs = self._times = np.empty(0, np.int64)

    def on_events(self, events: Chunk) -> Iterator[Chunk]:
        is_late = events[EVENT_TIME] < events[WM_BEFORE]
        is_summary = events[_N_RELEASED] > 0
        self._n_released += events[_N_RELEASED].sum()
        self._last_ms = events[EVENT_TIME][is_summary].max(initial=self._last_ms)
        self._seqs = np.concatenate([self._seqs, events[SEQ][~is_late & ~is_summary]])
        self._times = np.concatenate(
            [self._times, events[EVENT_TIME][~is_late & ~is_summary]]
        )
        if n_late := np.count_nonzero(is_late):
            nulls = dict.fromkeys(
                ("release_no", "pause_ms", "released_by"), np.full(n_late, None)
            )
            yield {
                SEQ: events[SEQ][is_late],
                EVENT_TIME: events[EVENT_TIME][is_late],
                IS_LATE: is_late[is_late],
                **nulls,
            }

    def on_watermark(self, watermark_ms: int) -> Iterator[Chunk]:
        return self._release(self._times < watermark_ms, "watermark")

    def next_deadline(self) -> int:
        return self._times.min(initial=LONG_MAX - 1) + 1

    def flush(self) -> Iterator[Chunk]:
        return self._release(np.ones(len(self._times), bool), "flush")

    def held(self) -> Iterator[Chunk]:
        rows = {
            SEQ: np.append(self._seqs, LONG_MIN),
            EVENT_TIME: np.append(self._times, self._last_ms),
            WM_BEFORE: np.full(len(self._seqs) + 1, LONG_MIN),
            _N_RELEASED: np.append(
                np.zeros_like(self._seqs), self._n_released - self._n_carried
            ),
        }
        n_rows = len(self._seqs) + (self._n_released > self._n_carried)
        yield {name: values[:n_rows] for name, values in rows.items()}

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.withColumn(_N_RELEASED, long(0))

    def late(self, events: DataFrame, output: DataFrame) -> DataFrame:
        return events.filter(F.col(EVENT_TIME) < F.col(WM_BEFORE))

    def split(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Range-partition in release order, so no buffered event crosses a partition boundary."""
        is_on_time = F.coalesce(F.col(EVENT_TIME) >= F.col(WM_BEFORE), F.lit(True))
        carry_in = {
            "n_before": running_sum(F.greatest(is_on_time.cast("long"), _N_RELEASED)),
            "last_ms": running_max(F.when(is_on_time, F.col(EVENT_TIME))),
        }
        return split_by_range(events, keys, [EVENT_TIME, SEQ], carry_in)

    def _release(self, is_due: np.ndarray, reason: str) -> Iterator[Chunk]:
        if not is_due.any():
            return
        # Events are buffered in arrival order, so a stable sort breaks timestamp ties by arrival.
        order = np.argsort(self._times[is_due], kind="stable")
        seqs = self._seqs[is_due][order]
        times = self._times[is_due][order]
        self._seqs, self._times = self._seqs[~is_due], self._times[~is_due]
        release_numbers = self._n_released + 1 + np.arange(len(times))
        gaps_ms = np.ma.array(
            np.diff(times, prepend=self._last_ms), mask=release_numbers == 1
        )
        self._n_released, self._last_ms = release_numbers[-1], times[-1]
        yield {
            SEQ: seqs,
            EVENT_TIME: times,
            IS_LATE: np.zeros(len(times), bool),
            "release_no": release_numbers,
            "pause_ms": gaps_ms,
            "released_by": np.full(len(times), reason, object),
        }
