"""Sessions that end after an inactivity gap or at a maximum duration, whichever comes first.

Each session's start depends on the previous session's start, so a key with no inactivity gaps has
no natural partition boundary. Hot keys are instead parallelized in three steps:

1. For each time block, build a transition table that maps every event that could start its first
   new session to the resulting start of its last session.
2. Scan these small tables in block order to resolve each block's initial state.
3. Process the blocks in parallel from those initial states.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import EVENT_TIME
from tideline.functions.times import LONG_MAX, LONG_MIN, floor_to, long
from tideline.functions.windows import require_at_least, filter_timed_rows
from tideline.operators.joins import join_on_keys
from tideline.operators.processors import CARRY_IN, SEGMENT, Chunk, Processor, process
from tideline.operators.ranges import Ranges
from tideline.runtime.scratch import materialize

# Block length as a multiple of the maximum session duration. A task buffers one block's distinct
# timestamps.
BLOCK_SESSIONS = 8

# Columns summed per session: event count, non-null value count and value total.
_SUM_COLUMNS = ("n", "n_values", "total")


class CappedSessionizer(Processor):
    """Sessionize events with an inactivity gap and a maximum session duration.

    An event starts a new session if it is at least ``gap_ms`` after the previous event or at least
    ``cap_ms`` after the start of the current session.

    ``total`` is the sum of a session's non-null integer values, or null if there are none.
    """

    inputs = (EVENT_TIME, *_SUM_COLUMNS)
    order_by = (EVENT_TIME,)
    output = "first_ms bigint, last_ms bigint, n bigint, n_values bigint, total bigint"

    def __init__(self, value: str, gap_ms: int, cap_ms: int):
        require_at_least(1, gap_ms=gap_ms, cap_ms=cap_ms)
        self._value = value
        self._gap_ms = gap_ms
        self._cap_ms = cap_ms

    def start(self, carry_in: Mapping[str, Any]) -> None:
        self._first_ms = carry_in.get("first_ms", LONG_MIN)
        self._last_ms = carry_in.get("last_ms", LONG_MIN)
        self._sums = np.zeros(len(_SUM_COLUMNS), np.int64)

    def on_events(self, events: Chunk) -> Iterator[Chunk]:
        times = events[EVENT_TIME]
        partial_sums = np.column_stack([events[name] for name in _SUM_COLUMNS])
        next_starts = _next_session_indices(
            np.append(self._last_ms, times), self._first_ms, *self._limits
        )
        sessions = []
        start, end = 0, next_starts[0] - 1
        while True:
            if end > start:
                self._last_ms = times[end - 1]
                self._sums = self._sums + partial_sums[start:end].sum(axis=0)
            if end == len(times):
                return self._emit(sessions)
            sessions.append(self._close())
            self._first_ms = times[end]
            start, end = end, next_starts[end + 1] - 1

    def on_watermark(self, watermark_ms: int) -> Iterator[Chunk]:
        return self._emit([self._close()] if self._due_ms() <= watermark_ms else [])

    def flush(self) -> Iterator[Chunk]:
        return self._emit([self._close()])

    def _due_ms(self) -> int:
        """Return the time at which the open session expires if no further event extends it."""
        expiry_ms = min(self._last_ms + self._gap_ms, self._first_ms + self._cap_ms)
        return int(expiry_ms) if self._sums[0] else LONG_MAX

    def prepare(self, events: DataFrame) -> DataFrame:
        value = F.col(self._value)
        return filter_timed_rows(events).withColumns(
            {
                "n": long(1),
                "n_values": long(value.isNotNull()),
                "total": F.zeroifnull(value),
            }
        )

    def split(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate to one row per key and millisecond, and split hot keys into time blocks."""
        sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        aggregated, n_rows = materialize(
            events.groupBy(*keys, EVENT_TIME).agg(*sums), "moments"
        )
        is_hot_key = Ranges.sample(
            aggregated, [EVENT_TIME], keys, n_rows=n_rows
        ).is_split()
        block = floor_to(EVENT_TIME, self._cap_ms * BLOCK_SESSIONS)
        blocks = aggregated.withColumn("block", F.when(is_hot_key, block))
        block_keys = [*keys, "block"]
        transitions = process(
            blocks.filter(is_hot_key),
            block_keys,
            _BlockTransitionBuilder(*self._limits),
        )
        initial_states = materialize(
            process(transitions, keys, _BlockStartResolver(*self._limits)), "entries"
        ).rows
        carry_in = initial_states.select(
            *block_keys, F.struct("first_ms", "last_ms").alias(CARRY_IN)
        )
        return join_on_keys(blocks, carry_in, block_keys, "left").withColumnRenamed(
            "block", SEGMENT
        )

    def combine(self, output: DataFrame, keys: Sequence[str]) -> DataFrame:
        return output.groupBy(*keys, "first_ms").agg(
            F.max("last_ms").alias("last_ms"),
            F.sum("n").alias("n"),
            F.when(F.sum("n_values") > 0, F.sum("total")).alias("total"),
        )

    @property
    def _limits(self) -> tuple[int, int]:
        return self._gap_ms, self._cap_ms

    def _close(self) -> list[int]:
        session = [self._first_ms, self._last_ms, *self._sums]
        self._sums = np.zeros(len(_SUM_COLUMNS), np.int64)
        return session

    def _emit(self, sessions: list[list[int]]) -> Iterator[Chunk]:
        """Emit sessions, skipping carry-in sessions that have no events in this segment."""
        if non_empty := [session for session in sessions if session[2]]:
            yield dict(
                zip(("first_ms", "last_ms", *_SUM_COLUMNS), np.array(non_empty).T)
            )


def _next_session_indices(
    times: np.ndarray, session_start_ms: int, gap_ms: int, cap_ms: int
) -> np.ndarray:
    """Return the next session's start index for a session starting at each sorted timestamp.

    The first timestamp represents a session that started at ``session_start_ms``. An index of
    ``len(times)`` means there is no next session.
    """
    gap_indices = np.append(
        np.flatnonzero(times[1:] >= times[:-1] + gap_ms) + 1, len(times)
    )
    next_gap = np.repeat(gap_indices, np.diff(gap_indices, prepend=0))
    return np.minimum(
        np.searchsorted(times, np.append(session_start_ms, times[1:]) + cap_ms),
        next_gap,
    )


class _BlockTransitionBuilder(Processor):
    """Build the transition table for one time block.

    If the carry-in session reaches its maximum duration at or before ``entry_ms``, the block's
    last session starts at ``exit_ms``. Adjacent entries often have the same ``exit_ms`` and are
    then merged into one row. An ``exit_ms`` of ``LONG_MIN`` means that the carry-in session spans
    the entire block.
    """

    inputs = order_by = (EVENT_TIME,)
    output = "entry_ms bigint, exit_ms bigint, earliest_ms bigint, latest_ms bigint"

    def __init__(self, gap_ms: int, cap_ms: int):
        self._gap_ms, self._cap_ms = gap_ms, cap_ms

    def start(self, carry_in: Mapping[str, Any]) -> None:
        self._chunks = []

    def on_events(self, events: Chunk) -> tuple[()]:
        self._chunks.append(events[EVENT_TIME])
        return ()

    def flush(self) -> Iterator[Chunk]:
        times = np.concatenate(self._chunks)
        next_starts = _next_session_indices(times, times[0], self._gap_ms, self._cap_ms)
        # The carry-in session started before the first event, so it ends no later than a session
        # starting at that event would.
        max_entry_index = next_starts[0]
        exit_indices = np.arange(min(max_entry_index + 1, len(times)))
        while (has_next := next_starts[exit_indices] < len(times)).any():
            exit_indices[has_next] = next_starts[exit_indices[has_next]]
        entry_ms = np.append(times[:max_entry_index], LONG_MAX)
        exit_ms = np.append(times[exit_indices], LONG_MIN)[: len(entry_ms)]
        is_last_for_exit = np.append(exit_ms[:-1] != exit_ms[1:], True)
        n_rows = np.count_nonzero(is_last_for_exit)
        yield {
            "entry_ms": entry_ms[is_last_for_exit],
            "exit_ms": exit_ms[is_last_for_exit],
            "earliest_ms": np.full(n_rows, times[0]),
            "latest_ms": np.full(n_rows, times[-1]),
        }


class _BlockStartResolver(Processor):
    """Scan a key's transition tables and emit the session open at the start of each block."""

    inputs = ("block", "entry_ms", "exit_ms", "earliest_ms", "latest_ms")
    order_by = ("block", "entry_ms")
    output = "block bigint, first_ms bigint, last_ms bigint"

    def __init__(self, gap_ms: int, cap_ms: int):
        self._gap_ms, self._cap_ms = gap_ms, cap_ms

    def start(self, carry_in: Mapping[str, Any]) -> None:
        self._first_ms = self._last_ms = LONG_MIN

    def on_events(self, events: Chunk) -> Iterator[Chunk]:
        initial_states = []
        for row in zip(*(events[name].tolist() for name in self.inputs)):
            block, entry_ms, exit_ms, earliest_ms, latest_ms = row
            has_gap = earliest_ms >= self._last_ms + self._gap_ms
            if latest_ms > self._last_ms and (
                has_gap or entry_ms >= self._first_ms + self._cap_ms
            ):
                initial_states.append((block, self._first_ms, self._last_ms))
                self._first_ms, self._last_ms = max(self._first_ms, exit_ms), latest_ms
        if initial_states:
            yield dict(
                zip(("block", "first_ms", "last_ms"), np.array(initial_states).T)
            )
