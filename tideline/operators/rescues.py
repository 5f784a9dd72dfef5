"""Chained rescues: late events that join a session only because others extended its start backward.

An event joins if the session starts before the event's interval ends. Whether earlier arrivals
have extended it that far is monotonic in the initial start: each event has a *limit*, and joins
if and only if the session started before it. Limits are computed once, in parallel, over bounded
ranges of the arrival order (queues). Chaining the ranges takes one comparison per distinct limit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, SEQ, WINDOW_START
from tideline.functions.times import LONG_MAX
from tideline.operators.joins import join_on_keys
from tideline.operators.processors import Chunk, Processor, process
from tideline.operators.ranges import RANGE, Ranges
from tideline.runtime.scratch import materialize

# The session's start time before any rescued event extends it.
ORIGIN = "_origin"

# Approximate number of candidate events per arrival-order range, which bounds the queue length.
QUEUE_ROWS = 250_000

_LIMIT = "_limit"
_ENTRY = "_entry"


def find_chained_rescues(
    events: DataFrame, n_events: int, session: Sequence[str]
) -> DataFrame:
    """Return the ``seq`` of rescued events, including all that end before their session's ``ORIGIN``.

    Only sessions that a direct rescue extends far enough to overlap another event are processed.
    """
    extending = events.filter(F.col(WINDOW_START) < F.col(ORIGIN)).select(
        *session, ORIGIN, SEQ, WINDOW_START, WINDOW_END
    )
    is_direct = F.col(WINDOW_END) > F.col(ORIGIN)
    can_chain = F.min(F.when(is_direct, F.col(WINDOW_START))) < F.max(
        F.when(~is_direct, F.col(WINDOW_END))
    )
    session_flags = extending.groupBy(*session).agg(can_chain.alias("_open"))
    candidates = join_on_keys(
        extending, session_flags.filter("_open"), session, "left_semi"
    )
    if n_events >= QUEUE_ROWS:
        candidates, n_events = materialize(candidates, "doubtful")

    session = [*session, ORIGIN]
    range_keys = [*session, RANGE]
    partitioner = Ranges.sample(
        candidates, [SEQ], (), n_events // QUEUE_ROWS + 1, n_events
    )
    limits = process(partitioner.number(candidates), range_keys, _RescueLimits())
    if partitioner.cuts:
        limits = materialize(limits, "limits").rows
        min_starts = limits.groupBy(*range_keys, _LIMIT).agg(
            F.min(WINDOW_START).alias(WINDOW_START)
        )
        limits = join_on_keys(
            limits, process(min_starts, session, _QueueEntryPoints()), range_keys
        )
    else:
        limits = limits.withColumn(_ENTRY, F.col(ORIGIN))
    return materialize(
        limits.filter(F.col(_ENTRY) < F.col(_LIMIT)).select(SEQ), "rescued"
    ).rows


class _RescueLimits(Processor):
    """Computes each event's limit.

    The limit is the maximum of the event's end and the limits of earlier arrivals that start
    before that end.
    """

    inputs = (SEQ, WINDOW_START, WINDOW_END)
    output = f"{SEQ} bigint, {WINDOW_START} bigint, {_LIMIT} bigint"

    def start(self, carry_in: Mapping[str, Any]) -> None:
        # Pareto frontier of events by earliest start and highest limit. Both lists are ascending.
        self._starts: list[int] = []
        self._limits: list[int] = []

    def on_events(self, events: Chunk) -> Iterator[Chunk]:
        limits = map(
            self._add, events[WINDOW_START].tolist(), events[WINDOW_END].tolist()
        )
        yield {
            SEQ: events[SEQ],
            WINDOW_START: events[WINDOW_START],
            _LIMIT: np.fromiter(limits, np.int64),
        }

    def _add(self, start: int, end: int) -> int:
        starts, limits = self._starts, self._limits
        n_before_end = bisect_left(starts, end)
        n_up_to_start = bisect_right(starts, start)
        limit = max(end, limits[n_before_end - 1]) if n_before_end else end
        if not n_up_to_start or limits[n_up_to_start - 1] < limit:
            dominated = slice(bisect_left(starts, start), bisect_right(limits, limit))
            starts[dominated], limits[dominated] = [start], [limit]
        return limit


class _QueueEntryPoints(Processor):
    """Computes the session's start time at the beginning of each arrival-order range."""

    inputs = (RANGE, ORIGIN, WINDOW_START, _LIMIT)
    order_by = (RANGE,)
    output = f"{RANGE} int, {_ENTRY} bigint"

    def start(self, carry_in: Mapping[str, Any]) -> None:
        self._queue, self._entry, self._reached = None, LONG_MAX, LONG_MAX

    def on_events(self, events: Chunk) -> Iterator[Chunk]:
        range_ids, first_indices = np.unique(events[RANGE], return_index=True)
        split_columns = (
            np.split(events[name], first_indices[1:]) for name in (WINDOW_START, _LIMIT)
        )
        for range_id, starts, limits in zip(range_ids, *split_columns):
            if range_id != self._queue:
                self._queue, self._entry = range_id, min(
                    self._reached, events[ORIGIN][0]
                )
                yield {RANGE: np.array([range_id]), _ENTRY: np.array([self._entry])}
            self._reached = starts[limits > self._entry].min(initial=self._reached)
