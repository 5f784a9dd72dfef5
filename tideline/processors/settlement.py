"""Buffer each event, merge corrections with the same id, and emit the result at a deadline."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, WINDOW_END, IS_LATE, SEQ, EVENT_TIME, WM_BEFORE
from tideline.functions.times import LONG_MAX, LONG_MIN, long
from tideline.functions.windows import require_at_least
from tideline.operators.processors import Chunk, HoldingProcessor

LANE_COL = "lane"

_ID_COL = "_id"
_NULL_ID_COL = "_anonymous"
_VALUE_SEQ_COL = "_value_seq"


class SettlementProcessor(HoldingProcessor):
    """Merge events with the same id that arrive within a hold period.

    An event opens a hold until its event time plus ``hold_ms``, and later events with its id are
    merged into it. When the watermark reaches that deadline, ``window_end_ms``, the hold is emitted
    with its event count and last non-null value. An event is late if its id has no open hold and
    its own deadline has passed. Events with a null id are never merged.

    Most ids have a single event, so many ids are processed together. The key is ``LANE_COL``, one
    of ``n_lanes`` hash buckets, which co-locates each id's events and distributes null-id events.
    """

    def __init__(self, id_column: str, value: str, hold_ms: int, n_lanes: int):
        require_at_least(1, hold_ms=hold_ms, n_lanes=n_lanes)
        self._id_column = id_column
        self._value = value
        self._hold_ms = hold_ms
        self._n_lanes = n_lanes
        self.inputs = (
            SEQ,
            _ID_COL,
            _NULL_ID_COL,
            WINDOW_END,
            WM_BEFORE,
            "n",
            value,
            _VALUE_SEQ_COL,
        )
        self.output = (
            f"{IS_LATE} boolean, {SEQ} bigint, {id_column} bigint, n bigint, {value} double, "
            f"{WINDOW_END} bigint, {CLOSED_BY} string"
        )

    def start(self, carry_in: Mapping[str, Any]) -> None:
        self._holds: Chunk | None = None

    def on_events(self, events: Chunk) -> Iterator[Chunk]:
        if self._holds:
            events = {
                name: np.append(self._holds[name], events[name]) for name in self.inputs
            }
        rows = _select_rows(events, np.lexsort((events[_ID_COL], events[_NULL_ID_COL])))
        starts, ends = _find_hold_boundaries(rows)

        row_indices = np.arange(len(rows[SEQ]))
        cumulative_counts = np.append(0, np.cumsum(rows["n"]))
        recency_order = np.lexsort((rows[_VALUE_SEQ_COL], ~np.isnan(rows[self._value])))
        recency_ranks = np.append(np.argsort(recency_order), 0)
        bounds = np.column_stack((starts, ends))
        latest_indices = recency_order[
            np.maximum.reduceat(recency_ranks, bounds.ravel())[::2]
        ]
        self._holds = _select_rows(rows, starts) | {
            WM_BEFORE: np.full(len(starts), LONG_MIN),
            "n": cumulative_counts[ends] - cumulative_counts[starts],
            self._value: rows[self._value][latest_indices],
            _VALUE_SEQ_COL: rows[_VALUE_SEQ_COL][latest_indices],
        }
        is_late = np.searchsorted(starts, row_indices, "right") == np.searchsorted(
            ends, row_indices, "right"
        )
        yield self._report(_select_rows(rows, is_late), None)

    def on_watermark(self, watermark_ms: int) -> Iterator[Chunk]:
        is_due = self._holds[WINDOW_END] <= watermark_ms
        settled, self._holds = _select_rows(self._holds, is_due), _select_rows(
            self._holds, ~is_due
        )
        yield self._report(settled, "watermark")

    def next_deadline(self) -> int:
        return self._holds[WINDOW_END].min(initial=LONG_MAX)

    def flush(self) -> Iterator[Chunk]:
        yield self._report(self._holds, "flush")

    def held(self) -> Iterator[Chunk]:
        yield self._holds

    def prepare(self, events: DataFrame) -> DataFrame:
        effective_id = F.coalesce(self._id_column, SEQ)
        return events.withColumns(
            {
                LANE_COL: F.pmod(F.xxhash64(effective_id), F.lit(self._n_lanes)),
                _ID_COL: effective_id,
                _NULL_ID_COL: F.col(self._id_column).isNull(),
                WINDOW_END: F.col(EVENT_TIME) + self._hold_ms,
                "n": long(1),
                _VALUE_SEQ_COL: F.col(SEQ),
            }
        )

    def split(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate on-time events with the same id and watermark, since they share a hold.

        This bounds a hot id's row count by the number of watermark updates, plus overdue events.
        """
        overdue_seq = F.when(F.col(WINDOW_END) <= F.col(WM_BEFORE), F.col(SEQ)).alias(
            "_overdue"
        )
        non_null_value_seq = F.when(
            F.col(self._value).isNotNull(), F.col(_VALUE_SEQ_COL)
        )
        return events.groupBy(*keys, _ID_COL, _NULL_ID_COL, WM_BEFORE, overdue_seq).agg(
            F.min(SEQ).alias(SEQ),
            F.min_by(WINDOW_END, SEQ).alias(WINDOW_END),
            F.sum("n").alias("n"),
            F.max_by(self._value, non_null_value_seq).alias(self._value),
            F.zeroifnull(F.max(non_null_value_seq)).alias(_VALUE_SEQ_COL),
        )

    def late(self, events: DataFrame, output: DataFrame) -> DataFrame:
        return events.join(output.filter(IS_LATE), SEQ, "left_semi").select(
            *events.columns
        )

    def _report(self, rows: Chunk, reason: str | None) -> Chunk:
        is_late = np.full(len(rows[SEQ]), reason is None)
        return {
            **rows,
            IS_LATE: is_late,
            self._id_column: np.ma.array(rows[_ID_COL], mask=rows[_NULL_ID_COL]),
            WINDOW_END: np.ma.array(rows[WINDOW_END], mask=is_late),
            CLOSED_BY: np.full(len(is_late), reason, object),
        }


def _select_rows(rows: Chunk, indexer: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values[indexer] for name, values in rows.items()}


def _find_hold_boundaries(rows: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return each hold's start and exclusive end index in rows sorted by id, then by arrival."""
    n_rows = len(rows[SEQ])
    is_new_id = np.append(
        True, (np.diff(rows[_ID_COL]) != 0) | np.diff(rows[_NULL_ID_COL])
    )
    group_ids = np.cumsum(is_new_id)
    watermarks = np.sort(rows[WM_BEFORE])

    def to_sort_key(times: np.ndarray) -> np.ndarray:
        return group_ids * (n_rows + 1) + np.searchsorted(watermarks, times)

    # A hold covers its id's rows up to the first row whose watermark has reached the hold's deadline.
    ends = np.searchsorted(to_sort_key(rows[WM_BEFORE]), to_sort_key(rows[WINDOW_END]))
    candidate_starts = np.append(
        np.flatnonzero(rows[WINDOW_END] > rows[WM_BEFORE]), n_rows
    )
    is_start = np.append(np.zeros(n_rows, bool), True)
    cursors = np.flatnonzero(is_new_id)
    while len(cursors):
        next_starts = candidate_starts[np.searchsorted(candidate_starts, cursors)]
        next_starts = next_starts[~is_start[next_starts]]
        is_start[next_starts], cursors = True, ends[next_starts]
    starts = np.flatnonzero(is_start[:n_rows])
    return starts, ends[starts]
