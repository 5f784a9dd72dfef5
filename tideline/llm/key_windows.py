"""Windows of neighbouring keys: row partitioning, candidate selection and window sizing.

A curve is partitioned into *segments*, which Spark sorts by key, queries and vectors together. A
task splits the sorted rows into *ranges* of a fixed number of vectors, and a query's *window* is
its own range plus the two adjacent ones. If ranges would not fit in memory, the vectors are
distributed across *lanes* (sub-partitions) and each query searches every lane.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.arrays import runs

# Approximate number of ranges per lane of a segment. Windows do not cross segment boundaries.
RANGES_PER_SEGMENT = 16

# Maximum number of vectors per range. A task keeps three ranges in memory.
MAX_RANGE_ROWS = 8192


class Places(NamedTuple):
    """Each point's rank per curve, in the sample (``positions``) and in all vectors (``ranks``)."""

    positions: np.ndarray
    ranks: np.ndarray


@dataclass(frozen=True)
class KeyWindows:
    """The layout of ``n_rows`` vectors along curves that were fitted on ``n_sampled`` of them."""

    n_rows: int
    n_sampled: int
    range_rows: int
    n_lanes: int = 1

    @property
    def n_stretches(self) -> int:
        n_segments = math.ceil(
            self.n_rows / (RANGES_PER_SEGMENT * self.range_rows * self.n_lanes)
        )
        return min(n_segments, self.n_sampled)

    @property
    def window_rows(self) -> int:
        """Maximum number of candidate vectors per query on one curve."""
        return 3 * self.range_rows * self.n_lanes

    def stretches(self, positions: np.ndarray) -> np.ndarray:
        return positions * self.n_stretches // self.n_sampled

    def recall(self, queries: Places, neighbours: Places) -> float:
        """Return the fraction of neighbours in their query's window on at least one curve."""
        span = self.range_rows * self.n_lanes
        in_window = np.abs(queries.ranks // span - neighbours.ranks // span) <= 1
        same_segment = self.stretches(queries.positions) == self.stretches(
            neighbours.positions
        )
        return (in_window & same_segment).any(axis=0).mean()

    def reaching(
        self, target_recall: float, queries: Places, neighbours: Places
    ) -> KeyWindows:
        """Return windows widened incrementally until recall reaches ``target_recall``."""
        windows = self
        while windows.recall(queries, neighbours) < target_recall:
            span = math.ceil(1.05 * windows.range_rows * windows.n_lanes)
            n_lanes = math.ceil(span / MAX_RANGE_ROWS)
            windows = KeyWindows(
                self.n_rows, self.n_sampled, math.ceil(span / n_lanes), n_lanes
            )
        return windows


def slide(
    batches: Iterable[pa.RecordBatch], range_rows: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each range's queries and the vectors in their window, buffering three ranges at a time.

    Rows must have ``cell``, ``vec_id`` and ``is_query``, and be grouped by cell in curve order.
    """
    for _, cell_batches in groupby(_split_by_cell(batches), itemgetter(0)):
        groups = groupby(
            _split_by_range(map(itemgetter(1), cell_batches), range_rows), itemgetter(0)
        )
        ranges = ([batch for _, batch in group] for _, group in groups)
        prev_range, current_range = [], next(ranges)
        for next_range in chain(ranges, [[]]):
            queries = pa.Table.from_batches(current_range)
            queries = queries.filter(queries["is_query"])
            window = pa.Table.from_batches(prev_range + current_range + next_range)
            window = window.filter(pc.invert(window["is_query"]))
            if len(queries) and len(window):
                yield queries, window
            prev_range = current_range
            current_range = next_range


def _split_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches by cell, dropping duplicates (always adjacent) so they cannot fill a window."""
    last_key = None
    for batch in batches:
        key_columns = [
            batch[name].to_numpy(False) for name in ("cell", "vec_id", "is_query")
        ]
        starts, _ = runs(*key_columns)
        batch = batch.take(
            starts[1:] if last_key == [column[0] for column in key_columns] else starts
        )
        last_key = [column[-1] for column in key_columns]
        cells = batch["cell"].to_numpy()
        for start, length in zip(*runs(cells)):
            yield cells[start], batch.slice(start, length)


def _split_by_range(
    batches: Iterable[pa.RecordBatch], range_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    vector_offset = 0
    for batch in batches:
        is_indexed = ~batch["is_query"].to_numpy(False)
        range_ids = (vector_offset + np.cumsum(is_indexed) - is_indexed) // range_rows
        vector_offset += is_indexed.sum()
        for start, length in zip(*runs(range_ids)):
            yield range_ids[start], batch.slice(start, length)
