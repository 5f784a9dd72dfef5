"""Per-key totals over count-based windows, in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, SEQ
from tideline.functions.times import long
from tideline.functions.windows import require_at_least
from tideline.operators.processors import Chunk, Processor, split_by_range
from tideline.operators.running import running_sum


class CountBatcher(Processor):
    """Emit a batch for every ``size`` events, and any remaining partial batch on flush.

    ``total`` is the sum of a batch's non-null values, or null if there are none.
    """

    output = (
        "batch_no bigint, n bigint, first_seq bigint, last_seq bigint, total double, "
        "closed_by string"
    )

    def __init__(self, value: str, size: int):
        require_at_least(1, size=size)
        self.inputs = (SEQ, value)
        self._value, self._size = value, size

    def start(self, carry_in: Mapping[str, Any]) -> None:
        self._n_emitted = carry_in.get("n_before", 0)
        self._seqs, self._values = np.empty(0, np.int64), np.empty(0)

    def on_events(self, events: Chunk) -> Iterator[Chunk]:
        self._seqs = np.concatenate([self._seqs, events[SEQ]])
        self._values = np.concatenate([self._values, events[self._value]])
        n_complete = len(self._seqs) - (self._n_emitted + len(self._seqs)) % self._size
        return self._emit(n_complete, "count")

    def on_watermark(self, watermark_ms: int) -> tuple[()]:
        """Emit nothing: the watermark never closes a partial batch."""
        return ()

    def flush(self) -> Iterator[Chunk]:
        return self._emit(len(self._seqs), "flush")

    def split(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        return split_by_range(events, keys, [SEQ], {"n_before": running_sum(long(1))})

    def combine(self, output: DataFrame, keys: Sequence[str]) -> DataFrame:
        is_complete = F.bool_or(F.col(CLOSED_BY) == "count")
        return output.groupBy(*keys, "batch_no").agg(
            F.sum("n").alias("n"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("total").alias("total"),
            F.when(is_complete, "count").otherwise("flush").alias(CLOSED_BY),
        )

    def _emit(self, n_events: int, reason: str) -> Iterator[Chunk]:
        """Remove the oldest ``n_events`` from the buffer and emit their per-batch aggregates."""
        if n_events <= 0:
            return
        seqs, self._seqs = self._seqs[:n_events], self._seqs[n_events:]
        values, self._values = self._values[:n_events], self._values[n_events:]
        n_full_batches, batch_offset = divmod(self._n_emitted, self._size)
        self._n_emitted += n_events
        starts = np.arange(-batch_offset, n_events, self._size).clip(0)
        ends = np.append(starts[1:], n_events)
        has_value = ~np.isnan(values)
        totals = np.add.reduceat(np.where(has_value, values, 0.0), starts)
        yield {
            "batch_no": n_full_batches + 1 + np.arange(len(starts)),
            "n": ends - starts,
            "first_seq": seqs[starts],
            "last_seq": seqs[ends - 1],
            "total": np.where(
                np.logical_or.reduceat(has_value, starts), totals, np.nan
            ),
            CLOSED_BY: np.full(len(starts), reason),
        }
