"""Window rules written in Python, for calendars that cannot be expressed with Columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.times import floor_to
from tideline.functions.windows import CustomWindows, filter_timed_rows
from tideline.runtime.scratch import materialize
from tideline.runtime.session import ship_package

# Maximum number of pane-to-window lookup rows to broadcast. Larger lookups use a shuffle join.
MAX_BROADCAST_WINDOWS = 500_000

_ROWS_PER_BATCH = 10_000
_PANE = "_coded_pane"


@dataclass(frozen=True)
class CodedWindows(CustomWindows):
    """Windows defined by a function from a timestamp to zero or more ``(start_ms, end_ms, *labels)``.

    Every bound must be a multiple of ``pane_ms``, so all timestamps in a pane share the same
    windows. The function runs on the executors, once per non-empty pane, to build a lookup table.
    Events are joined to that table without passing through Python. Labels must be strings, and
    duplicate windows are removed. A window that is not pane-aligned or does not contain its input
    timestamp raises an error.
    """

    rule: Callable[[int], Iterable[tuple]] = field(repr=False)
    _answers: DataFrame | None = field(default=None, repr=False, compare=False)

    def prepared_for(self, rows: DataFrame) -> CodedWindows:
        """Precompute the pane-to-window lookup, reusable for any data within the panes of ``rows``."""
        if self._answers is not None:
            return self
        ship_package(rows.sparkSession)
        panes_df = (
            filter_timed_rows(rows)
            .select(floor_to(EVENT_TIME, self.pane_ms))
            .distinct()
        )
        lookup_df = panes_df.mapInArrow(self._answer, from_arrow_schema(self._schema()))
        lookup_df, row_count = materialize(lookup_df, "pane-windows")
        can_broadcast = row_count <= MAX_BROADCAST_WINDOWS
        return replace(
            self, _answers=F.broadcast(lookup_df) if can_broadcast else lookup_df
        )

    def assign(self, rows: DataFrame, keep_untimed: bool = False) -> DataFrame:
        """Return one row per event and window. ``keep_untimed`` retains null event times."""
        with_pane_df = rows.drop(WINDOW_START, WINDOW_END).withColumn(
            _PANE, floor_to(EVENT_TIME, self.pane_ms)
        )
        windowed_df = with_pane_df.join(
            self.prepared_for(rows)._answers, _PANE, "left"
        ).drop(_PANE)
        return windowed_df.where(
            F.col(WINDOW_END).isNotNull() | (F.col(EVENT_TIME).isNull() & keep_untimed)
        )

    def _schema(self) -> pa.Schema:
        time_fields = [(name, pa.int64()) for name in (_PANE, WINDOW_START, WINDOW_END)]
        return pa.schema(time_fields + [(label, pa.string()) for label in self.labels])

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        panes = (pane for batch in batches for pane in batch[0].to_pylist())
        rows = (
            (pane, *window) for pane in panes for window in self._checked_windows(pane)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(self._schema()))
            )

    def _checked_windows(self, time_ms: int) -> Iterator[tuple]:
        for window in dict.fromkeys(map(tuple, self.rule(time_ms))):
            start_ms, end_ms, *_ = window
            if not start_ms <= time_ms < end_ms:
                raise ValueError(
                    f"{self.name} gave {window}, which does not hold {time_ms}"
                )
            if start_ms % self.pane_ms or end_ms % self.pane_ms:
                raise ValueError(
                    f"{self.name} gave {window}, off its panes of {self.pane_ms} ms"
                )
            yield window
