"""Merge several logs, such as the partitions of a topic, into one deterministic arrival order.

A row's *timestamp* is the running maximum of the arrival time in its log, including that row, so
it never decreases within a log. The feed is ordered by timestamp, log name and offset. This order
depends only on the contents of the logs, not on how they are batched or delivered.

A log's undelivered rows sort after its last row before the first offset gap. A row's position is
therefore final once it sorts no later than the earliest of those last rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import SEQ
from tideline.functions.times import floor_div, long
from tideline.operators.ranges import range_count
from tideline.operators.running import (
    Frame,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tideline.runtime.scratch import create_dataframe_from_records, materialize

# Limits the metadata that is collected, broadcast and saved: a few numbers per log.
MAX_LOGS = 100_000

# Keep ranges small: logs are sorted with all their columns, and a task holds its range twice.
ROWS_PER_RANGE = 500_000

_TIMESTAMP = "_stamp"
_NEXT_OFFSET = "_next_offset"
_GAP = "_gap"

# Offsets are tracked in blocks starting at the log's cursor, with one BIGINT bitmap per block.
_OFFSETS_PER_BLOCK = 64
_BLOCK = "_block"
_LAST_SORTED = "_last_sorted"


def log_range_count(df: DataFrame, n_rows: int) -> int:
    """Return the number of range partitions to use when sorting log rows."""
    return max(range_count(df, n_rows), math.ceil(n_rows / ROWS_PER_RANGE))


class MissingOffset(ValueError):
    """Raised when the input ends while a log still has an offset gap."""


class LogCursor(NamedTuple):
    """A log's next offset to consume and the timestamp of its last consumed row."""

    next_offset: int = 0
    stamp: int | None = None


class SequencingResult(NamedTuple):
    """The rows assigned a ``seq``, the rows still pending, and each log's updated cursor."""

    released: DataFrame
    held: DataFrame
    cursors: dict[str, LogCursor]


@dataclass(frozen=True)
class Logs:
    """The logs of a feed and the columns that identify a row's position in them.

    Attributes:
        names: all log names. They must be declared, since a log with no rows yet may sort first.
        log: the string column that names a row's log.
        offset: the row's zero-based, contiguous offset in its log.
        arrival: the time at which the log received the row.
    """

    names: Sequence[str]
    log: str
    offset: str
    arrival: str

    def __post_init__(self):
        if isinstance(self.names, str) or len(self.names) > MAX_LOGS:
            raise ValueError(f"names must be a list of at most {MAX_LOGS} logs")

    def sequence(
        self,
        df: DataFrame,
        cursors: Mapping[str, LogCursor] | None = None,
        final: bool = True,
    ) -> SequencingResult:
        """Assign 1-based sequence numbers to rows whose position is final. Triggers Spark jobs.

        To resume, pass the ``held`` rows together with the next batch, and the cursors. Rows with
        the same log and offset must be identical and are deduplicated. ``final`` marks the end of
        input: all rows are released and a gap raises :class:`MissingOffset`. A row from an
        undeclared log, or without a valid offset or arrival time, raises ``ValueError``.

        The input is scanned several times, so materialize it first if it is expensive to compute.
        """
        cursors = {
            name: LogCursor(*(cursors or {}).get(name, ())) for name in self.names
        }
        n_rows, last_sorted = self._survey(self._unreleased(df, cursors, {}))
        unreleased = self._unreleased(df, cursors, last_sorted)
        block = floor_div(self._ahead(), _OFFSETS_PER_BLOCK)
        is_deferred = F.coalesce(block > F.col(_LAST_SORTED), F.lit(False))
        timestamped = self._stamped(
            unreleased.filter(~is_deferred).drop(_LAST_SORTED), n_rows
        )
        new_cursors, gaps = self._advanced(cursors, timestamped)
        end_cursors = new_cursors | gaps
        if final:
            is_ready = F.lit(True)
            if gaps or last_sorted:
                name = min([*gaps, *last_sorted])
                raise MissingOffset(
                    f"offset {end_cursors[name].next_offset} of {name!r} never came"
                )
        else:
            is_ready = self._no_later_than_all(end_cursors)
            new_cursors, _ = self._advanced(cursors, timestamped.filter(is_ready))

        n_before, n_after = (
            sum(c.next_offset for c in by_log.values())
            for by_log in (cursors, new_cursors)
        )
        order_by = [_TIMESTAMP, self.log, self.offset]
        seq_agg = {SEQ: running_sum(long(1), Frame.THROUGH)}
        ready = timestamped.filter(is_ready).drop(_GAP)
        n_ready = n_after - n_before
        numbered = with_running_aggregates(
            ready, order_by, seq_agg, (), n_ready, log_range_count(ready, n_ready)
        )
        released = numbered.withColumn(SEQ, F.col(SEQ) + n_before).drop(_TIMESTAMP)
        pending = timestamped.filter(~is_ready).select(df.columns)
        if last_sorted:
            pending = pending.union(unreleased.filter(is_deferred).select(df.columns))
        return SequencingResult(released, pending, new_cursors)

    def _unreleased(
        self,
        df: DataFrame,
        cursors: Mapping[str, LogCursor],
        last_sorted: Mapping[str, int],
    ) -> DataFrame:
        """Join per-log metadata and drop already released rows. Invalid rows are kept."""
        metadata_cols = (_NEXT_OFFSET, _TIMESTAMP, _LAST_SORTED)
        records = [
            {
                self.log: name,
                **dict(zip(metadata_cols, (*cursor, last_sorted.get(name)))),
            }
            for name, cursor in cursors.items()
        ]
        schema = ", ".join(
            [f"{self.log} string", *(f"{column} bigint" for column in metadata_cols)]
        )
        metadata = F.broadcast(
            create_dataframe_from_records(df.sparkSession, records, schema)
        )
        is_new = self._is_invalid() | (F.col(self.offset) >= F.col(_NEXT_OFFSET))
        return (
            df.join(metadata, self.log, "left")
            .select(*df.columns, *metadata_cols)
            .filter(is_new)
        )

    def _survey(self, df: DataFrame) -> tuple[int, dict[str, int]]:
        """Validate and count the rows, and find the last block that needs sorting in each log.

        Only logs with rows beyond that block are listed. Those rows follow a gap and have no
        duplicates, so they can be deferred without sorting.
        """
        bit = F.call_function(
            "shiftleft", long(1), (self._ahead() % _OFFSETS_PER_BLOCK).cast("int")
        )
        counts = {
            "_n_rows": F.count("*"),
            "_n_offsets": F.bit_count(F.bit_or(bit)),
            "_n_invalid": F.count_if(self._is_invalid()),
        }
        n_rows, n_offsets, n_invalid, block, candidate = map(
            F.col, (*counts, _BLOCK, "_at")
        )
        first_gap = F.min(F.when(n_offsets < _OFFSETS_PER_BLOCK, candidate))
        last_sorted = F.greatest(
            first_gap, F.max(F.when(n_rows > n_offsets, candidate))
        )
        log_stats = (
            df.groupBy(
                self.log, floor_div(self._ahead(), _OFFSETS_PER_BLOCK).alias(_BLOCK)
            )
            .agg(*(count.alias(name) for name, count in counts.items()))
            # The first empty block is either block 0 or directly follows a non-empty block.
            .withColumn(
                "_at", F.explode(F.array_distinct(F.array(long(0), block, block + 1)))
            )
            .groupBy(self.log, candidate)
            .agg(
                *(
                    F.sum(F.when(candidate == block, F.col(n)).otherwise(0)).alias(n)
                    for n in counts
                )
            )
            .groupBy(self.log)
            .agg(last_sorted, F.max(candidate) - 1, F.sum(n_rows), F.sum(n_invalid))
            .collect()
        )
        if any(invalid_count for *_, invalid_count in log_stats):
            invalid_row = (
                df.filter(self._is_invalid())
                .select(self.log, self.offset, self.arrival)
                .first()
            )
            raise ValueError(
                f"a row needs a declared log, an offset and an arrival time: {invalid_row}"
            )
        sort_cutoffs = {
            name: cutoff
            for name, cutoff, last_block, *_ in log_stats
            if cutoff < last_block
        }
        return sum(row_count for *_, row_count, _ in log_stats), sort_cutoffs

    def _stamped(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Deduplicate rows, compute timestamps and detect gaps in one sort, then materialize.

        For a row directly after a gap, ``_GAP`` holds the cursor before that gap. Timestamps after
        a gap may still increase.
        """
        running_aggs = {
            "_previous": running_max(self.offset),
            "_latest": running_max(self.arrival),
        }
        n_ranges = log_range_count(df, max_rows)
        df = with_running_aggregates(
            df, [self.offset], running_aggs, [self.log], max_rows, n_ranges
        )
        offset = F.col(self.offset)
        expected = F.coalesce(F.col("_previous") + 1, _NEXT_OFFSET)
        prev_timestamp = F.greatest(_TIMESTAMP, "_latest")
        cursor = F.struct(
            expected.alias(_NEXT_OFFSET), prev_timestamp.alias(_TIMESTAMP)
        )
        timestamped = df.filter(offset >= expected).withColumns(
            {
                _GAP: F.when(offset > expected, cursor),
                _TIMESTAMP: F.greatest(prev_timestamp, self.arrival),
            }
        )
        return materialize(
            timestamped.drop(_NEXT_OFFSET, *running_aggs), "stamped"
        ).rows

    def _advanced(
        self, cursors: Mapping[str, LogCursor], consumed: DataFrame
    ) -> tuple[dict[str, LogCursor], dict[str, LogCursor]]:
        """Return the cursors after ``consumed``, and those before each log's first gap, if any."""
        # Aggregate each field separately, since Spark would sort the rows to find the minimum struct.
        missing_offset = F.col(_GAP)[_NEXT_OFFSET]
        first_gap = F.min(missing_offset), F.min_by(
            F.col(_GAP)[_TIMESTAMP], missing_offset
        )
        log_stats = consumed.groupBy(self.log).agg(
            F.max(self.offset), F.max(_TIMESTAMP), *first_gap
        )
        new_cursors, gaps = dict(cursors), {}
        for name, offset, timestamp, *gap in log_stats.collect():
            new_cursors[name] = LogCursor(offset + 1, timestamp)
            if gap[0] is not None:
                gaps[name] = LogCursor(*gap)
        return new_cursors, gaps

    def _no_later_than_all(self, end_cursors: Mapping[str, LogCursor]) -> Column:
        if not end_cursors or any(
            cursor.stamp is None for cursor in end_cursors.values()
        ):
            return F.lit(False)
        # Python compares code points and Spark compares UTF-8 bytes; both give the same order.
        timestamp, name = min(
            (cursor.stamp, name) for name, cursor in end_cursors.items()
        )
        log, offset = F.col(self.log), F.col(self.offset)
        tie_break = (log < name) | (
            (log == name) & (offset < end_cursors[name].next_offset)
        )
        return (F.col(_TIMESTAMP) < timestamp) | (
            (F.col(_TIMESTAMP) == timestamp) & tie_break
        )

    def _ahead(self) -> Column:
        return F.when(self._is_invalid(), 0).otherwise(
            F.col(self.offset) - F.col(_NEXT_OFFSET)
        )

    def _is_invalid(self) -> Column:
        null_checks = (
            F.col(name).isNull() for name in (_NEXT_OFFSET, self.offset, self.arrival)
        )
        return F.greatest(*null_checks, F.col(self.offset) < 0)
