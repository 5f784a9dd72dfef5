"""Bulk execution of keyed rules for streams whose batches have high key cardinality.

Spark's state store sends several pandas DataFrames per key to Python, which costs far more than
most rules do. Here state is stored as a changelog: each batch appends a row for every key with
events or a due timer, and the latest row per key is its current state. State rows and events are
sorted together and passed to the rules in Arrow batches that span many keys.
"""

from __future__ import annotations

import pickle
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tideline.columns import SEQ, EVENT_TIME
from tideline.functions.times import LONG_MAX, LONG_MIN, long
from tideline.functions.windows import require_at_least, filter_timed_rows
from tideline.plans.run import LATE, RESULTS, UNTIMED
from tideline.processors.keyed import Key, KeyedRules, fire_due_timers
from tideline.runtime.files import NewFolder
from tideline.sinks.commits import format_commit_folder
from tideline.streaming.keyed import KeyedRun, route_to_outputs
from tideline.streaming.start import start_with_state_metrics
from tideline.streaming.stateful import FLUSH

CHANGES_OUTPUT = "changes"

# Compact the changelog into a snapshot once idle keys force this many batches to be retained.
MAX_CHANGE_BATCHES = 16

_KEY_COL = "_key"
_EVENT_COL = "_event"
_IS_EVENT_COL = "_is_event"
_IS_LAST_COL = "_is_last"

# A changelog row has the commit number, the key's earliest timer and its state (null if deleted).
_POSITION_COL = "_place"
_DUE_MS_COL = "_due_ms"
_SAVED_STATE_COL = "_saved"
_CHANGE_SCHEMA = (
    f"{_POSITION_COL} bigint, {_DUE_MS_COL} bigint, {_SAVED_STATE_COL} binary"
)


class BulkKeyedRun(KeyedRun):
    """A :class:`KeyedRun` that invokes the same rule callbacks with far less per-key overhead.

    Timers fire at the end of the batch in which the watermark reaches them. Only keys with events
    or a due timer are processed and rewritten, but every batch scans the state of all keys, so this
    suits large batches. A key's events stream through a single task without being buffered.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        rules: KeyedRules,
        lateness_ms: int,
        folder: str,
    ):
        require_at_least(0, lateness_ms=lateness_ms)
        super().__init__(stream, keys, rules, lateness_ms, folder)
        self._keys = keys
        self._rules = rules
        self._lateness_ms = lateness_ms
        change_schema = StructType(
            [*stream.select(*keys).schema, *StructType.fromDDL(_CHANGE_SCHEMA)]
        )
        self._schema = (
            StructType(list(self._either))
            .add(CHANGES_OUTPUT, change_schema)
            .toNullable()
        )
        self._own_commits: dict[int, NewFolder] = {}

    @contextmanager
    def running(self) -> Iterator[StreamingQuery]:
        if self.flushed:
            raise ValueError("the run has been flushed and takes no more input")
        name = self._reports.query_name
        query = start_with_state_metrics(
            self._final_rows, self._commit, self.checkpoint.path, name
        )
        try:
            yield query
        finally:
            query.stop()

    def flush(self) -> None:
        if not self.flushed:
            self._advance(self._unpublished(), FLUSH)

    @property
    def watermark_ms(self) -> int | None:
        return self.journal.latest.get("watermark_ms")

    def _processed(
        self, stream: DataFrame, keys: Sequence[str], lateness_ms: int
    ) -> DataFrame:
        """Return the stream unchanged, since the rules run when each batch is written."""
        return stream

    def _held_after(self, batch_id: int) -> DataFrame:
        """Return no rows. Events are never buffered, so the flush is an empty batch."""
        return self._no_rows()

    def _unpacked(self, final_rows: DataFrame) -> DataFrame:
        return self._applied(
            final_rows, self.watermark_ms, Observation(), flushing=False
        )

    def _commit(self, rows: DataFrame, batch_id: int) -> None:
        if not self.journal.has(batch_id):
            self._advance(rows, batch_id)
        self._reports.add(
            batch_id, **self.journal.at(self.journal.number_of(batch_id))["report"]
        )

    def _advance(self, events: DataFrame, batch_id: int | str) -> None:
        """Atomically commit a batch's outputs, state changes and watermark."""
        start_time = time.monotonic()
        commit_number = self.journal.size
        flushing = batch_id == FLUSH
        n_read, n_with_seq, latest_ms = (
            filter_timed_rows(events)
            .agg(F.count("*"), F.count(SEQ), F.max(EVENT_TIME))
            .first()
        )
        if n_with_seq < n_read:
            raise ValueError(f"every event needs a {SEQ}")
        watermark_candidates = (
            self.watermark_ms,
            latest_ms - self._lateness_ms if n_read else None,
        )
        next_watermark_ms = max(
            (ms for ms in watermark_candidates if ms is not None), default=None
        )

        idle_metrics = Observation()
        change_metrics = Observation()
        rows = self._applied(events, next_watermark_ms, idle_metrics, flushing)
        rows = rows.observe(
            change_metrics,
            F.count(rows[CHANGES_OUTPUT][_SAVED_STATE_COL]).alias("n_updated"),
        )
        write_result = self.journal.write(route_to_outputs(rows))

        row_counts = {
            name: output["n_rows"] for name, output in write_result["outputs"].items()
        }
        n_updated, oldest_commit = (
            change_metrics.get["n_updated"],
            idle_metrics.get["oldest"],
        )
        n_state_rows = idle_metrics.get["n"] + n_updated
        n_removed = row_counts.pop(CHANGES_OUTPUT) - n_updated
        state_metrics = {
            "n_held": n_state_rows,
            "n_updated": n_updated,
            "n_removed": n_removed,
        }
        report = {
            "watermark_ms": self.watermark_ms,
            "n_read": n_read,
            "latest_ms": latest_ms,
            "n_dropped": 0,
            "n_emitted": sum(row_counts.values()),
            "n_held": n_state_rows,
            "duration_ms": round(1000 * (time.monotonic() - start_time)),
            "recovered": False,
            "operators": {CHANGES_OUTPUT: state_metrics},
        }
        oldest_commit = commit_number if oldest_commit is None else oldest_commit
        metadata = {
            "watermark_ms": next_watermark_ms,
            "oldest": oldest_commit,
            "report": report,
        }
        self.journal.commit(batch_id, **write_result, **metadata)
        self._own_commits[commit_number] = write_result["attempt"]
        for superseded in [
            number for number in self._own_commits if number < oldest_commit
        ]:
            self._own_commits.pop(superseded).remove_part(CHANGES_OUTPUT)

    def _applied(
        self,
        events: DataFrame,
        next_watermark_ms: int | None,
        idle_metrics: Observation,
        flushing: bool,
    ) -> DataFrame:
        """Apply the rules, giving one struct column per output. ``idle_metrics`` counts idle keys."""
        rows = filter_timed_rows(events).select(
            *self._keys,
            F.col(SEQ).alias(_POSITION_COL),
            long(None).alias(_DUE_MS_COL),
            F.lit(None).cast("binary").alias(_SAVED_STATE_COL),
            F.struct("*").alias(_EVENT_COL),
        )
        retained_commits = range(
            self.journal.latest.get("oldest", 0), self.journal.size
        )
        if retained_commits:
            folders = [
                f"{format_commit_folder(number)}/{CHANGES_OUTPUT}"
                for number in retained_commits
            ]
            changes = self.journal.read(
                folders, StructType([self._schema[CHANGES_OUTPUT]]).jsonValue()
            )
            rows = rows.unionByName(
                changes.select(f"{CHANGES_OUTPUT}.*"), allowMissingColumns=True
            )

        key_window = Window.partitionBy(*self._keys).orderBy(
            _IS_EVENT_COL, _POSITION_COL
        )
        rows = rows.withColumn(_IS_EVENT_COL, F.col(_EVENT_COL).isNotNull())
        rows = rows.withColumn("_event_follows", F.lead(_IS_EVENT_COL).over(key_window))
        is_last = F.col("_event_follows").isNull()
        has_state = F.col(_SAVED_STATE_COL).isNotNull()
        needs_processing = F.coalesce(
            F.col(_DUE_MS_COL) <= long(_clamp_to_long(next_watermark_ms)), F.lit(False)
        )
        if flushing or len(retained_commits) >= MAX_CHANGE_BATCHES:
            needs_processing = F.lit(True)
        idle_key_commit = F.when(
            has_state & is_last & ~needs_processing, F.col(_POSITION_COL)
        )
        active_rows = (
            rows.observe(
                idle_metrics,
                F.count(idle_key_commit).alias("n"),
                F.min(idle_key_commit).alias("oldest"),
            )
            .where(
                F.col(_IS_EVENT_COL)
                | (has_state & F.coalesce("_event_follows", needs_processing))
            )
            .select(
                F.struct(*self._keys).alias(_KEY_COL),
                _SAVED_STATE_COL,
                _EVENT_COL,
                is_last.alias(_IS_LAST_COL),
            )
        )
        schema = to_arrow_schema(self._schema)
        task = _WorkerTask(
            self._rules,
            schema,
            self.journal.size,
            self.watermark_ms,
            next_watermark_ms,
            flushing,
        )
        untimed = events.where(F.col(EVENT_TIME).isNull()).select(
            F.struct("*").alias(UNTIMED)
        )
        return active_rows.mapInArrow(task.run, self._schema).unionByName(untimed, True)


@dataclass(frozen=True)
class _WorkerTask:
    """Applies the rules on executors. Expects each key's saved state, if any, before its events."""

    rules: KeyedRules
    schema: pa.Schema
    commit: int
    before_ms: int | None
    after_ms: int | None
    flushing: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = self.rules
        key = None
        had_saved_state = False
        for batch in batches:
            results, late_events, changes = [], [], []
            if key is not None:
                key.emitted, key.rejected = results, late_events
            events = _structs_to_records(batch[_EVENT_COL].drop_null())
            states = batch[_SAVED_STATE_COL].to_pylist()
            is_last_flags = batch[_IS_LAST_COL].to_pylist()
            for key_fields, saved_state, is_last in zip(
                _structs_to_records(batch[_KEY_COL]), states, is_last_flags
            ):
                if key is None:
                    had_saved_state = saved_state is not None
                    state, timers = (
                        pickle.loads(saved_state) if had_saved_state else (None, {})
                    )
                    key = Key(key_fields, state, timers, self.before_ms)
                    key.emitted, key.rejected = results, late_events
                if saved_state is None:
                    rules.on_event(key, next(events))
                    fire_due_timers(rules, key)
                if is_last:
                    if change := self._finish(key, had_saved_state):
                        changes.append((*key_fields.values(), self.commit, *change))
                    key = None
            outputs = {RESULTS: results, LATE: late_events, CHANGES_OUTPUT: changes}
            yield from (
                self._batch(name, rows) for name, rows in outputs.items() if rows
            )

    def _finish(
        self, key: Key, had_saved_state: bool
    ) -> tuple[int | None, bytes | None] | None:
        """Advance the key's watermark, fire due timers and return the change to persist, if any."""
        key.watermark_ms = self.after_ms
        fire_due_timers(self.rules, key)
        if key.state is None and not key.timers:
            return (None, None) if had_saved_state else None
        if self.flushing:
            self.rules.on_flush(key)
            return None
        due_ms = _clamp_to_long(min(key.timers.values(), default=None))
        return due_ms, pickle.dumps((key.state, key.timers))

    def _batch(self, output: str, rows: list) -> pa.RecordBatch:
        columns = [
            (
                pa.array(rows, field.type)
                if field.name == output
                else pa.nulls(len(rows), field.type)
            )
            for field in self.schema
        ]
        return pa.RecordBatch.from_arrays(columns, schema=self.schema)


def _structs_to_records(structs: pa.StructArray) -> Iterator[dict[str, Any]]:
    """Convert structs to dicts column by column, which is several times faster than row by row."""
    rows = zip(*(column.to_pylist() for column in structs.flatten()))
    return map(dict, map(zip, repeat(structs.type.names), rows))


def _clamp_to_long(time_ms: int | None) -> int | None:
    return None if time_ms is None else min(max(time_ms, LONG_MIN), LONG_MAX)
