"""Batch execution of keyed rules over a stored feed, with a watermark that can advance on every row.

Spark annotates each event with the watermark at its arrival and sorts each key's events by arrival.
The rules process one Arrow batch at a time, so a task holds one key's state but never its history.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.columns import WATERMARK, SEQ, EVENT_TIME, WM_BEFORE
from tideline.functions.windows import filter_timed_rows
from tideline.operators.watermarks import (
    WatermarkPolicy,
    stamp,
    untimed,
    drop_watermark_rows,
)
from tideline.processors.keyed import Key, KeyedRules, fire_due_timers
from tideline.runtime.scratch import materialize
from tideline.runtime.session import ship_package

_EVENT = "_event"
_IS_FIRST = "_first"
_EMITTED = "_emitted"
_REJECTED = "_rejected"


class RuleResult(NamedTuple):
    """The rows emitted by the rules, the events they rejected, and the events with no event time."""

    results: DataFrame
    late: DataFrame
    untimed: DataFrame


def apply_rules(
    events: DataFrame,
    keys: Sequence[str],
    rules: KeyedRules,
    watermark: WatermarkPolicy,
) -> RuleResult:
    """Apply ``rules`` to each key's events in ``seq`` order, then flush. This triggers Spark jobs.

    The watermark is global, so an idle key's timers also fire. They fire just before its next event
    or before the flush, and see the watermark at that point. Null is treated as a regular key.
    Arbitrary rules cannot be parallelized within a key, so each key is processed by a single task.
    """
    if missing := [
        name for name in (*keys, EVENT_TIME, SEQ) if name not in events.columns
    ]:
        raise ValueError(f"the rules need the columns {missing}; see to_events")
    event_rows = drop_watermark_rows(events)
    feed = watermark.feed(events).select(
        SEQ, EVENT_TIME, WATERMARK, F.struct(*event_rows.columns).alias(_EVENT)
    )
    final_watermark_ms = feed.agg(F.max(WATERMARK)).first()[0]
    watermarked = filter_timed_rows(
        stamp(feed if watermark.per_event else feed.drop(WATERMARK))
    )

    key_cols = {f"_key_{i}": F.col(_EVENT)[name] for i, name in enumerate(keys)}
    sorted_events = (
        watermarked.withColumns(key_cols)
        .withColumn(
            _IS_FIRST,
            F.row_number().over(Window.partitionBy(*key_cols).orderBy(SEQ)) == 1,
        )
        .sortWithinPartitions(*key_cols, SEQ)
        .select(_IS_FIRST, WM_BEFORE, _EVENT)
    )
    result_schema = StructType(
        [*event_rows.select(*keys).schema, *StructType.fromDDL(rules.output)]
    )
    combined_schema = (
        StructType()
        .add(_EMITTED, result_schema)
        .add(_REJECTED, event_rows.schema)
        .toNullable()
    )
    ship_package(events.sparkSession)
    runner = _RulePartitionRunner(
        rules, keys, final_watermark_ms, to_arrow_schema(combined_schema)
    )
    combined = materialize(
        sorted_events.mapInArrow(runner.run, combined_schema), "ruling"
    ).rows
    outputs = (
        combined.where(combined[name].isNotNull()).select(f"{name}.*")
        for name in combined_schema.names
    )
    return RuleResult(*outputs, untimed(events))


@dataclass(frozen=True)
class _RulePartitionRunner:
    """Applies the rules to the sorted events of one partition, one key at a time."""

    rules: KeyedRules
    keys: Sequence[str]
    final_ms: int | None
    schema: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        for batch in filter(len, batches):
            outputs = []
            for is_first, watermark_ms, event in zip(*batch.to_pydict().values()):
                if is_first:
                    outputs += self._ended(key) if key else []
                    key = Key({name: event[name] for name in self.keys})
                self._advance(key, watermark_ms)
                self.rules.on_event(key, event)
                fire_due_timers(self.rules, key)
            yield pa.RecordBatch.from_pylist(outputs + _drain_outputs(key), self.schema)
        if key:
            yield pa.RecordBatch.from_pylist(self._ended(key), self.schema)

    def _advance(self, key: Key, watermark_ms: int | None) -> None:
        key.watermark_ms = watermark_ms
        fire_due_timers(self.rules, key)

    def _ended(self, key: Key) -> list[dict]:
        self._advance(key, self.final_ms)
        if key.state is not None or key.timers:
            self.rules.on_flush(key)
        return _drain_outputs(key)


def _drain_outputs(key: Key) -> list[dict]:
    outputs = {_EMITTED: key.emitted, _REJECTED: key.rejected}
    key.emitted, key.rejected = [], []
    return [{name: row} for name, rows in outputs.items() for row in rows]
