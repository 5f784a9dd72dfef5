"""Run keyed rules on Spark's state store, which persists per-key state between events.

Each batch invokes the rules and writes state only for keys with new events or a due timer.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tideline.columns import SEQ, EVENT_TIME
from tideline.functions.times import LONG_MAX, LONG_MIN, long
from tideline.plans.run import LATE, RESULTS, UNTIMED
from tideline.processors.keyed import Key, KeyedRules, fire_due_timers
from tideline.runtime.session import ship_package
from tideline.sinks.journal import MultiOutput
from tideline.streaming.native import (
    CLOCK_COL,
    CLOCK_OFFSET_MS,
    watermark_from_clock,
    with_watermark_clock,
)
from tideline.streaming.reports import observe_input
from tideline.streaming.stateful import StatefulRun

_PACKED_COL = "_packed"
_SEQ_BYTES = 8


class KeyedRun(StatefulRun):
    """Applies ``rules`` to each key of a stream, advancing the watermark between batches.

    The watermark lags the maximum event time of earlier batches by ``lateness_ms``. A key's due
    timers fire first, even if it has no new events. Its events are then processed in ``seq``
    order, regardless of lateness. Events without an event time go to a side output.

    Arbitrary rules cannot be parallelized within a key, so a single task buffers all of a key's
    serialized events for the batch. Limit the source's batch size so that hot keys fit in memory.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        rules: KeyedRules,
        lateness_ms: int,
        folder: str,
    ):
        if missing := [
            name for name in (*keys, EVENT_TIME, SEQ) if name not in stream.columns
        ]:
            raise ValueError(f"the rules need the columns {missing}; see to_events")
        ship_package(stream.sparkSession)
        result_schema = StructType(
            [*stream.select(*keys).schema, *StructType.fromDDL(rules.output)]
        )
        self._either = (
            StructType()
            .add(RESULTS, result_schema)
            .add(LATE, stream.schema)
            .toNullable()
        )
        self._task = _WorkerTask(
            rules, keys, stream.columns, to_arrow_type(self._either)
        )
        output_df = self._processed(stream, keys, lateness_ms)
        settings = {"keys": keys, "rules": rules.describe(), "lateness_ms": lateness_ms}
        super().__init__(output_df, folder, settings)

    def results(self) -> DataFrame:
        """Return all rows emitted by the rules."""
        return self._read(RESULTS)

    def late(self) -> DataFrame:
        """Return the side output of events rejected by the rules, unchanged."""
        return self._read(LATE)

    def untimed(self) -> DataFrame:
        """Return the side output of events with a null event time."""
        return self._read(UNTIMED)

    def _processed(
        self, stream: DataFrame, keys: Sequence[str], lateness_ms: int
    ) -> DataFrame:
        """Apply the rules to serialized rows.

        Otherwise pandas would round nullable BIGINTs and add overhead per key and column.
        """
        watermarked_df = with_watermark_clock(observe_input(stream), lateness_ms)
        packed = F.arrow_udf(self._task.pack, "binary")(
            F.struct(*stream.columns)
        ).alias(_PACKED_COL)
        # Spark drops rows whose clock column is behind the watermark. The column has already
        # advanced the watermark at this point, so null it out to let late events reach the rules.
        null_clock = long(None).alias(
            CLOCK_COL, metadata=watermarked_df.schema[CLOCK_COL].metadata
        )
        schema = f"{_PACKED_COL} binary"
        timeout_conf = GroupStateTimeout.EventTimeTimeout
        grouped = watermarked_df.select(*keys, packed, null_clock).groupBy(*keys)
        processed_df = grouped.applyInPandasWithState(
            self._task.process, schema, schema, "append", timeout_conf
        )
        untimed_df = stream.where(F.col(EVENT_TIME).isNull()).select(
            F.struct("*").alias(UNTIMED)
        )
        return processed_df.unionByName(untimed_df, True)

    def _held_after(self, batch_id: int) -> DataFrame:
        watermark = long(self.checkpoint.watermark_after(batch_id))
        flush_udf = F.udf(self._task.flush, "array<binary>", useArrow=True)
        outputs = F.explode(
            flush_udf(f"value.groupState.{_PACKED_COL}", watermark)
        ).alias(_PACKED_COL)
        return (
            self.checkpoint.state(batch_id)
            .select(outputs)
            .unionByName(self._no_rows(), True)
        )

    def _unpacked(self, output_df: DataFrame) -> DataFrame:
        """Deserialize into one struct column per output, with exactly one non-null per row."""
        unpack_udf = F.arrow_udf(self._task.unpack, self._either)
        return output_df.withColumn("either", unpack_udf(_PACKED_COL)).select(
            "either.*", UNTIMED
        )

    def _outputs(self, df: DataFrame, flushing: bool) -> dict[str, MultiOutput]:
        return route_to_outputs(self._unpacked(df))

    def _read(self, name: str) -> DataFrame:
        df = (
            self.journal.output(name)
            if self.journal.size
            else self._unpacked(self._no_rows())
        )
        return df.select(f"{name}.*")


def route_to_outputs(df: DataFrame) -> dict[str, MultiOutput]:
    """Route each row to the output named after its only non-null column."""
    output_name = F.coalesce(
        *(F.when(df[name].isNotNull(), name) for name in df.columns)
    )
    return {"all": MultiOutput(df, output_name, {name: [name] for name in df.columns})}


@dataclass(frozen=True)
class _WorkerTask:
    """Executor-side logic. Serialized events have a ``seq`` prefix so they can be sorted as bytes."""

    rules: KeyedRules
    keys: Sequence[str]
    columns: Sequence[str]
    output_type: pa.DataType

    def pack(self, events: pa.Array) -> pa.Array:
        if events.field(SEQ).null_count:
            raise ValueError(f"every event needs a {SEQ}")
        sort_prefixes = (
            (seq - LONG_MIN).to_bytes(_SEQ_BYTES)
            for seq in events.field(SEQ).to_pylist()
        )
        rows = zip(*(column.to_pylist() for column in events.flatten()))
        return pa.array(
            [prefix + pickle.dumps(row) for prefix, row in zip(sort_prefixes, rows)],
            pa.binary(),
        )

    def unpack(self, outputs: pa.Array) -> pa.Array:
        rows = [packed and pickle.loads(packed) for packed in outputs.to_pylist()]
        return pa.array(rows, self.output_type)

    def process(
        self, group_key: tuple, chunks: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark_ms = watermark_from_clock(group_state.getCurrentWatermarkMs())
        key = (
            self._woken(group_state.get[0], watermark_ms)
            if group_state.exists
            else None
        )
        packed_events = (
            ()
            if group_state.hasTimedOut
            else (row for chunk in chunks for row in chunk[_PACKED_COL])
        )
        for packed in sorted(packed_events):
            event = dict(zip(self.columns, pickle.loads(packed[_SEQ_BYTES:])))
            key = key or Key(
                {name: event[name] for name in self.keys}, watermark_ms=watermark_ms
            )
            self.rules.on_event(key, event)
            fire_due_timers(self.rules, key)
        self._save(key, group_state)
        if outputs := self._packed_outputs(key):
            yield pd.DataFrame({_PACKED_COL: outputs})

    def flush(self, packed_state: bytes, watermark_ms: int | None) -> list[bytes]:
        key = self._woken(packed_state, watermark_ms)
        if key.state is not None or key.timers:
            self.rules.on_flush(key)
        return self._packed_outputs(key)

    def _woken(self, packed_state: bytes, watermark_ms: int | None) -> Key:
        key = Key(*pickle.loads(packed_state), watermark_ms)
        fire_due_timers(self.rules, key)
        return key

    def _save(self, key: Key, group_state: GroupState) -> None:
        if key.state is None and not key.timers:
            group_state.remove()
            return
        group_state.update((pickle.dumps((key.values, key.state, key.timers)),))
        if key.timers:
            # Spark supports one timeout per key, which fires once the watermark strictly exceeds it.
            timeout_ms = min(key.timers.values()) + CLOCK_OFFSET_MS - 1
            group_state.setTimeoutTimestamp(min(max(timeout_ms, 1), LONG_MAX))

    def _packed_outputs(self, key: Key) -> list[bytes]:
        outputs = {RESULTS: key.emitted, LATE: key.rejected}
        return [
            pickle.dumps({name: row}) for name, rows in outputs.items() for row in rows
        ]
