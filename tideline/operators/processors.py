"""Custom stateful processing per key, for logic that windowed aggregations cannot express.

The caller implements a :class:`Processor`. Spark partitions and sorts the events, and the processor
receives them as NumPy arrays of at most one Arrow batch, so a key never has to fit in memory.

A key that is too large for one task can be split into *segments*, which run in parallel. Each
starts from ``carry_in``, a summary of the preceding segments; see :meth:`Processor.split`.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.columns import SEQ, WM_BEFORE
from tideline.functions.times import LONG_MAX, LONG_MIN, long
from tideline.operators.joins import join_on_keys
from tideline.operators.ranges import RANGE, Ranges
from tideline.operators.running import RunningAggregate, with_carry_in
from tideline.runtime.scratch import materialize
from tideline.runtime.session import ship_package

# Columns added by Processor.split.
SEGMENT = "_stretch"
CARRY_IN = "_carried"

_KEY = "_key"
_IS_FIRST = "_first"
_EMITTED = "_emitted"
_SAVED_STATE = "_held"
_PICKLED = "_pickled"
_DEADLINE = "_deadline"

# Equal-length arrays keyed by column name. In input, numeric nulls are NaN. In output, NaN and
# masked entries become null.
Chunk = Mapping[str, np.ndarray]


class Processor(ABC):
    """Per-key callbacks for events, watermarks and the end of input. Each yields output chunks.

    Attributes:
        inputs: the columns that :meth:`on_events` reads. If ``wm_before`` is among them, it holds
            the smallest BIGINT where there is no watermark yet, and :meth:`on_watermark` is called.
        output: the DDL schema of the output chunks. The key columns are added to it.
        order_by: the order in which a key's events are processed.
    """

    inputs: Sequence[str]
    output: str
    order_by: Sequence[str] = (SEQ,)

    @abstractmethod
    def start(self, carry_in: Mapping[str, Any]) -> None:
        """Reset the state. ``carry_in`` is empty for a key's first segment."""

    @abstractmethod
    def on_events(self, events: Chunk) -> Iterable[Chunk]:
        """Process the key's next non-empty chunk of events."""

    def on_watermark(self, watermark_ms: int) -> Iterable[Chunk]:
        """Handle the watermark in effect at the last processed event, or a later one.

        After its last event, every key or segment also receives the whole feed's latest watermark.
        """
        return ()

    def next_deadline(self) -> int:
        """Return the earliest watermark at which :meth:`on_watermark` could act on this state.

        In streaming, a key without new events is skipped until then. By default a processor that
        overrides :meth:`on_watermark` receives the watermark of every batch.
        """
        return (
            LONG_MAX if type(self).on_watermark is Processor.on_watermark else LONG_MIN
        )

    def flush(self) -> Iterable[Chunk]:
        """Emit any buffered output at the end of the key or segment."""
        return ()

    def late(self, events: DataFrame, output: DataFrame) -> DataFrame:
        """Return the events for the late side output, given the emitted ``output``."""
        return events.limit(0)

    def describe(self) -> str:
        """Return the class name and settings, which must match to resume from saved state."""
        settings = {
            name: v
            for name, v in vars(self).items()
            if isinstance(v, str | int | float)
        }
        return f"{type(self).__name__}({settings})"

    def prepare(self, events: DataFrame) -> DataFrame:
        """Derive any missing ``inputs`` columns using row-wise transformations."""
        return events

    def split(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``SEGMENT`` number and a ``CARRY_IN`` struct. By default keys are not split."""
        return events

    def combine(self, output: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge output that was split across segment boundaries."""
        return output


class HoldingProcessor(Processor):
    """A processor whose state can be written as rows of its own ``inputs``.

    In streaming, those rows are unioned with the next batch's events, so ``split`` can distribute
    a large key as it does in batch mode, and a key without state costs nothing. Any other processor
    is saved by pickling its attributes, and each of its keys stays in one task per batch.
    """

    @abstractmethod
    def held(self) -> Iterable[Chunk]:
        """Return rows from which :meth:`on_events` can restore the state of this key or segment."""


def split_by_range(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry_in: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Split large keys along ``order_by``, adding running aggregates of the preceding segments."""
    return (
        with_carry_in(events, Ranges.sample(events, order_by, keys), carry_in)
        .withColumns({SEGMENT: F.col(RANGE), CARRY_IN: F.struct(*carry_in)})
        .drop(RANGE, *carry_in)
    )


def process(
    events: DataFrame,
    keys: Sequence[str],
    processor: Processor,
    watermark_ms: int | None = None,
) -> DataFrame:
    """Run ``processor`` over each key of a table.

    ``watermark_ms`` is the feed's final watermark, which every key receives before the flush.
    """
    segments = processor.split(processor.prepare(events), keys)
    results = _run(segments, keys, processor, watermark_ms, flush=True)
    return processor.combine(_select_struct_rows(results, _EMITTED), keys)


def advance(
    events: DataFrame,
    keys: Sequence[str],
    processor: Processor,
    state: DataFrame | None,
    watermark_ms: int | None,
    flush: bool,
) -> tuple[DataFrame, DataFrame]:
    """Process one batch starting from ``state``, and return the uncombined output and new state."""
    df, idle_state = processor.prepare(events), None
    if state is not None:
        if not flush:
            state, idle_state = _split_active_and_idle(state, df, keys, watermark_ms)
        df = df.unionByName(state, allowMissingColumns=True)
    if isinstance(processor, HoldingProcessor):
        df = processor.split(df, keys)
    results = materialize(
        _run(df, keys, processor, watermark_ms, flush), "processed"
    ).rows
    new_state = _select_struct_rows(results, _SAVED_STATE)
    return _select_struct_rows(results, _EMITTED), (
        new_state if idle_state is None else new_state.unionByName(idle_state)
    )


def _split_active_and_idle(
    state: DataFrame, events: DataFrame, keys: Sequence[str], watermark_ms: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split state into keys with new events or an expired deadline, and idle keys that skip Python."""
    due = state.where(F.col(_DEADLINE) <= long(watermark_ms))
    active_keys = materialize(
        events.select(*keys).union(due.select(*keys)).distinct(), "awake"
    ).rows
    return join_on_keys(state, active_keys, keys, "semi"), join_on_keys(
        state, active_keys, keys, "anti"
    )


def _run(
    df: DataFrame,
    keys: Sequence[str],
    processor: Processor,
    watermark_ms: int | None,
    flush: bool,
) -> DataFrame:
    segment_cols = [SEGMENT] if SEGMENT in df.columns else []
    state_cols = [name for name in (CARRY_IN, _PICKLED) if name in df.columns]
    if WM_BEFORE in processor.inputs:
        df = df.withColumn(WM_BEFORE, F.coalesce(WM_BEFORE, long(LONG_MIN)))
    order_by = [F.col(_PICKLED).isNull()] * (_PICKLED in state_cols) + list(
        processor.order_by
    )
    window_spec = Window.partitionBy(*keys, *segment_cols).orderBy(*order_by)
    sorted_df = (
        df.withColumn(_IS_FIRST, F.row_number().over(window_spec) == 1)
        .sortWithinPartitions(*keys, *segment_cols, *order_by)
        .select(F.struct(*keys).alias(_KEY), _IS_FIRST, *state_cols, *processor.inputs)
    )
    state_schema = StructType().add(_PICKLED, "binary")
    if isinstance(processor, HoldingProcessor):
        state_schema = sorted_df.select(*processor.inputs).schema.toNullable()
    schema = StructType([sorted_df.schema[_KEY]])
    schema.add(_EMITTED, StructType.fromDDL(processor.output))
    schema.add(_SAVED_STATE, state_schema.add(_DEADLINE, "long"))
    ship_package(df.sparkSession)
    runner = _ProcessorPartitionRunner(
        processor, to_arrow_schema(schema), watermark_ms, flush
    )
    return sorted_df.mapInArrow(runner.run, schema)


def _select_struct_rows(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col(name).isNotNull()).select(f"{_KEY}.*", f"{name}.*")


@dataclass
class _ProcessorPartitionRunner:
    """Runs a processor over the sorted rows of one partition, one key at a time."""

    processor: Processor
    schema: pa.Schema
    watermark_ms: int | None
    flush: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self._key, self._chunks = None, {_EMITTED: [], _SAVED_STATE: []}
        for batch in batches:
            self._feed(batch)
            yield from self._drain()
        self._end_key()
        yield from self._drain()

    def _feed(self, batch: pa.RecordBatch) -> None:
        processor, event_batch, is_event = (
            self.processor,
            batch,
            np.ones(len(batch), bool),
        )
        if _PICKLED in batch.schema.names:
            is_event = batch[_PICKLED].is_null().to_numpy(zero_copy_only=False)
            event_batch = batch.filter(is_event)
        columns = {
            name: event_batch[name].to_numpy(zero_copy_only=False)
            for name in processor.inputs
        }
        offsets = np.append(0, np.cumsum(is_event))
        is_first = batch[_IS_FIRST].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            np.union1d(np.flatnonzero(is_first), [0, len(is_first)]).tolist()
        ):
            if is_first[start]:
                self._end_key()
                self._key = batch[_KEY].slice(start, 1)
                processor.start(_get_carry_in(batch, start))
                if not is_event[start]:
                    vars(processor).update(pickle.loads(batch[_PICKLED][start].as_py()))
            if offsets[end] > offsets[start]:
                events = {
                    name: values[offsets[start] : offsets[end]]
                    for name, values in columns.items()
                }
                self._keep(_EMITTED, processor.on_events(events))
                if WM_BEFORE in events:
                    self._keep(
                        _EMITTED, processor.on_watermark(int(events[WM_BEFORE][-1]))
                    )

    def _end_key(self) -> None:
        if self._key is None:
            return
        processor = self.processor
        if self.watermark_ms is not None:
            self._keep(_EMITTED, processor.on_watermark(self.watermark_ms))
        if self.flush:
            self._keep(_EMITTED, processor.flush())
        elif isinstance(processor, HoldingProcessor):
            self._hold(processor.held())
        else:
            self._hold([{_PICKLED: [pickle.dumps(vars(processor))]}])

    def _hold(self, chunks: Iterable[Chunk]) -> None:
        for chunk in chunks:
            deadlines = np.full(
                len(next(iter(chunk.values()))), self.processor.next_deadline()
            )
            self._keep(_SAVED_STATE, [{**chunk, _DEADLINE: deadlines}])

    def _keep(self, name: str, chunks: Iterable[Chunk]) -> None:
        self._chunks[name] += ((self._key, chunk) for chunk in chunks)

    def _drain(self) -> Iterator[pa.RecordBatch]:
        buffered, self._chunks = self._chunks, {name: [] for name in self._chunks}
        for name in filter(buffered.get, buffered):
            (keys, chunks), fields = zip(*buffered[name]), list(
                self.schema.field(name).type
            )
            lengths = [len(chunk[fields[0].name]) for chunk in chunks]
            columns = {
                field.name: pa.nulls(sum(lengths), field.type) for field in self.schema
            }
            columns[_KEY] = pa.concat_arrays(keys).take(
                np.repeat(np.arange(len(keys)), lengths)
            )
            values = [_concat_field_chunks(chunks, field) for field in fields]
            columns[name] = pa.StructArray.from_arrays(values, fields=fields)
            yield pa.record_batch(columns)


def _concat_field_chunks(chunks: Sequence[Chunk], field: pa.Field) -> pa.Array:
    arrays = [
        pa.array(chunk[field.name], field.type, from_pandas=True) for chunk in chunks
    ]
    return pa.concat_arrays(arrays)


def _get_carry_in(batch: pa.RecordBatch, row_index: int) -> dict[str, Any]:
    fields = (
        batch[CARRY_IN][row_index].as_py() if CARRY_IN in batch.schema.names else None
    )
    return {name: value for name, value in (fields or {}).items() if value is not None}
