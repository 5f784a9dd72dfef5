"""UDF-based aggregates, for states that cannot be expressed with Columns, such as sketches.

Spark treats the state as opaque binary. Each task combines its rows for a group into one partial
state before the shuffle. All later steps operate on states only: merging panes into windows,
merging sessions bridged by an event, and persisting to streaming state files or stored tables.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from hashlib import blake2b
from itertools import chain, pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tideline.functions.aggregates import Aggregate
from tideline.runtime.session import ship_package

State = TypeVar("State")

# Length of the hash prefix that identifies which aggregate a serialized state belongs to.
_TAG_BYTES = 8


class Aggregator(ABC, Generic[State]):
    """Base class for user-defined aggregates written in Python.

    Rows and states are combined in arbitrary order, so the result should be order-independent.
    Methods may mutate and return the state passed to them. The state size should be bounded.

    Attributes:
        returns: the DDL type of the result.
    """

    returns: str

    @abstractmethod
    def empty(self) -> State:
        """Return the initial state, representing no rows."""

    @abstractmethod
    def add(self, state: State, *values: Any) -> State:
        """Add one row to the state, given one value per input column. Nulls are ``None``."""

    @abstractmethod
    def merge(self, state: State, other: State) -> State:
        """Merge two partial states."""

    @abstractmethod
    def result(self, state: State) -> Any:
        """Return the output value. Return structs as tuples or dictionaries."""

    def add_all(self, state: State, *columns: pa.Array) -> State:
        """Add a batch of rows from one group. Override to provide a vectorized implementation."""
        for values in zip(*(column.to_pylist() for column in columns)):
            state = self.add(state, *values)
        return state

    def encode(self, state: State) -> bytes:
        """Pickle the state. Override this and :meth:`decode` if stored states are untrusted."""
        return pickle.dumps(state)

    def decode(self, data: bytes) -> State:
        return pickle.loads(data)

    def describe(self) -> str:
        """Return the class name and settings, which must match for two states to be merged."""
        return f"{type(self).__name__}({vars(self)})"

    def over(self, column: str, *other_cols: str) -> Aggregate:
        """Bind this aggregator to input columns so it can be used alongside other aggregates.

        Supports tables, stored tables and lossless streams, but not Spark's native state store.
        """
        ship_package(SparkSession.active())
        input_cols = [column, *other_cols]
        kind = f"{self.describe()} of {', '.join(input_cols)}"
        tasks = _AggregatorTasks(self, kind)
        combine_udf = F.arrow_udf(tasks.combine, "binary").asNondeterministic()
        merge_udf = F.arrow_udf(tasks.merge, "binary")

        def add(group_cols: Sequence[str]) -> Column:
            return combine_udf(F.struct(*group_cols), F.struct(*input_cols))

        result_udf = F.udf(tasks.result, self.returns, useArrow=True)
        return Aggregate(
            kind, add, lambda states: merge_udf(F.collect_list(states)), result_udf
        )


@dataclass(frozen=True)
class _AggregatorTasks:
    """Executor-side UDF implementations for an aggregator. A null state represents no rows."""

    aggregator: Aggregator
    kind: str

    def combine(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Aggregate sorted rows one group at a time, peeking at the next batch for a group's end."""
        state = self.aggregator.empty()
        for (group_keys, rows), next_batch in pairwise(chain(batches, [None])):
            group_continues = next_batch is not None and group_keys[-1:].equals(
                next_batch[0][:1]
            )
            states, columns = [None] * len(group_keys), rows.flatten()
            for start, end in pairwise(_group_bounds(group_keys)):
                state = self.aggregator.add_all(
                    state, *(column[start:end] for column in columns)
                )
                if end < len(group_keys) or not group_continues:
                    states[end - 1], state = (
                        self._packed(state),
                        self.aggregator.empty(),
                    )
            yield pa.array(states, pa.binary())

    def merge(self, state_lists: pa.Array) -> pa.Array:
        return pa.array(map(self._merged, state_lists.to_pylist()), pa.binary())

    def result(self, serialized: bytes | None) -> Any:
        state = (
            self.aggregator.empty()
            if serialized is None
            else self._unpacked(serialized)
        )
        return self.aggregator.result(state)

    def _merged(self, states: list[bytes]) -> bytes | None:
        if len(states) < 2:
            return states[0] if states else None
        return self._packed(reduce(self.aggregator.merge, map(self._unpacked, states)))

    def _packed(self, state: Any) -> bytes:
        return self._tag + self.aggregator.encode(state)

    def _unpacked(self, serialized: bytes) -> Any:
        if not serialized.startswith(self._tag):
            raise ValueError(f"a state of another aggregate was given to {self.kind}")
        return self.aggregator.decode(serialized[_TAG_BYTES:])

    @cached_property
    def _tag(self) -> bytes:
        return blake2b(self.kind.encode(), digest_size=_TAG_BYTES).digest()


def _group_bounds(group_keys: pa.StructArray) -> list[int]:
    """Return the start offset of each run of equal keys, followed by the total row count."""
    is_boundary = np.zeros(len(group_keys) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in group_keys.flatten():
        prev, curr = column[:-1], column[1:]
        key_changed = pc.coalesce(
            pc.not_equal(prev, curr), pc.xor(prev.is_null(), curr.is_null())
        )
        is_boundary[1:-1] |= key_changed.to_numpy(zero_copy_only=False)
    return np.flatnonzero(is_boundary).tolist()
