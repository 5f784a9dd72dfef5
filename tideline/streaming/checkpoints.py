"""Read-only access to a Structured Streaming checkpoint, without starting the query."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tideline.functions.aggregates import Aggregates
from tideline.runtime.files import SharedPath
from tideline.streaming.native import watermark_from_clock

# Spark's names for the stateful aggregation and join operators.
AGGREGATION_OPERATOR = "stateStoreSave"
JOIN_OPERATOR = "symmetricHashJoin"


class Checkpoint:
    """Reads batch IDs, watermarks and operator state from a checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self.path = path

    def batches(self) -> list[int]:
        """Return the sorted batch IDs still retained in the commit log."""
        return sorted(map(int, (self._folder / "commits").names()))

    def watermark_of(self, batch_id: int) -> int | None:
        """Return the watermark in effect during a batch."""
        return self._watermark("offsets", batch_id, "batchWatermarkMs")

    def watermark_after(self, batch_id: int) -> int | None:
        """Return the watermark that a batch committed for the next batch."""
        return self._watermark("commits", batch_id, "nextBatchWatermarkMs")

    def operators(self) -> dict[str, int]:
        """Map each stateful operator's name to its ID."""
        metadata_df = self._spark.read.format("state-metadata").load(self.path)
        return dict(metadata_df.select("operatorName", "operatorId").collect())

    def state(
        self, batch_id: int, operator_id: int = 0, join_side: str = "none"
    ) -> DataFrame:
        """Read the ``key`` and ``value`` state of an operator or join side after a batch."""
        options = {
            "batchId": batch_id,
            "operatorId": operator_id,
            "joinSide": join_side,
        }
        return self._spark.read.format("statestore").options(**options).load(self.path)

    def state_sizes(self, batch_id: int) -> dict[str, int]:
        """Return the number of state rows per operator after a batch."""

        def count_state_rows(name: str, operator_id: int) -> int:
            sides = ("left", "right") if name == JOIN_OPERATOR else ("none",)
            return sum(
                self.state(batch_id, operator_id, side).count() for side in sides
            )

        return {
            name: count_state_rows(name, operator_id)
            for name, operator_id in self.operators().items()
        }

    def _watermark(self, log_name: str, batch_id: int, field: str) -> int | None:
        _version, metadata, *_ = (
            (self._folder / log_name / str(batch_id)).read_bytes().splitlines()
        )
        return watermark_from_clock(json.loads(metadata)[field])


class StateField(NamedTuple):
    """A field of a state store key or value."""

    column: Column
    kind: DataType


def resolve_state_fields(
    state_df: DataFrame,
) -> tuple[DataFrame, list[StateField], list[StateField]]:
    """Return the state and its key and value fields, renamed by position since names may repeat."""
    fields = {"key": [], "value": []}
    for struct_col, resolved in fields.items():
        stored_schema = state_df.schema[struct_col].dataType
        positional_schema = StructType(
            [
                StructField(f"_{i}", field.dataType)
                for i, field in enumerate(stored_schema)
            ]
        )
        state_df = state_df.withColumn(
            struct_col, F.col(struct_col).cast(positional_schema)
        )
        for original, renamed in zip(stored_schema, positional_schema):
            column = F.col(struct_col)[renamed.name]
            data_type = renamed.dataType
            if original.name == "isEmpty":
                # Spark stores an empty decimal sum as 0, followed by this flag.
                total, data_type = resolved.pop()
                column = F.when(~column, total)
            resolved.append(StateField(column, data_type))
    return state_df, fields["key"], fields["value"]


class StateStoreAggregates:
    """Rewrites aggregates so that Spark's aggregation buffers match their states exactly.

    Spark shares one buffer between identical expressions, such as the sums in a total and a mean.
    To prevent this, each aggregate's per-row state is projected before the watermark, which acts
    as an optimizer barrier, and those states are then merged.
    """

    def __init__(self, stream: DataFrame, aggregates: Aggregates):
        if unsupported := [
            agg.kind for agg in aggregates.values() if agg.of_row is None
        ]:
            raise ValueError(
                f"Spark's state store cannot give back {unsupported}; use start_windowed"
            )
        self.of_row = {f"_state_{name}": agg.of_row for name, agg in aggregates.items()}
        self.merging = {
            name: replace(agg, add=agg.merge(F.col(column)))
            for (name, agg), column in zip(aggregates.items(), self.of_row)
        }
        self._kinds = [
            field.dataType for field in stream.select(*self.of_row.values()).schema
        ]

    def states(self, buffers: list[StateField]) -> list[Column]:
        """Rebuild each aggregate's state from checkpointed aggregation buffers."""
        remaining = iter(buffers)
        states = [
            _next_state_from_buffers(remaining, data_type).alias(name)
            for name, data_type in zip(self.merging, self._kinds)
        ]
        if next(remaining, None) is not None:
            raise ValueError("the saved state has more fields than these aggregates")
        return states


def _next_state_from_buffers(
    buffers: Iterator[StateField], data_type: DataType
) -> Column:
    first = next(buffers)
    if isinstance(first.kind, StructType) or not isinstance(data_type, StructType):
        return first.column
    remaining_cols = (next(buffers).column.alias(name) for name in data_type.names[1:])
    return F.struct(first.column.alias(data_type.names[0]), *remaining_cols)
