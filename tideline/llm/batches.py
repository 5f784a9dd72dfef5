"""Helpers for applying Python functions to Arrow batches bounded by bytes rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tideline.llm.arrays import list_lengths, runs
from tideline.runtime.session import ship_package

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Bounds worker memory, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, the columns that document operators read."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_bytes``."""
    for batch in batches:
        row_bytes = sum(map(_estimate_row_bytes, batch.columns))
        starts, _ = runs((np.cumsum(row_bytes) - row_bytes) // slice_bytes)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to values."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice, producing any number of rows matching ``schema``."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def make_column_function(
    spark: SparkSession,
    func: Callable[[pa.Array], np.ndarray | pa.Array | list],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` slice by slice, returning one value per input."""
    _prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slices(values: pa.Array) -> pa.Array:
        slices = slice_batches(pa.table([values], ["value"]).to_batches())
        results = [
            _to_arrow_array(func(batch["value"]), arrow_type) for batch in slices
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply_to_slices, return_type)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    Several copies of each batch are held off-heap. The setting is left on the session because the
    caller executes the plan later.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * list_lengths(column) + 8
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 8
    return np.full(len(column), 8)


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, arrow_type)
