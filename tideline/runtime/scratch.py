"""Scratch tables in the cluster's shared checkpoint directory.

Intermediate results that are read more than once are materialized there as Parquet. This truncates
the lineage, survives executor loss and allows column pruning on each read.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.runtime.files import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


class MaterializedTable(NamedTuple):
    """A materialized DataFrame and its exact row count."""

    rows: DataFrame
    n_rows: int


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing scope or the application ends."""
    parent = _scratch_scope.get() or get_application_folder(spark)
    return f"{parent}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_shared_root(spark))
    token = _scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's temporary directory on shared storage, deleted on exit."""
    key = (spark.sparkContext.applicationId, _get_shared_root(spark))
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, key[1]).path
    return _application_folders[key]


def write_and_count(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new Parquet directory and return the row count observed while writing."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("n_rows")).write.parquet(path)
    return observation.get["n_rows"]


def materialize(df: DataFrame, label: str) -> MaterializedTable:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    n_rows = write_and_count(df, path)
    return MaterializedTable(spark.read.schema(df.schema).parquet(path), n_rows)


def create_dataframe_from_records(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small report DataFrame. Missing fields become null and extra fields are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideline-"))
    return sc.getCheckpointDir()
