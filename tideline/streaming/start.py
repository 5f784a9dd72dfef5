"""Helpers for starting streaming queries with settings tuned for large state."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tideline.runtime.files import SharedPath
from tideline.runtime.scratch import is_local
from tideline.runtime.session import SHUFFLE_PARTITIONS_CONF, fallback_settings

BatchHandler = Callable[[DataFrame, int], None]

_TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

STREAM_SETTINGS = {
    # Keep state on disk instead of the JVM heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    _TRACK_STATE_ROWS_CONF: "false",
    # Pre-aggregate a hot key's events into a few sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On local disk, Spark's default checkpoint file manager spawns several processes per file rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = Lock()


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. The handler must tolerate replayed batch IDs.

    With ``available_now``, the query stops after processing all currently available input.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _start(stream_df, writer, checkpoint_path)


def start_parquet_append(
    stream_df: DataFrame, path: str, checkpoint_path: str
) -> StreamingQuery:
    """Append finalized rows to a Parquet directory with exactly-once semantics."""
    writer = (
        stream_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
    )
    return _start(stream_df, writer, checkpoint_path)


def start_with_state_metrics(
    stream_df: DataFrame, handler: BatchHandler, checkpoint_path: str, query_name: str
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch's finalized rows, with state row tracking enabled."""
    writer = (
        stream_df.writeStream.queryName(query_name)
        .outputMode("append")
        .foreachBatch(handler)
    )
    return _start(
        stream_df,
        writer,
        checkpoint_path,
        STREAM_SETTINGS | {_TRACK_STATE_ROWS_CONF: "true"},
    )


def _start(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    checkpoint_path: str,
    settings: Mapping[str, str] = STREAM_SETTINGS,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    # State partitions are never coalesced, so Spark's default of 200 is too many in local mode.
    # The checkpoint also fixes their count, so don't derive it from a cluster's current size.
    num_cores = str(spark.sparkContext.defaultParallelism)
    shuffle_conf = {SHUFFLE_PARTITIONS_CONF: num_cores} if is_local(spark) else {}
    disk_conf = (
        LOCAL_DISK_SETTINGS
        if SharedPath(spark, checkpoint_path).is_on_local_disk()
        else {}
    )
    # A query copies the session configuration at startup.
    with _start_lock, fallback_settings(
        spark, {**settings, **shuffle_conf, **disk_conf}
    ):
        return writer.option("checkpointLocation", checkpoint_path).start()
