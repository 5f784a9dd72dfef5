"""Windowed streams that preserve late events.

Spark's native streaming aggregation drops late rows and advances its watermark only between
batches. Here every micro-batch goes through a :class:`WindowedRun` instead, so a stream produces
exactly the same windows and side output as the same query on a static table.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from threading import Event, Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.plans.query import WindowedQuery
from tideline.plans.run import WindowedRun
from tideline.streaming.start import start_foreach_batch

logger = logging.getLogger(__name__)

POLL_INTERVAL_S = 0.1


def get_checkpoint_path(folder: str) -> str:
    """Return the checkpoint location of the stream that writes to ``folder``."""
    return f"{folder}/checkpoint"


def start_windowed(
    stream: DataFrame, query: WindowedQuery, folder: str, available_now: bool = False
) -> StreamingQuery:
    """Start ``query`` on a stream, or resume it from the state saved in ``folder``.

    Use a ``WindowedRun`` on the same folder to read the results and flush after the last input.
    With ``available_now``, the query stops once it has processed all available input.
    """
    run = WindowedRun(stream.sparkSession, query, folder)
    return start_foreach_batch(
        stream, run.process, get_checkpoint_path(folder), available_now
    )


def run_for(
    stream: DataFrame,
    query: WindowedQuery,
    folder: str,
    duration_s: float,
    cancelled: Event | None = None,
    before_poll: Callable[[float], None] | None = None,
) -> WindowedRun:
    """Run for a wall-clock duration or until ``cancelled`` is set, then drain the source and flush.

    A single query runs until then and is stopped at a batch boundary. A final pass processes all
    input available at that point. ``before_poll`` is called with the elapsed seconds before each
    poll, and once more before the final pass.
    """
    if duration_s < 0:
        raise ValueError(f"duration_s must not be negative, not {duration_s}")
    run = WindowedRun(stream.sparkSession, query, folder)
    cancelled = cancelled or Event()
    stop_requested = Event()
    batch_lock = Lock()

    def process_until_stopped(events: DataFrame, batch_id: int) -> None:
        with batch_lock:
            if stop_requested.is_set():
                raise InterruptedError(
                    "the time is up; the last pass will take this batch"
                )
            run.process(events, batch_id)

    start_time = time.monotonic()
    streaming_query = start_foreach_batch(
        stream, process_until_stopped, get_checkpoint_path(folder)
    )
    try:
        while not stop_requested.is_set():
            elapsed_s = time.monotonic() - start_time
            if cancelled.is_set() or elapsed_s >= duration_s:
                stop_requested.set()
            if before_poll:
                before_poll(elapsed_s)
            if not stop_requested.is_set():
                streaming_query.awaitTermination(POLL_INTERVAL_S)
    finally:
        stop_requested.set()
        with batch_lock:
            logger.info("stopping after %s batches", run.journal.size)
        streaming_query.stop()
    start_foreach_batch(
        stream, run.process, get_checkpoint_path(folder), available_now=True
    ).awaitTermination()
    run.flush()
    return run
