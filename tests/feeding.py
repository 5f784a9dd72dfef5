"""Helpers for feeding synthetic rows to streaming runs in micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.brute_force import SCHEMA, create_shuffled_df
from tideline import WindowedQuery, WindowedRun
from tideline.operators.ranges import RANGE
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.stateful import StatefulRun


def create_replay(
    spark: SparkSession,
    batches: Sequence[Sequence[tuple]],
    directory: str,
    schema: str = SCHEMA,
) -> FileStreamReplay:
    rows = [(*row, batch_id) for batch_id, batch in enumerate(batches) for row in batch]
    return FileStreamReplay(
        create_shuffled_df(spark, rows, f"{schema}, {RANGE} int").coalesce(1),
        F.col(RANGE),
        directory,
    )


def play(
    replay: FileStreamReplay, run: StatefulRun, n_batches: int | None = None
) -> None:
    with run.running() as query:
        replay.play(query, n_batches)


def run_with_restarts(
    spark: SparkSession,
    query: WindowedQuery,
    directory: str,
    batches: Sequence[Sequence[tuple]],
) -> WindowedRun:
    """Simulate restarts by processing each batch in a new run on the same directory, then flush."""
    for batch_id, batch in enumerate(batches):
        run = WindowedRun(spark, query, directory)
        run.process(create_shuffled_df(spark, batch), batch_id)
    run.flush()
    return run
