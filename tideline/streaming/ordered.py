"""Replay a table in event-time order through window aggregations, appending each window once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, WINDOW_END, SEQ, EVENT_TIME
from tideline.functions.aggregates import Aggregates
from tideline.functions.times import long
from tideline.functions.windows import Session, Sliding, Tumbling, filter_timed_rows
from tideline.operators.watermarks import HoldBack
from tideline.plans.query import WindowedQuery
from tideline.plans.run import WINDOWS, WindowedRun
from tideline.streaming.lossless import get_checkpoint_path
from tideline.streaming.native import (
    CLOCK_COL,
    CLOCK_RANGE_MS,
    aggregate_closed_windows,
    with_watermark_clock,
)
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.start import start_parquet_append, start_foreach_batch


@dataclass(frozen=True, eq=False)
class WindowStage:
    """One window aggregation stage. ``derived`` columns are added to its input first."""

    keys: Sequence[str]
    windows: Tumbling | Sliding | Session
    aggregates: Aggregates
    derived: Mapping[str, Column] = field(default_factory=dict)

    @property
    def reach_ms(self) -> int:
        """The maximum time between a window's last event and its end."""
        return (
            self.windows.gap_ms
            if isinstance(self.windows, Session)
            else self.windows.size_ms
        )


def replay_in_time_order(
    events: DataFrame,
    stages: Sequence[WindowStage],
    folder: str,
    lateness_ms: int = 0,
    flush: bool = True,
) -> DataFrame:
    """Replay ``events`` through chained window stages and return the last stage's windows.

    Each stage consumes the closed windows of the previous one. No event is late in event-time
    order, so this uses Spark's native watermark and state store. Times outside ``CLOCK_RANGE_MS``
    trigger a fallback to the BIGINT operators, which give the same result. Without ``flush``,
    windows that the watermark never closes are omitted.
    """
    events = filter_timed_rows(events)
    first_ms, last_ms = (
        time_ms or 0
        for time_ms in events.agg(F.min(EVENT_TIME), F.max(EVENT_TIME)).first()
    )
    end_ms = last_ms + lateness_ms + sum(stage.reach_ms for stage in stages)
    replay = FileStreamReplay.in_order(events, [EVENT_TIME], f"{folder}/replay")
    if first_ms in CLOCK_RANGE_MS and end_ms in CLOCK_RANGE_MS:
        return _replay_with_native_windows(
            replay, stages, folder, lateness_ms, end_ms if flush else None
        )
    return _replay_with_bigint_windows(
        replay, stages, folder, lateness_ms, events.limit(0) if flush else None
    )


def _replay_with_native_windows(
    replay: FileStreamReplay,
    stages: Sequence[WindowStage],
    folder: str,
    lateness_ms: int,
    end_ms: int | None,
) -> DataFrame:
    rows = with_watermark_clock(replay.stream(), lateness_ms)
    for stage in stages:
        rows = rows.withColumns(dict(stage.derived))
        rows = aggregate_closed_windows(
            rows, stage.keys, stage.windows, stage.aggregates
        )
    results = rows.drop(CLOCK_COL)
    path = f"{folder}/results"
    query = start_parquet_append(results, path, get_checkpoint_path(folder))
    try:
        replay.play(query)
        if end_ms is not None:
            # A sentinel row advances the watermark to close all real windows. Its own never closes.
            replay.land_row("end-of-input", **{EVENT_TIME: long(end_ms)})
            query.processAllAvailable()
    finally:
        query.stop()
    return results.sparkSession.read.schema(results.schema).parquet(path)


def _replay_with_bigint_windows(
    replay: FileStreamReplay,
    stages: Sequence[WindowStage],
    folder: str,
    lateness_ms: int,
    final_batch: DataFrame | None,
) -> DataFrame:
    stream, runs = replay.stream(), []
    for index, stage in enumerate(stages):
        watermark = HoldBack(0 if index else lateness_ms, per_event=False)
        query = WindowedQuery(stage.keys, stage.windows, stage.aggregates, watermark)
        runs.append(WindowedRun(stream.sparkSession, query, f"{folder}/level-{index}"))

    def process_batch(
        rows: DataFrame, batch_id: int | str, flush: bool = False
    ) -> None:
        for stage, run in zip(stages, runs):
            run.process(
                rows.withColumns({**stage.derived, SEQ: F.col(EVENT_TIME)}),
                batch_id,
                flush,
            )
            rows = run.journal.output(WINDOWS, batch_id).withColumn(
                EVENT_TIME, F.col(WINDOW_END) - 1
            )

    replay.play_and_stop(
        start_foreach_batch(stream, process_batch, get_checkpoint_path(folder))
    )
    if final_batch is not None:
        process_batch(final_batch, "flush", flush=True)
    return runs[-1].windows().drop(CLOSED_BY)
