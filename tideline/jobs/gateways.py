"""Multi-source streaming jobs for gateways with independent ordering or progress."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, SEQ, WINDOW_START
from tideline.functions.aggregates import first_by, build_measures
from tideline.functions.times import SECOND_MS, long
from tideline.functions.windows import Tumbling
from tideline.jobs.common import (
    DEFAULT_LATENESS_MS,
    DEFAULT_WATERMARK,
    ZONE_KEYS,
    resolve_output_folder,
    windows_with_late_counts,
)
from tideline.operators.idle_sources import SlowestActive
from tideline.operators.lateness import with_closing_row
from tideline.operators.logs import Logs
from tideline.operators.watermarks import Supplied
from tideline.plans.query import WindowedQuery
from tideline.plans.run import WindowedRun
from tideline.sources.tables import read_table
from tideline.streaming.lossless import get_checkpoint_path
from tideline.streaming.multi_source import Consumer, LogSequencer, SourceWatermarks
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.start import start_foreach_batch

Stage = TypeVar("Stage", bound=Consumer)

# Idle timeout after which a gateway no longer holds back the watermark.
GATEWAY_IDLE_MS = 5 * SECOND_MS


def stream_idle_gateways(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream one-second fare totals with a watermark that waits for slow gateways but not idle ones.

    An idle gateway becomes active when it sends again, and its trips for windows that closed in the
    meantime are counted in ``n_late``. ``closing_seq`` identifies the trip that closed the window.
    """
    output_dir = resolve_output_folder(spark, output)
    query = WindowedQuery(
        ZONE_KEYS, Tumbling(SECOND_MS), build_measures("fare", "sum"), Supplied()
    )
    watermark_policy = SlowestActive(
        "gateway", "arrival_ms", GATEWAY_IDLE_MS, DEFAULT_LATENESS_MS
    )

    def create_stage() -> SourceWatermarks:
        return SourceWatermarks(
            spark,
            watermark_policy,
            WindowedRun(spark, query, output_dir),
            f"{output_dir}/sources",
        )

    replay = FileStreamReplay.in_order(
        read_table(spark, data_dir, "trips"), [SEQ], f"{output_dir}/replay"
    )
    watermarks = _replay_with_restart(replay, create_stage, output_dir).marks()
    windows = windows_with_late_counts(WindowedRun(spark, query, output_dir), "n")
    return with_closing_row(windows, watermarks, SECOND_MS)


def window_gateway_logs(
    replay: FileStreamReplay, gateways: Sequence[str], output_dir: str
) -> DataFrame:
    """Compute one-second fare totals and late trips from per-gateway logs, however they interleave.

    Trips have ``gateway`` and ``log_offset`` instead of ``seq``. Each is buffered until its position
    in the merged feed, ``feed_no``, is final. Each window row identifies its first trip.
    """
    spark = replay.stream().sparkSession
    position_cols = ("gateway", "log_offset")
    logs = Logs(gateways, *position_cols, "arrival_ms")
    aggregates = build_measures("fare", "sum") | {
        "first": first_by([SEQ], *position_cols)
    }
    query = WindowedQuery(ZONE_KEYS, Tumbling(SECOND_MS), aggregates, DEFAULT_WATERMARK)

    def create_stage() -> LogSequencer:
        return LogSequencer(
            spark, logs, WindowedRun(spark, query, output_dir), f"{output_dir}/logs"
        )

    _replay_with_restart(replay, create_stage, output_dir)
    run = WindowedRun(spark, query, output_dir)
    window_keys = (*ZONE_KEYS, WINDOW_START, WINDOW_END)
    kind = F.lit("window").alias("kind")
    windows = run.windows().select(kind, "first.*", *window_keys, "n", "fare_sum")
    late_trips = run.late().select(
        F.lit("late"), SEQ, *position_cols, *window_keys, long(1), "fare"
    )
    return windows.union(late_trips).withColumnRenamed(SEQ, "feed_no")


def _replay_with_restart(
    replay: FileStreamReplay, stage_factory: Callable[[], Stage], output_dir: str
) -> Stage:
    """Replay all input batches, restarting from the saved state midway, then flush."""
    replay.play_with_restart(
        lambda stream: start_foreach_batch(
            stream, stage_factory().process, get_checkpoint_path(output_dir)
        )
    )
    stage = stage_factory()
    stage.flush()
    return stage
