"""Jobs that apply custom per-key logic through a stateful processor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, IS_LATE, WATERMARK, SEQ, EVENT_TIME
from tideline.functions.times import HOUR_MS, MINUTE_MS
from tideline.jobs.common import (
    COURIER_KEYS,
    DEFAULT_WATERMARK,
    SHIFT_GAP_MS,
    ZONE_KEYS,
    resolve_output_folder,
    read_watermarked_trips,
    read_timed_deliveries,
    read_trips_with_watermarks,
)
from tideline.operators.keyed_rules import apply_rules
from tideline.operators.lateness import with_closing_row
from tideline.operators.processors import Processor, process
from tideline.operators.watermarks import Supplied, WatermarkPolicy
from tideline.plans.run import ProcessorRun
from tideline.processors.busy_spells import BurstDetector
from tideline.processors.capped_sessions import CappedSessionizer
from tideline.processors.count_batches import CountBatcher
from tideline.processors.escalation import InactivityAlerter
from tideline.processors.reorder import ReorderBuffer
from tideline.processors.settlement import LANE_COL, SettlementProcessor
from tideline.sources.tables import read_table
from tideline.streaming.processors import start_processor
from tideline.streaming.replay import FileStreamReplay

# Approximate number of trips per bucket in the fare settlement job.
TRIPS_PER_BUCKET = 5_000


def hundred_trip_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares per zone in batches of 100 trips, flushing any partial batch at the end.

    Batches follow arrival order, so trips without an event time are included. ``closed_by`` is
    ``count`` for a full batch and ``flush`` for a zone's final partial batch.
    """
    batches = process(
        read_table(spark, data_dir, "trips"), ZONE_KEYS, CountBatcher("fare", size=100)
    )
    return batches.withColumnRenamed("total", "fare_sum")


def event_time_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each zone's trips in event-time order as the watermark passes them.

    This provides an ordered feed for consumers that cannot handle out-of-order events. A trip that
    arrives behind the watermark is marked late and is not numbered.
    """
    reordered = process(
        read_watermarked_trips(spark, data_dir), ZONE_KEYS, ReorderBuffer()
    )
    return reordered.select(
        SEQ, *ZONE_KEYS, EVENT_TIME, IS_LATE, "release_no", "pause_ms"
    )


def stream_event_time_reorder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reorder a trip stream across a restart, including late trips from the side output.

    A trip is appended once the watermark has passed it, even if its zone is idle.
    ``released_by`` distinguishes those trips from the ones emitted by the final flush.
    """
    run = _run_streaming_processor(
        read_table(spark, data_dir, "trips"), ReorderBuffer(), DEFAULT_WATERMARK, output
    )
    late_trips = run.late().select(
        SEQ, *ZONE_KEYS, EVENT_TIME, F.lit(True).alias(IS_LATE)
    )
    return late_trips.unionByName(
        run.results().filter(~F.col(IS_LATE)), allowMissingColumns=True
    )


def stream_busy_zone_spells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of trips per zone, emitting each when the gateway watermarks close it.

    A burst starts at 20 trips per minute and ends only below 5. This hysteresis prevents flapping
    near either threshold. Late trips are excluded from the counts and written to the side output.
    """
    detector = BurstDetector(MINUTE_MS, busy_from=20, calm_below=5)
    return _run_streaming_processor(
        read_trips_with_watermarks(spark, data_dir), detector, Supplied(), output
    ).results()


def ride_fare_settlement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Buffer each ride for two seconds to allow fare corrections, then settle it; report late trips.

    A settled row has the ride's latest fare and ``closing_wm``, the watermark that triggered
    settlement, which nearly always comes from another ride's trip. Rides still buffered at the end
    are flushed.
    """
    trips = read_table(spark, data_dir, "trips")
    processor = SettlementProcessor(
        "trip_id", "fare", hold_ms=2000, n_lanes=trips.count() // TRIPS_PER_BUCKET + 1
    )
    run = ProcessorRun(
        spark,
        [LANE_COL],
        processor,
        DEFAULT_WATERMARK,
        resolve_output_folder(spark, output),
    )
    run.process(trips, "all", flush=True)
    results = with_closing_row(
        run.results(), DEFAULT_WATERMARK.feed(trips), columns=[WATERMARK]
    )
    kind = F.when(F.col(IS_LATE), "late").otherwise("settled").alias("kind")
    closing_wm = F.col(f"closing_{WATERMARK}").alias("closing_wm")
    return results.select(kind, SEQ, "trip_id", "n", "fare", closing_wm, CLOSED_BY)


def capped_courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize deliveries into shifts capped at two hours, so always-active couriers emit results.

    ``first_ms`` and ``last_ms`` are the event times of a shift's first and last delivery.
    """
    sessionizer = CappedSessionizer(
        "duration_s", gap_ms=SHIFT_GAP_MS, cap_ms=2 * HOUR_MS
    )
    sessions = process(
        read_timed_deliveries(spark, data_dir), COURIER_KEYS, sessionizer
    )
    return sessions.withColumnRenamed("total", "duration_sum")


def zone_outage_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the zone inactivity rule and return the alerts it would have raised.

    A zone alerts after one minute without a trip, then with exponential backoff after two, four and
    so on. Each outage ends with a final alert, ``recovered`` or ``unresolved``.
    """
    trips = read_table(spark, data_dir, "trips").select(SEQ, *ZONE_KEYS, EVENT_TIME)
    return apply_rules(
        trips, ZONE_KEYS, InactivityAlerter(MINUTE_MS), DEFAULT_WATERMARK
    ).results


def _run_streaming_processor(
    events: DataFrame,
    processor: Processor,
    watermark_policy: WatermarkPolicy,
    output: str | None,
) -> ProcessorRun:
    output_dir = resolve_output_folder(events.sparkSession, output)
    FileStreamReplay.in_order(events, [SEQ], f"{output_dir}/replay").play_with_restart(
        lambda stream: start_processor(
            stream, ZONE_KEYS, processor, watermark_policy, output_dir
        )
    )
    run = ProcessorRun(
        events.sparkSession, ZONE_KEYS, processor, watermark_policy, output_dir
    )
    run.flush()
    return run
