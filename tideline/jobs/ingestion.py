"""Jobs that ingest raw messages, generate synthetic events or simulate out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.columns import EVENT_TIME
from tideline.functions.windows import filter_timed_rows
from tideline.jobs.common import ZONE_KEYS, resolve_output_folder
from tideline.jobs.upserts import open_zone_minute_table
from tideline.sources.events import to_events
from tideline.sources.messages import (
    MESSAGE_ID_COL,
    STATUS_OK,
    STATUS_COL,
    MessageStore,
)
from tideline.sources.synthetic import Disorder, Load
from tideline.sources.tables import read_table
from tideline.streaming.lossless import get_checkpoint_path
from tideline.streaming.replay import FileStreamReplay
from tideline.streaming.start import start_foreach_batch


def ingest_trip_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate raw messages, store valid events, quarantine the rest and return each message's status.

    Ingestion is idempotent: a rerun into the same folder adds only new messages.
    """
    store = MessageStore(spark, resolve_output_folder(spark, output))
    store.ingest(read_table(spark, data_dir, "trip_messages"))
    valid_df = store.events().select(
        MESSAGE_ID_COL,
        F.lit(STATUS_OK).alias(STATUS_COL),
        *ZONE_KEYS,
        "fare",
        EVENT_TIME,
    )
    return valid_df.unionByName(
        store.quarantine().select(MESSAGE_ID_COL, STATUS_COL), allowMissingColumns=True
    )


def stream_message_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw message files, quarantine invalid messages and upsert totals per zone and minute.

    Each message is counted exactly once, regardless of lateness, duplicates or restarts. A window
    bound that would overflow BIGINT is null.
    """
    output_dir = resolve_output_folder(spark, output)

    def start_query(stream: DataFrame) -> StreamingQuery:
        store = MessageStore(spark, f"{output_dir}/messages")
        totals_table = open_zone_minute_table(spark, f"{output_dir}/totals")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            totals_table.upsert(store.ingest(batch_df, batch_id), batch_id)

        return start_foreach_batch(
            stream, process_batch, get_checkpoint_path(output_dir)
        )

    messages = read_table(spark, data_dir, "trip_messages")
    FileStreamReplay.in_order(
        messages, [MESSAGE_ID_COL], f"{output_dir}/replay"
    ).play_with_restart(start_query)
    return open_zone_minute_table(spark, f"{output_dir}/totals").results()


def synthetic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic events, as many as there are trips, for cluster sizing.

    Events are a millisecond apart, with eight uniformly distributed zones and fares from 1 up to 100.
    """
    return Load(start_ms=1_000_000).table(
        spark, read_table(spark, data_dir, "trips").count()
    )


def inject_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add deterministic delays and jitter to the ordered event table, for testing watermark delays.

    One event in twenty is ``delayed`` by up to two seconds; the others get up to 250 ms of jitter.
    """
    events = filter_timed_rows(
        to_events(read_table(spark, data_dir, "events"), ["event_id"], "value", "ts")
    )
    shifted_events = Disorder().apply(
        events.withColumn("original_ms", F.col(EVENT_TIME)), "event_id"
    )
    return shifted_events.select("event_id", "original_ms", EVENT_TIME, "delayed")
