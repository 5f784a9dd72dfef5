"""Explicit schemas and a reader for the ride and delivery service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "trips": (
        "seq bigint, zone_key string, fare double, event_ms bigint, arrival_ms bigint, "
        "gateway string, trip_id bigint, rider_id bigint"
    ),
    "feed_marks": "seq bigint, watermark_ms bigint, gateway string",
    "trip_messages": "message_id bigint, arrival_ms bigint, payload string",
    "deliveries": (
        "delivery_id bigint, route_key string, duration_s bigint, event_ms bigint, "
        "arrival_ms bigint, courier_id bigint, city_id bigint, note string"
    ),
    "cities": "city_id bigint, city_name string, time_zone string",
    "report_periods": "period_id bigint, period_name string, start_ms bigint, end_ms bigint",
    "job_specs": (
        "spec_id bigint, window_kind string, agg_name string, size_ms bigint, slide_ms bigint, "
        "gap_ms bigint, lateness_ms bigint"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
