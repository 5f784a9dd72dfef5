"""Tests for the physical plan properties that determine whether the operators scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.brute_force import Event, create_shuffled_df, generate_disordered_events
from tests.comparing import assert_rows
from tideline import HoldBack, Session, Sliding, WindowedQuery, WindowedRun, process
from tideline.functions.aggregates import build_measures
from tideline.jobs import delivery_windows, diagnostics, sessions, trip_windows
from tideline.operators import rescues
from tideline.operators.intervals import join_spans
from tideline.operators.lateness import assign_windows
from tideline.operators.processors import SEGMENT
from tideline.operators.watermarks import stamp
from tideline.processors.capped_sessions import CappedSessionizer
from tideline.processors.count_batches import CountBatcher
from tideline.processors.reorder import ReorderBuffer
from tideline.runtime.session import fallback_settings
from tideline.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_key(spark):
    """Return a feed with a single hot key and no inactivity gaps."""
    row_id = F.col("id")
    columns = {
        "seq": row_id,
        "key": F.lit("hot"),
        "value": row_id % 7,
        "event_ms": row_id * 10,
    }
    return HoldBack(0).feed(spark.range(80_000).withColumns(columns))


def test_bulk_job_reads_three_columns_and_shuffles_once(spark, data_dir, plan):
    plan_text = plan(trip_windows.bulk_tumbling_totals(spark, data_dir))
    assert (
        "ReadSchema: struct<zone_key:string,fare:double,event_ms:bigint>" in plan_text
    )
    assert "PushedFilters: [IsNotNull(event_ms)]" in plan_text
    assert plan_text.count("Exchange") == 1 and "partial_sum" in plan_text


def test_fixed_window_lateness_check_does_not_shuffle_events(spark, data_dir, plan):
    feed = HoldBack(500).feed(read_table(spark, data_dir, "trips"))
    plan_above_scan = plan(assign_windows(feed, Sliding(1000, 500))).partition(
        "FileScan"
    )[0]
    assert "BroadcastHashJoin" in plan_above_scan
    assert not re.search("Exchange|Sort", plan_above_scan)


@pytest.mark.parametrize("flush", [True, False])
def test_run_scans_input_three_times(spark, folder, flush):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = create_shuffled_df(spark, generate_disordered_events(0, 200))
    query = WindowedQuery(
        ["key"], Sliding(1000, 500), build_measures("value"), HoldBack(500)
    )
    WindowedRun(spark, query, folder).process(
        events_df.mapInArrow(count_rows, events_df.schema), 0, flush
    )
    assert rows_read.value == 3 * 200


def test_rescue_scans_long_backlog_once_and_skips_other_late_events(spark, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)
    rescue_processor_cls = rescues._RescueLimits

    def process_with_row_count(df, keys, processor):
        def count_rows(batches):
            for batch in batches:
                rows_scanned.add(
                    len(batch) * isinstance(processor, rescue_processor_cls)
                )
                yield batch

        return process(df.mapInArrow(count_rows, df.schema), keys, processor)

    monkeypatch.setattr(rescues, "process", process_with_row_count)
    monkeypatch.setattr(rescues, "QUEUE_ROWS", 500)
    backlog_events = [Event(2 * n, "backlog", 1.0, -70 * n) for n in range(4001)]
    isolated_events = [Event(2 * n + 1, "other", 1.0, -1000 * n) for n in range(4001)]
    query = WindowedQuery(["key"], Session(100), build_measures("value"), HoldBack(0))
    windows_df = query.evaluate(
        create_shuffled_df(spark, backlog_events + isolated_events)
    ).windows
    assert_rows(windows_df, [("backlog", -280_000, 100, 4001), ("other", 0, 100, 1)])
    assert rows_scanned.value == 4000


def test_span_join_splits_skewed_timestamp_across_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    skewed_df = spark.range(80_000).withColumns(
        {"key": F.col("id") % 1, "event_ms": F.col("id") % 1}
    )
    spans_df = create_shuffled_df(
        spark, [(0, 0, 10)], "key long, window_start_ms long, window_end_ms long"
    )
    with fallback_settings(spark, settings):
        joined_df = join_spans(skewed_df, spans_df, ["key"], "event_ms", 100)
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("id") >= 0))
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 80_000 / 5


def test_top_zones_limit_is_applied_before_shuffle(spark, data_dir, plan):
    plan_text = plan(trip_windows.top_zones_per_minute(spark, data_dir))
    assert re.search("WindowGroupLimit .* Partial", plan_text)


@pytest.mark.parametrize(
    "job",
    [
        delivery_windows.period_totals,
        delivery_windows.trailing_week_windows,
        diagnostics.watermark_progress,
        sessions.trip_session_labels,
        trip_windows.window_fare_spread,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, data_dir, plan, job):
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", plan(job(spark, data_dir))
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_watermark_assignment_is_distributed_across_tasks(one_key, keys):
    partition_sizes = (
        stamp(one_key, keys)
        .groupBy(F.spark_partition_id())
        .agg(F.count("wm_before"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 80_000 / 5


@pytest.mark.parametrize(
    "processor",
    [
        CountBatcher("value", 100),
        ReorderBuffer(),
        CappedSessionizer("value", 100, 10_000),
    ],
)
def test_processors_split_gapless_hot_key_into_segments(one_key, processor):
    segmented_df = processor.split(processor.prepare(stamp(one_key)), ["key"])
    assert (
        max(size for _, size in segmented_df.groupBy(SEGMENT).count().collect())
        < 80_000 / 5
    )
