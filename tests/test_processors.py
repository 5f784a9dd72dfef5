import random
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    SCHEMA,
    Event,
    create_shuffled_df,
    generate_disordered_events,
    aggregate_non_null_values,
    with_watermarks,
)
from tests.comparing import assert_rows
from tideline import HoldBack, Processor, ProcessorRun, process
from tideline.functions.windows import filter_timed_rows
from tideline.operators.watermarks import stamp
from tideline.processors import capped_sessions
from tideline.processors.capped_sessions import CappedSessionizer
from tideline.processors.count_batches import CountBatcher
from tideline.processors.reorder import ReorderBuffer
from tideline.processors.settlement import LANE_COL, SettlementProcessor


@pytest.fixture(autouse=True)
def small_chunks(spark, finely_split):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def run_processor_in_batches(
    spark, folder, events, processor, lateness_ms, key="key", schema=SCHEMA
):
    """Run the processor over unevenly sized batches, restarting before each, then flush."""
    for batch_id, batch in enumerate([events[:700], events[700:703], events[703:]]):
        run = ProcessorRun(spark, [key], processor, HoldBack(lateness_ms), folder)
        run.process(create_shuffled_df(spark, batch, schema), batch_id)
    run.flush()
    return run


def test_custom_processor_receives_all_events_per_key_in_order(spark):
    class LongestIncreasingRun(Processor):
        inputs = ("event_ms",)
        output = "length bigint"

        def start(self, carried_state):
            self.last, self.current, self.best = -np.inf, 0, 0

        def on_events(self, events):
            for event_ms in events["event_ms"]:
                self.current = self.current + 1 if event_ms > self.last else 1
                self.last, self.best = event_ms, max(self.best, self.current)
            return ()

        def flush(self):
            yield {"length": np.array([self.best])}

    times_by_key = {"a": [5, *range(40), 2], None: [3, 2, 1]}
    events = [
        Event(seq, key, 0.0, event_ms)
        for key in times_by_key
        for seq, event_ms in enumerate(times_by_key[key])
    ]
    assert_rows(
        process(create_shuffled_df(spark, events), ["key"], LongestIncreasingRun()),
        [("a", 40), (None, 1)],
    )
    assert_rows(
        process(create_shuffled_df(spark, []), ["key"], LongestIncreasingRun()), []
    )


@pytest.mark.parametrize("size", [1, 7, 400])
def test_count_batches(spark, size):
    events = generate_disordered_events(size)
    expected = []
    for key in {event.key for event in events}:
        key_events = [event for event in events if event.key == key]
        for start in range(0, len(key_events), size):
            batch = key_events[start : start + size]
            reason = "count" if len(batch) == size else "flush"
            batch_summary = (
                len(batch),
                batch[0].seq,
                batch[-1].seq,
                aggregate_non_null_values(batch, sum),
                reason,
            )
            expected.append((key, start // size + 1, *batch_summary))
    assert_rows(
        process(
            create_shuffled_df(spark, events), ["key"], CountBatcher("value", size)
        ),
        expected,
    )


def test_pickled_processor_resumes_across_batches(spark, folder):
    events = generate_disordered_events(7)
    processor = CountBatcher("value", 7)
    expected_df = process(
        filter_timed_rows(create_shuffled_df(spark, events)), ["key"], processor
    )
    assert_rows(
        run_processor_in_batches(spark, folder, events, processor, 0).results(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("lateness_ms", [0, 400])
def test_reorder(spark, folder, lateness_ms):
    events = generate_disordered_events(lateness_ms)
    expected, buffers_by_key = [], defaultdict(list)
    final_watermark_ms = max(event.event_ms or 0 for event in events) - lateness_ms
    for event, watermark in with_watermarks(events, lateness_ms):
        if event.event_ms < watermark:
            expected.append(
                (event.key, event.seq, event.event_ms, True, None, None, None)
            )
        else:
            buffers_by_key[event.key].append((event.event_ms, event.seq))
    for key, buffer in buffers_by_key.items():
        buffer.sort()
        for i, (event_ms, seq) in enumerate(buffer):
            gap_ms = event_ms - buffer[i - 1][0] if i else None
            reason = "watermark" if event_ms < final_watermark_ms else "flush"
            expected.append((key, seq, event_ms, False, i + 1, gap_ms, reason))
    watermarked_df = stamp(
        HoldBack(lateness_ms).feed(filter_timed_rows(create_shuffled_df(spark, events)))
    )
    assert_rows(
        process(watermarked_df, ["key"], ReorderBuffer(), final_watermark_ms), expected
    )
    assert_rows(
        run_processor_in_batches(
            spark, folder, events, ReorderBuffer(), lateness_ms
        ).results(),
        expected,
    )


@pytest.mark.parametrize("n_ids", [3, 300])
def test_settlement(spark, folder, n_ids):
    rng = random.Random(n_ids)
    events = [
        e._replace(key=rng.choice([None, *range(-1, n_ids)]))
        for e in generate_disordered_events(n_ids)
    ]
    final_watermark_ms = max(event.event_ms or 0 for event in events) - 50
    expected = brute_force.expected_hold_results(
        list(with_watermarks(events, 50)), 200, final_watermark_ms
    )
    processor = SettlementProcessor("key", "value", 200, n_lanes=3)
    schema = SCHEMA.replace("string", "bigint")
    run = run_processor_in_batches(
        spark, folder, events, processor, 50, LANE_COL, schema
    )
    assert_rows(run.results().drop(LANE_COL), expected)
    late_seqs = {row[1] for row in expected if row[0]}
    assert_rows(run.late(), [event for event in events if event.seq in late_seqs])


def test_idle_key_receives_final_watermark_before_flush(spark):
    class IdleKeyDetector(Processor):
        inputs = ("event_ms",)
        output = "last_ms bigint"

        def start(self, carried_state):
            self.last_ms = None

        def on_events(self, events):
            self.last_ms = events["event_ms"].max()
            return ()

        def on_watermark(self, watermark_ms):
            if self.last_ms + 100 <= watermark_ms:
                yield {"last_ms": np.array([self.last_ms])}

    events_df = create_shuffled_df(
        spark, [Event(1, "idle", 0.0, 0), Event(2, "busy", 0.0, 1)]
    )
    assert_rows(
        process(events_df, ["key"], IdleKeyDetector(), watermark_ms=100), [("idle", 0)]
    )


@pytest.mark.parametrize(
    ("gap_ms", "cap_ms", "block_sessions"),
    [(100, 400, 8), (10**6, 300, 3), (150, 1000, 1), (50, 1, 8), (900, 200, 1)],
)
def test_capped_sessions(spark, monkeypatch, gap_ms, cap_ms, block_sessions):
    monkeypatch.setattr(capped_sessions, "BLOCK_SESSIONS", block_sessions)
    rng = random.Random(cap_ms)
    events = [
        e._replace(value=rng.choice([None, -3, 2**53 + 1]))
        for e in generate_disordered_events(cap_ms)
    ]
    events_df = create_shuffled_df(spark, events, SCHEMA.replace("double", "bigint"))
    assert_rows(
        process(events_df, ["key"], CappedSessionizer("value", gap_ms, cap_ms)),
        brute_force.capped_sessions(events, gap_ms, cap_ms),
    )


def test_batch_processes_only_keys_with_new_events_or_expired_timers(spark, folder):
    class WatermarkRecorder(Processor):
        inputs = ("value",)
        output = "watermark_ms bigint"

        def start(self, carried_state):
            self.deadline = None

        def on_events(self, events):
            self.deadline = int(events["value"][-1])
            return ()

        def on_watermark(self, watermark_ms):
            yield {"watermark_ms": [watermark_ms]}

        def next_deadline(self):
            return self.deadline

    first_batch = [(1, "due", 500.0, 0), (2, None, 501.0, 0), (3, "active", 9000.0, 0)]
    run = ProcessorRun(spark, ["key"], WatermarkRecorder(), HoldBack(0), folder)
    for batch_id, rows in enumerate(
        [first_batch, [(4, "active", 9000.0, 500)], [(5, "new", 9000.0, 501)]]
    ):
        run.process(create_shuffled_df(spark, rows), batch_id)
    expected_calls = [
        ("due", 500),
        ("active", 500),
        ("due", 501),
        (None, 501),
        ("new", 501),
    ]
    assert_rows(run.results().filter("watermark_ms > 0"), expected_calls)
    assert run.journal.state().count() == 4
