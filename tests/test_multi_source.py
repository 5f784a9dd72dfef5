"""Tests for multi-source feeds: sequencing logs with no global order and handling idle sources."""

import math
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    SCHEMA,
    Event,
    create_shuffled_df,
    generate_disordered_events,
    with_watermarks,
)
from tests.comparing import assert_rows
from tideline import (
    HoldBack,
    Logs,
    LogSequencer,
    Session,
    SlowestActive,
    SourceWatermarks,
    Supplied,
    Tumbling,
    WindowedQuery,
    WindowedRun,
)
from tideline.functions.aggregates import build_measures
from tideline.functions.times import LONG_MAX, LONG_MIN
from tideline.operators.idle_sources import min_over_covering_intervals
from tideline.operators.logs import MissingOffset
from tideline.runtime.scratch import materialize

LOG_SCHEMA = "log string, place bigint, arrival_ms bigint, key string, value double, event_ms bigint"
MULTI_SOURCE_SCHEMA = f"{SCHEMA}, source string, arrival_ms bigint"


class RecordingConsumer:
    """Record the ``seq``, log and offset of every row in each batch."""

    def __init__(self):
        self.batches, self.flushed = {}, False

    def process(self, events, batch_id):
        self.batches[batch_id] = sorted(
            map(tuple, events.select("seq", "log", "place").collect())
        )

    def flush(self):
        self.flushed = True


def logs(*names):
    return Logs(names, "log", "place", "arrival_ms")


def entries(spark, *rows):
    return create_shuffled_df(spark, rows, LOG_SCHEMA).coalesce(1)


@pytest.mark.parametrize("seed", [1, 2])
def test_sequencing_is_independent_of_log_interleaving(
    spark, folder, finely_split, seed
):
    data_rng = Random(0)
    delivery_rng = Random(seed)
    names = ["b", "B", "￿", "\U0001f642"]
    by_log = {name: [] for name in names}
    for i, event in enumerate(generate_disordered_events(61, 400)):
        name = data_rng.choices(names, [6, 2, 1, 1])[0]
        arrival_ms = i // 9 - data_rng.randrange(3)
        by_log[name].append((name, len(by_log[name]), arrival_ms, *event[1:]))
    sortable_rows = [
        (max_arrival_ms, row[0].encode(), row)
        for rows in by_log.values()
        for max_arrival_ms, row in zip(accumulate((row[2] for row in rows), max), rows)
    ]
    feed = [(*row, seq) for seq, (_, _, row) in enumerate(sorted(sortable_rows), 1)]
    delivered = sorted(
        feed + delivery_rng.sample(feed, 60),
        key=lambda row: row[-1] + delivery_rng.gauss(0, 30),
    )

    query = WindowedQuery(
        ["key"], Tumbling(300), build_measures("value", "sum"), HoldBack(100)
    )
    for batch_id in range(2):
        run = WindowedRun(spark, query, f"{folder}/run")
        sequencer = LogSequencer(spark, logs(*names), run, f"{folder}/logs")
        sequencer.process(entries(spark, *delivered[230 * batch_id :][:230]), batch_id)
    assert 0 < sequencer.held().count() < 100
    sequencer.flush()

    assert_rows(sequencer.feed(), feed)
    events = [Event(row[-1], *row[3:6]) for row in feed]
    expected = brute_force.fixed_windows(with_watermarks(events, 100), 300, 300)
    assert_rows(run.windows().drop("closed_by"), expected.window_rows(sum))
    assert run.summary().n_late == len(expected.late) > 0


def test_rows_are_released_as_soon_as_their_order_is_final(spark, folder):
    consumer = RecordingConsumer()
    sequencer = LogSequencer(spark, logs("a", "b"), consumer, folder)
    sequencer.process(entries(spark, ("b", 0, 10), ("a", 1, 5)), 0)
    sequencer.process(entries(spark, ("a", 0, 10), ("a", 0, 10), ("a", 3, 12)), 1)
    with pytest.raises(MissingOffset, match="offset 2 of 'a'"):
        sequencer.flush()
    assert not consumer.flushed
    sequencer.process(entries(spark, ("a", 2, 11), ("a", 1, 5)), 2)
    sequencer.process(entries(spark), 1)
    sequencer.flush()
    expected = [
        [],
        [(1, "a", 0), (2, "a", 1)],
        [(3, "b", 0)],
        [(4, "a", 2), (5, "a", 3)],
    ]
    assert list(consumer.batches.values()) == expected and consumer.flushed
    with pytest.raises(ValueError, match="flushed"):
        sequencer.process(entries(spark), 3)


@pytest.fixture
def stored(monkeypatch):
    """Capture the scratch tables materialized during sequencing."""
    tables = []

    def materialize_spy(df, label):
        tables.append(materialize(df, label))
        return tables[-1]

    monkeypatch.setattr("tideline.operators.logs.materialize", materialize_spy)
    return tables


def test_rows_far_past_an_offset_gap_are_buffered_without_sorting(spark, stored):
    rows = [("a", n, n) for n in range(1000) if not 64 <= n < 128]
    rows += [("b", n, n) for n in range(1000) if n != 70]
    input_df = entries(spark, *rows, ("b", 150, 150))
    released_df, buffered_df, cursors = logs("a", "b").sequence(input_df, final=False)
    feed = sorted(rows, key=lambda row: (row[2], row[0]))[:127]
    expected = [(seq, *row[:2]) for seq, row in enumerate(feed, 1)]
    assert_rows(released_df.select("seq", "log", "place"), expected)
    assert_rows(
        buffered_df.select("log", "place", "arrival_ms"),
        [row for row in rows if row not in feed],
    )
    assert cursors == {"a": (64, 63), "b": (63, 62)}
    assert [table.n_rows for table in stored] == [64 + 191]
    with pytest.raises(MissingOffset, match="offset 64 of 'a'"):
        logs("a", "b").sequence(input_df)


def test_duplicates_and_gaps_are_detected_with_one_materialization(
    spark, finely_split, stored
):
    # The first row's arrival time is the running maximum for all of "a", even past its offset gaps.
    rows = [("a", n, 50 - n) for n in range(30) if n not in (12, 20)]
    rows += [("b", n, 45 + n) for n in range(10)]
    released_df, buffered_df, cursors = logs("a", "b").sequence(
        entries(spark, *rows * 3), final=False
    )
    feed = [*(("b", n) for n in range(5)), *(("a", n) for n in range(12))]
    expected = [(seq, *row) for seq, row in enumerate(feed, 1)]
    assert_rows(released_df.select("seq", "log", "place"), expected)
    assert_rows(
        buffered_df.select("log", "place"),
        [row[:2] for row in rows if row[:2] not in feed],
    )
    assert cursors == {"a": (12, 50), "b": (5, 49)}
    assert [table.n_rows for table in stored] == [len(rows)]


@pytest.mark.parametrize(
    "row", [("c", 0, 1), ("a", None, 1), ("a", -1, 1), ("a", 0, None)]
)
def test_rejects_invalid_log_offset_or_arrival_time(spark, row):
    with pytest.raises(ValueError, match="declared log"):
        logs("a").sequence(entries(spark, row))


def expected_watermark_advances(rows, idle_ms, lateness_ms):
    """Yield (seq, new watermark) for each row that advances the watermark."""
    max_event_ms = {}
    last_seen_ms = {}
    watermark = -math.inf
    for seq, _, _, event_ms, source, arrival_ms in sorted(
        row for row in rows if row[3] is not None
    ):
        max_event_ms[source] = max(event_ms, max_event_ms.get(source, event_ms))
        last_seen_ms[source] = max(arrival_ms, last_seen_ms.get(source, arrival_ms))
        active = (
            name
            for name in last_seen_ms
            if max(last_seen_ms.values()) - last_seen_ms[name] < idle_ms
        )
        if (candidate := min(map(max_event_ms.get, active)) - lateness_ms) > watermark:
            watermark = candidate
            yield seq, candidate


def rises(marks_df):
    watermark = -math.inf
    return [
        (seq, watermark := mark)
        for seq, mark in sorted(marks_df.collect())
        if mark > watermark
    ]


def generate_multi_source_feed(seed, n_sources):
    """Generate a feed with sources that join late, go temporarily idle or have a null name."""
    rng = Random(seed)
    names = [None, *map(str, range(n_sources))]
    return [
        (*event, rng.choice(active_sources), 10 * i - rng.randrange(25))
        for i, event in enumerate(generate_disordered_events(seed, 600))
        for active_sources in [names[: 1 + i // 40 * 7 % len(names)]]
    ]


def test_min_over_covering_intervals_matches_brute_force():
    rng = np.random.default_rng(0)
    positions = np.arange(300)
    values = rng.integers(-50, 50, 300)
    ends = np.clip(positions + rng.choice([-3, 0, 1, 2, 3, 8, 9, 70], 300), 0, 300)
    expected = [
        values[(positions <= p) & (p < ends)].min(initial=LONG_MAX) for p in positions
    ]
    assert min_over_covering_intervals(ends, values).tolist() == expected


@pytest.mark.parametrize(
    "n_sources, idle_ms", [(3, 1), (4, 200), (150, 400), (5, LONG_MAX)]
)
def test_watermarks_match_brute_force_across_range_partitions(
    spark, finely_split, n_sources, idle_ms
):
    rows = generate_multi_source_feed(n_sources, n_sources)
    strategy = SlowestActive("source", "arrival_ms", idle_ms, 7)
    marks_df, _ = strategy.advance(create_shuffled_df(spark, rows, MULTI_SOURCE_SCHEMA))
    assert rises(marks_df) == list(expected_watermark_advances(rows, idle_ms, 7))


def test_source_goes_idle_at_exact_timeout_and_rejoins_without_lowering_watermark(
    spark,
):
    events = [("slow", 10, 0), ("fast", 500, 99), ("fast", 600, 100), ("slow", 20, 101)]
    events += [
        ("fast", 900, 102),
        ("slow", 700, 103),
        ("old", 1, LONG_MIN),
        ("new", 950, LONG_MAX),
    ]
    rows = [
        (seq, "z", 1.0, time, name, arrival)
        for seq, (name, time, arrival) in enumerate(events, 1)
    ]
    strategy = SlowestActive("source", "arrival_ms", idle_ms=100)
    marks_df, sources_df = strategy.advance(
        create_shuffled_df(spark, rows, MULTI_SOURCE_SCHEMA)
    )
    assert rises(marks_df) == [(1, 10), (3, 600), (6, 700), (8, 950)]
    assert ("slow", 700, 103) in sources_df.collect()


def test_results_are_unaffected_by_batching_restarts_and_consumer_failures(
    spark, folder
):
    rows = generate_multi_source_feed(8, 4)
    strategy = SlowestActive("source", "arrival_ms", 200, 50)
    query = WindowedQuery(
        ["key"], Session(90), build_measures("value", "sum"), Supplied()
    )

    def create_stage(consumer):
        return SourceWatermarks(spark, strategy, consumer, f"{folder}/sources")

    for batch_id, (start, end) in enumerate([(0, 205), (205, 205), (205, 600)]):
        batch_df = create_shuffled_df(spark, rows[start:end], MULTI_SOURCE_SCHEMA)
        with pytest.raises(AttributeError):
            create_stage(None).process(batch_df, batch_id)
        run = WindowedRun(spark, query, f"{folder}/run")
        create_stage(run).process(batch_df, batch_id)
    create_stage(run).flush()

    events = [Event(*row[:4]) for row in rows]
    marks = list(expected_watermark_advances(rows, 200, 50))
    expected = brute_force.session_windows(with_watermarks(events, marks=marks), 90)
    assert rises(create_stage(run).marks()) == marks
    assert_rows(run.windows().drop("closed_by"), expected.window_rows(sum))
    assert_rows(run.late().drop("source", "arrival_ms"), expected.late_rows())
    assert_rows(run.untimed(), [row for row in rows if row[3] is None])
