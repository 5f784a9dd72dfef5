import math

import pytest

from tests.brute_force import (
    Event,
    create_shuffled_df,
    generate_disordered_events,
    with_watermarks,
)
from tests.comparing import assert_rows
from tideline import HoldBack, Sliding, Supplied, interleave
from tideline.functions.windows import filter_timed_rows
from tideline.operators.lateness import with_open_windows
from tideline.operators.watermarks import (
    slowest_source_watermarks,
    stamp,
    with_watermark_progress,
)

pytestmark = pytest.mark.usefixtures("finely_split")

WATERMARK_SCHEMA = "seq bigint, watermark_ms bigint"


def test_watermark_lags_max_event_time_and_is_monotonic(spark):
    events = [
        Event(seq, "z", 1.0, time) for seq, time in enumerate([1000, 500, 1000, 1200])
    ]
    progress_df = with_watermark_progress(
        HoldBack(100).feed(create_shuffled_df(spark, events))
    )
    assert_rows(
        progress_df.select("seq", "wm_before", "wm_after", "advanced"),
        [
            (0, None, 900, True),
            (1, 900, 900, False),
            (2, 900, 900, False),
            (3, 900, 1100, True),
        ],
    )


def test_supplied_watermark_applies_only_to_later_events_and_never_regresses(spark):
    events_df = create_shuffled_df(
        spark, [Event(seq, "z", 1.0, 10**6) for seq in (1, 2, 3, 9)]
    )
    watermarks_df = create_shuffled_df(
        spark, [(2, 500), (4, 100), (5, None)], WATERMARK_SCHEMA
    )
    watermarked_df = filter_timed_rows(stamp(interleave(events_df, watermarks_df)))
    assert_rows(
        watermarked_df.select("seq", "wm_before"),
        [(1, None), (2, None), (3, 500), (9, 500)],
    )


def test_supplied_watermarks_require_watermark_column(spark):
    with pytest.raises(ValueError, match="watermark_ms"):
        Supplied().feed(create_shuffled_df(spark, []))


def test_watermark_tracks_slowest_source(spark):
    events = generate_disordered_events(3)
    max_time_by_source = {
        event.key: -math.inf for event in events if event.event_ms is not None
    }
    expected = []
    for event, _ in with_watermarks(events):
        slowest_time = min(max_time_by_source.values())
        expected.append(
            (event.seq, None if math.isinf(slowest_time) else slowest_time - 40)
        )
        max_time_by_source[event.key] = max(
            max_time_by_source[event.key], event.event_ms
        )
    events_df = create_shuffled_df(spark, events)
    watermarked_df = filter_timed_rows(
        stamp(interleave(events_df, slowest_source_watermarks(events_df, "key", 40)))
    )
    assert_rows(watermarked_df.select("seq", "wm_before"), expected)


def test_counts_open_windows_after_each_event(spark):
    events = generate_disordered_events(4)
    open_windows, expected = set(), []
    for event, watermark in with_watermarks(events, 50):
        window_ends = range(event.event_ms // 100 * 100 + 200, event.event_ms, -100)
        open_windows |= {(event.key, end) for end in window_ends}
        open_windows = {
            window
            for window in open_windows
            if window[1] > max(watermark, event.event_ms - 50)
        }
        expected.append((event.seq, len(open_windows)))
    feed_df = HoldBack(50).feed(create_shuffled_df(spark, events))
    counts_df = with_open_windows(feed_df, ["key"], Sliding(200, 100))
    assert_rows(counts_df.select("seq", "n_open"), expected)
