"""Tests for user-defined window assigners, including the business calendar."""

from bisect import bisect_right
from collections import defaultdict
from datetime import date
from statistics import fmean

import pandas as pd
import pytest
from dateutil.easter import easter
from pyspark.errors import PythonException

from tests.brute_force import (
    Event,
    Outcome,
    create_shuffled_df,
    generate_disordered_events,
    with_watermarks,
)
from tests.comparing import assert_rows
from tests.feeding import run_with_restarts
from tideline import (
    CodedWindows,
    HoldBack,
    WindowedQuery,
    aggregate_windows,
    run_to_folder,
)
from tideline.functions import coded_windows
from tideline.functions.aggregates import build_measures
from tideline.functions.business_days import easter_sunday
from tideline.jobs.delivery_windows import HEAD_OFFICE_CALENDAR, business_day_windows


def by_divisors(time_ms):
    """Return a window of d * 100 ms for each d in (2, 3, 5) that divides the 100 ms pane index."""
    pane = time_ms // 100
    return [
        (pane * 100, (pane + d) * 100, f"by {d}") for d in (2, 3, 5, 5) if pane % d == 0
    ]


def assign_windows_per_event(watermarked_events):
    outcome = Outcome()
    for event, watermark in watermarked_events:
        for start, end, kind in set(by_divisors(event.event_ms)):
            if end <= watermark:
                outcome.late.append(((*event, kind), start, end))
            else:
                outcome.windows.setdefault((event.key, kind, start, end), []).append(
                    event
                )
    return outcome


def berlin_time_to_millis(local_time):
    return int(pd.Timestamp(local_time, tz="Europe/Berlin").timestamp()) * 1000


@pytest.mark.parametrize("overlap, most_broadcast", [(2, 1000), (9, 0)])
def test_custom_window_assigner_matches_brute_force(
    spark, folder, monkeypatch, overlap, most_broadcast
):
    monkeypatch.setattr(coded_windows, "MAX_BROADCAST_WINDOWS", most_broadcast)
    windows = CodedWindows("divisors", by_divisors, 100, ("kind",), overlap)
    events = generate_disordered_events(41, 600)
    measures = build_measures("value", "sum")
    batch_result_df = aggregate_windows(
        create_shuffled_df(spark, events), ["key"], windows, measures
    )
    assert_rows(
        batch_result_df,
        assign_windows_per_event(with_watermarks(events)).window_rows(sum),
    )

    query = WindowedQuery(["key"], windows, measures, HoldBack(150))
    run = run_with_restarts(spark, query, folder, [events[:250], [], events[250:]])
    expected = assign_windows_per_event(with_watermarks(events, 150))
    assert_rows(run.windows().drop("closed_by"), expected.window_rows(sum))
    assert_rows(run.late(), expected.late_rows())
    assert_rows(run.untimed(), [event for event in events if event.event_ms is None])


def test_assigner_is_called_once_per_distinct_pane(spark, folder):
    call_count = spark.sparkContext.accumulator(0)

    def assign_one_second_window(time_ms):
        call_count.add(1)
        return [(time_ms, time_ms + 1000)]

    windows = CodedWindows("seconds", assign_one_second_window, pane_ms=1000)
    query = WindowedQuery([], windows, build_measures("value"), HoldBack(0))
    events_df = create_shuffled_df(
        spark, [Event(n, "z", 1.0, n) for n in range(-2000, 3000)]
    )
    assert (
        run_to_folder(query, events_df, folder).summary().n_windows
        == call_count.value
        == 5
    )


@pytest.mark.parametrize(
    "window, complaint", [((-10, 0), "does not hold"), ((0, 15), "off its")]
)
def test_rejects_invalid_window_bounds(spark, window, complaint):
    with pytest.raises(PythonException, match=complaint):
        CodedWindows("bad", lambda time: [window], 10).assign(
            create_shuffled_df(spark, [(1, "z", 1.0, 0)])
        )


def test_easter_sunday_matches_dateutil_for_all_supported_years():
    assert all(easter_sunday(year) == easter(year) for year in range(1899, 3001))


def test_calendar_periods_at_boundaries_and_across_easter_dst_transition():
    def get_periods(local_time, offset_ms=0):
        return list(
            HEAD_OFFICE_CALENDAR.periods_at(
                berlin_time_to_millis(local_time) + offset_ms
            )
        )

    thursday = berlin_time_to_millis("2024-03-28 18:00")
    tuesday = berlin_time_to_millis("2024-04-02 18:00")
    holiday_period = (thursday, tuesday, "settlement")
    assert tuesday - thursday == (5 * 24 - 1) * 3_600_000
    assert [end for _, end, _ in get_periods("2024-03-28 18:00", -1)] == [
        thursday,
        thursday,
    ]
    assert (
        get_periods("2024-03-28 18:00")
        == get_periods("2024-04-01 12:00")
        == [holiday_period]
    )
    assert get_periods("2024-04-02 08:00", -1) == [holiday_period]
    assert get_periods("2024-04-02 08:00") == [
        holiday_period,
        (tuesday - 36_000_000, tuesday, "office"),
    ]
    assert not list(HEAD_OFFICE_CALENDAR.periods_at(2**62))


def test_business_day_windows(spark, duck, data_dir):
    holidays = [date(2024, 3, 29), date(2024, 4, 1), date(1970, 1, 1)]
    business_days = [
        day
        for date_range in (("1969-12-29", "1970-01-09"), ("2024-01-15", "2024-04-30"))
        for day in pd.bdate_range(*date_range, freq="C", holidays=holidays).date
    ]
    close_times = [berlin_time_to_millis(f"{day} 18:00") for day in business_days]
    deliveries = duck.sql(
        """SELECT route_key, duration_s, event_ms, max(event_ms) OVER earlier - 500
           FROM deliveries WHERE event_ms IS NOT NULL WINDOW earlier AS
           (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    )
    windows = defaultdict(lambda: ([], []))
    for route, duration, event_ms, watermark in deliveries.fetchall():
        day_index = bisect_right(close_times, event_ms)
        starts = {
            "settlement": close_times[day_index - 1],
            "office": close_times[day_index] - 36_000_000,
        }
        for kind, start in starts.items():
            if start <= event_ms:
                is_late = watermark is not None and close_times[day_index] <= watermark
                windows[kind, route, start, close_times[day_index]][is_late].append(
                    duration
                )
    expected = [
        (*window, len(on_time), len(late), fmean(non_null) if non_null else None)
        for window, (on_time, late) in windows.items()
        for non_null in [[duration for duration in on_time if duration is not None]]
    ]
    assert_rows(business_day_windows(spark, data_dir), expected)
