import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.brute_force import create_shuffled_df
from tests.comparing import assert_rows
from tideline import CustomWindows, HoldBack, Session, Sliding, Tumbling
from tideline.functions import calendars
from tideline.functions.times import DAY_MS, HOUR_MS
from tideline.functions.windows import in_window, nested, window


def at(spark, *times):
    return create_shuffled_df(spark, [(time,) for time in times], "event_ms bigint")


def test_window_includes_start_and_excludes_end(spark):
    times_df = at(spark, 999, 1000, 1500, 1999, 2000, 2001, None)
    in_window_df = times_df.filter(in_window("event_ms", F.lit(1000), F.lit(2000)))
    assert_rows(in_window_df, [(1000,), (1500,), (1999,)])


@pytest.mark.parametrize(
    ("windows", "starts"),
    [
        (Tumbling(1000), {0: [0], 999: [0], 1000: [1000], 2500: [2000], None: []}),
        (Tumbling(1000), {-1: [-1000], -1000: [-1000], -1001: [-2000]}),
        (
            Sliding(1000, 500),
            {0: [-500, 0], 499: [-500, 0], 500: [0, 500], -1: [-1000, -500]},
        ),
        (
            Sliding(1000, 300),
            {0: [-900, -600, -300, 0], 100: [-600, -300, 0], None: []},
        ),
        (
            Sliding(300, 1000),
            {100: [0], 299: [0], 300: [], 500: [], -701: [-1000], None: []},
        ),
    ],
)
def test_window_assignment(spark, windows, starts):
    expected = [
        (time, s, s + windows.size_ms)
        for time, window_starts in starts.items()
        for s in window_starts
    ]
    assert_rows(windows.assign(at(spark, *starts)), expected)


@pytest.mark.parametrize(
    ("size", "slide"), [(600, 600), (900, 300), (700, 300), (7, 1), (30, 70)]
)
def test_sliding_assigns_exactly_the_aligned_windows_containing_event_time(
    spark, size, slide
):
    times = random.Random(1).sample(range(-(10**7), 10**7), 500)
    candidates = (
        (time, start) for time in times for start in range(time - size + 1, time + 1)
    )
    expected = [
        (time, start, start + size) for time, start in candidates if start % slide == 0
    ]
    assert_rows(Sliding(size, slide).assign(at(spark, *times)), expected)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Tumbling(0),
        lambda: Tumbling(-1000),
        lambda: Tumbling(1.5),
        lambda: Sliding(0, 500),
        lambda: Sliding(1000, 0),
        lambda: Sliding(1000, -5),
        lambda: Session(0),
        lambda: HoldBack(-1),
        lambda: nested(1000, 0),
        lambda: calendars.cumulative_windows(1000, 300),
    ],
)
def test_invalid_settings_fail_fast(build):
    with pytest.raises(ValueError):
        build()


def test_custom_rule_can_assign_zero_or_multiple_windows(spark):
    def assign_windows(time):
        nearby_windows = F.array(window(time - 1, time + 1), window(time, time + 5))
        return F.when(time > 0, nearby_windows)

    assigned_df = CustomWindows("near", assign_windows).assign(at(spark, -3, 10, None))
    assert_rows(assigned_df, [(10, 9, 11), (10, 10, 15)])


def test_weeks_start_on_monday_and_months_include_leap_days(spark):
    def midnight_ms(*date_parts):
        return (date(*date_parts) - date(1970, 1, 1)).days * DAY_MS

    leap_day = midnight_ms(2024, 3, 1) - 1
    assert_rows(
        calendars.weeks_and_months().assign(at(spark, leap_day, -1)),
        [
            (leap_day, "week", midnight_ms(2024, 2, 26), midnight_ms(2024, 3, 4)),
            (leap_day, "month", midnight_ms(2024, 2, 1), midnight_ms(2024, 3, 1)),
            (-1, "week", midnight_ms(1969, 12, 29), midnight_ms(1970, 1, 5)),
            (-1, "month", midnight_ms(1969, 12, 1), 0),
        ],
    )


def test_local_days_handle_dst_transitions_including_at_midnight(spark):
    day_lengths = [
        ("America/New_York", date(2024, 3, 10), 23),
        ("Australia/Adelaide", date(2024, 4, 7), 25),
        ("America/Sao_Paulo", date(2018, 11, 4), 23),
        ("America/Havana", date(2023, 11, 5), 25),
        ("Asia/Kathmandu", date(1969, 12, 31), 24),
    ]
    zone, day = F.col("zone"), F.col("day")
    start = calendars.local_midnight(day, zone)
    end = calendars.local_midnight(F.date_add(day, 1), zone)
    checks_df = create_shuffled_df(
        spark, day_lengths, "zone string, day date, hours bigint"
    ).select(
        end - start == F.col("hours") * HOUR_MS,
        calendars.local_date(start, zone) == day,
        calendars.local_date(start - 1, zone) < day,
    )
    assert_rows(checks_df, [(True, True, True)] * len(day_lengths))


def test_time_zone_falls_back_to_utc_unless_exact_region_id(spark):
    invalid_zones = [
        "europe/paris",
        " Europe/Paris",
        "Mars/Base",
        "+01:00",
        "PST",
        "UTC+3",
        "",
        None,
    ]
    zones_df = create_shuffled_df(
        spark, [(name,) for name in [*invalid_zones, "Europe/Paris"]], "zone string"
    )
    assert_rows(
        zones_df.select("zone", calendars.region_or_utc(F.col("zone"))),
        [*((name, "UTC") for name in invalid_zones), ("Europe/Paris", "Europe/Paris")],
    )
