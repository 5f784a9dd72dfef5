"""Calendar-based window definitions and time zone helpers."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.times import (
    DAY_MS,
    date_to_millis,
    floor_to,
    long,
    millis_to_date,
    millis_to_wall_clock,
    wall_clock_to_millis,
)
from tideline.functions.windows import (
    CustomWindows,
    in_window,
    require_at_least,
    window,
)

# Midnight UTC on 1 January 1900 and 3000. Timestamps outside this range indicate a faulty clock.
CALENDAR_START_MS = -2_208_988_800_000
CALENDAR_END_MS = 32_503_680_000_000


def in_calendar_range(time: Column | str) -> Column:
    """Check whether ``time`` falls in the years 1900 to 2999."""
    return in_window(time, F.lit(CALENDAR_START_MS), F.lit(CALENDAR_END_MS))


def weeks_and_months() -> CustomWindows:
    """Return weekly (starting Monday) and monthly UTC windows, labelled by ``grain``."""

    def rule(time: Column) -> Column:
        date = millis_to_date(time)
        week_start = F.trunc(date, "week")
        month_start = F.trunc(date, "month")
        bounds = {
            "week": (week_start, F.date_add(week_start, 7)),
            "month": (month_start, F.add_months(month_start, 1)),
        }
        return F.array(
            *(
                window(date_to_millis(start), date_to_millis(end), grain=F.lit(grain))
                for grain, (start, end) in bounds.items()
            )
        )

    return CustomWindows("weeks_and_months", rule, pane_ms=DAY_MS, labels=("grain",))


def cumulative_windows(period_ms: int, step_ms: int) -> CustomWindows:
    """Return period-to-date windows that share a start and grow by ``step_ms`` to the period end."""
    require_at_least(1, period_ms=period_ms, step_ms=step_ms)
    if period_ms % step_ms:
        raise ValueError("step_ms must divide period_ms")

    def rule(time: Column) -> Column:
        start = floor_to(time, period_ms)
        ends = F.sequence(
            floor_to(time, step_ms) + step_ms, start + period_ms, long(step_ms)
        )
        return F.transform(ends, lambda end: window(start, end))

    name = f"cumulative({period_ms}, {step_ms})"
    return CustomWindows(name, rule, pane_ms=step_ms, overlap=period_ms // step_ms)


def region_or_utc(time_zone: Column) -> Column:
    """Return ``time_zone`` if it exactly matches an IANA Area/Location name, otherwise ``UTC``."""
    regions = " ".join(sorted(name for name in available_timezones() if "/" in name))
    return F.when(
        F.array_contains(F.split(F.lit(regions), " "), time_zone), time_zone
    ).otherwise("UTC")


def local_date(time: Column | str, time_zone: Column) -> Column:
    """Return the local date of ``time`` in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), time_zone, millis_to_wall_clock(time)).cast(
        "date"
    )


def local_midnight(date: Column, time_zone: Column) -> Column:
    """Return the start of ``date`` in ``time_zone`` as epoch millis, even if DST skips midnight."""
    return wall_clock_to_millis(
        F.convert_timezone(time_zone, F.lit("UTC"), date.cast("timestamp_ntz"))
    )
