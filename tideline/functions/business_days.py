"""Business calendar with fixed and Easter-relative holidays, and business-day windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from tideline.functions.calendars import CALENDAR_END_MS, CALENDAR_START_MS
from tideline.functions.coded_windows import CodedWindows
from tideline.functions.times import MINUTE_MS

# Movable holidays, as day offsets from Easter Sunday.
GOOD_FRIDAY_OFFSET = -2
EASTER_MONDAY_OFFSET = 1

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MILLISECOND = timedelta(milliseconds=1)
_DAY = timedelta(days=1)


def easter_sunday(year: int) -> date:
    """Return the date of Gregorian Easter, the first Sunday after the Paschal full moon."""
    golden_number = year % 19 + 1
    century = year // 100 + 1
    skipped_leap_days = 3 * century // 4 - 12
    lunar_correction = (8 * century + 5) // 25 - 5
    epact = (11 * golden_number + 20 + lunar_correction - skipped_leap_days) % 30
    if epact == 24 or (epact == 25 and golden_number > 11):
        epact += 1
    full_moon = date(year, 3, 21) + (23 - epact) % 30 * _DAY
    return full_moon + (7 - full_moon.isoweekday() % 7) * _DAY


@dataclass(frozen=True)
class BusinessCalendar:
    """Business days and local opening hours.

    Attributes:
        zone: an IANA time zone.
        fixed_holidays: holidays as ``(month, day)`` pairs.
        easter_holidays: holidays as day offsets from Easter Sunday.
        weekdays: the working days of the week, with Monday as 0.
    """

    zone: str
    opens: time
    closes: time
    fixed_holidays: tuple[tuple[int, int], ...] = ()
    easter_holidays: tuple[int, ...] = ()
    weekdays: tuple[int, ...] = (0, 1, 2, 3, 4)

    def __post_init__(self):
        ZoneInfo(self.zone)
        if self.opens >= self.closes or not set(self.weekdays) & set(range(7)):
            raise ValueError(
                "a business must open before it closes, on some day of the week"
            )

    def is_business_day(self, day: date) -> bool:
        return (
            day.weekday() in self.weekdays
            and (day.month, day.day) not in self.fixed_holidays
            and (day - easter_sunday(day.year)).days not in self.easter_holidays
        )

    def windows(self, pane_ms: int = 15 * MINUTE_MS) -> CodedWindows:
        """Return a window definition based on :meth:`periods_at`, labelled by ``kind``.

        Opening and closing times must be aligned to multiples of ``pane_ms`` in UTC.
        """
        return CodedWindows(repr(self), self.periods_at, pane_ms, labels=("kind",))

    def periods_at(self, time_ms: int) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start_ms, end_ms, kind)`` for each period that contains ``time_ms``.

        Only the years 1900 to 2999 are supported; other timestamps yield nothing. A ``settlement``
        period runs from one close of business to the next, so every supported timestamp falls in
        one. Timestamps within business hours also fall in that day's ``office`` period.
        """
        if not CALENDAR_START_MS <= time_ms < CALENDAR_END_MS:
            return
        local_day = (
            (_EPOCH + time_ms * _MILLISECOND).astimezone(ZoneInfo(self.zone)).date()
        )
        is_after_close = time_ms >= self._instant(local_day, self.closes)
        day = self._business_day_from(local_day + is_after_close * _DAY, _DAY)
        opening_ms = self._instant(day, self.opens)
        closing_ms = self._instant(day, self.closes)
        previous_day = self._business_day_from(day - _DAY, -_DAY)
        yield self._instant(previous_day, self.closes), closing_ms, "settlement"
        if opening_ms <= time_ms:
            yield opening_ms, closing_ms, "office"

    def _business_day_from(self, day: date, step: timedelta) -> date:
        while not self.is_business_day(day):
            day += step
        return day

    def _instant(self, day: date, local_time: time) -> int:
        return (
            datetime.combine(day, local_time, ZoneInfo(self.zone)) - _EPOCH
        ) // _MILLISECOND
