"""Window definitions. All windows are half-open: the start is inclusive and the end exclusive."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START, EVENT_TIME
from tideline.functions.times import as_column, floor_to, long


def in_window(
    time: Column | str,
    start: Column | str = WINDOW_START,
    end: Column | str = WINDOW_END,
) -> Column:
    """Check whether ``start <= time < end``."""
    time = as_column(time)
    return (as_column(start) <= time) & (time < as_column(end))


def window(start: Column, end: Column, **labels: Column) -> Column:
    """Build a window struct for a custom rule to return. Labels distinguish window types."""
    label_cols = [label.alias(name) for name, label in labels.items()]
    return F.struct(*label_cols, start.alias(WINDOW_START), end.alias(WINDOW_END))


def filter_timed_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with a null event time, since they cannot be assigned to a window."""
    return rows.filter(F.col(EVENT_TIME).isNotNull())


def require_at_least(minimum: int, **settings: int) -> None:
    """Validate that each setting is an integer of at least ``minimum``, before any data is read."""
    for name, value in settings.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
            raise ValueError(
                f"{name} must be a whole number of at least {minimum}, not {value!r}"
            )


@dataclass(frozen=True)
class Tumbling:
    """Contiguous, non-overlapping windows that start at multiples of ``size_ms``."""

    size_ms: int

    labels = ()
    overlap = 1

    def __post_init__(self):
        require_at_least(1, size_ms=self.size_ms)

    @property
    def pane_ms(self) -> int:
        return self.size_ms

    def assign(self, rows: DataFrame, keep_untimed: bool = False) -> DataFrame:
        """Add window bounds to each row. Rows with a null event time, if kept, get null bounds."""
        start = floor_to(EVENT_TIME, self.size_ms)
        rows = rows if keep_untimed else filter_timed_rows(rows)
        return rows.withColumns({WINDOW_START: start, WINDOW_END: start + self.size_ms})


@dataclass(frozen=True)
class Sliding:
    """Windows of ``size_ms`` that start at multiples of ``slide_ms``.

    The slide need not divide the size. If the slide exceeds the size, there are gaps between
    windows, and rows in those gaps are not assigned to any window.
    """

    size_ms: int
    slide_ms: int

    labels = ()

    def __post_init__(self):
        require_at_least(1, size_ms=self.size_ms, slide_ms=self.slide_ms)

    @property
    def pane_ms(self) -> int:
        return math.gcd(self.size_ms, self.slide_ms)

    @property
    def overlap(self) -> int:
        return -(-self.size_ms // self.slide_ms)

    def assign(self, rows: DataFrame, keep_untimed: bool = False) -> DataFrame:
        """Return one row per event and window. Null event times, if kept, get null bounds."""
        latest_start = floor_to(EVENT_TIME, self.slide_ms)
        rows = rows if keep_untimed else filter_timed_rows(rows)
        if self.overlap == 1:
            is_in_window = F.zeroifnull(F.col(EVENT_TIME) - latest_start) < self.size_ms
            windowed_df = rows.filter(is_in_window).withColumn(
                WINDOW_START, latest_start
            )
        else:
            earliest_start = (
                floor_to(F.col(EVENT_TIME) - self.size_ms, self.slide_ms)
                + self.slide_ms
            )
            starts = F.sequence(earliest_start, latest_start, long(self.slide_ms))
            windowed_df = rows.withColumn(WINDOW_START, F.explode_outer(starts))
        return windowed_df.withColumn(WINDOW_END, F.col(WINDOW_START) + self.size_ms)


@dataclass(frozen=True)
class CustomWindows:
    """Windows defined by a user-supplied assignment rule.

    Attributes:
        name: identifies the rule in stored state.
        rule: maps a time column to an array of zero or more :func:`window` values.
        pane_ms: pane size; every window bound must be a multiple of it. Rows are pre-aggregated
            per pane before the rule is applied, so larger panes are more efficient.
        labels: the label fields of the rule's windows.
        overlap: approximate number of windows per timestamp. Used only as a planning hint.
    """

    name: str
    rule: Callable[[Column], Column] = field(repr=False)
    pane_ms: int = 1
    labels: tuple[str, ...] = ()
    overlap: int = 2

    def __post_init__(self):
        require_at_least(1, pane_ms=self.pane_ms, overlap=self.overlap)

    def assign(self, rows: DataFrame, keep_untimed: bool = False) -> DataFrame:
        """Return one row per event and window. ``keep_untimed`` retains null event times."""
        windows = self.rule(F.col(EVENT_TIME))
        if keep_untimed:
            windows = F.when(F.col(EVENT_TIME).isNotNull(), windows).otherwise(
                F.array(F.lit(None))
            )
        rows = rows if keep_untimed else filter_timed_rows(rows)
        return rows.drop(WINDOW_START, WINDOW_END).select("*", F.inline(windows))


def open_ended_tumbling(size_ms: int) -> CustomWindows:
    """Return tumbling windows over the full BIGINT range. Bounds that overflow are null."""

    def rule(time: Column) -> Column:
        offset = F.pmod(time, long(size_ms))
        return F.array(
            window(F.try_subtract(time, offset), F.try_add(time, size_ms - offset))
        )

    require_at_least(1, size_ms=size_ms)
    return CustomWindows(f"open-ended tumbling({size_ms})", rule, size_ms, overlap=1)


def nested(*sizes_ms: int) -> CustomWindows:
    """Return tumbling windows at multiple granularities, such as days and weeks."""

    def rule(time: Column) -> Column:
        starts = {size: floor_to(time, size) for size in sizes_ms}
        return F.array(*(window(start, start + size) for size, start in starts.items()))

    require_at_least(1, size_ms=min(sizes_ms))
    return CustomWindows(
        f"nested{sizes_ms}", rule, math.gcd(*sizes_ms), overlap=len(sizes_ms)
    )


@dataclass(frozen=True)
class Session:
    """Per-key session windows that close after an inactivity gap of at least ``gap_ms``.

    Each event gets an initial window ``[time, time + gap_ms)``. Overlapping windows are merged
    into one session; windows that are only adjacent are not.
    """

    gap_ms: int

    labels = ()

    def __post_init__(self):
        require_at_least(1, gap_ms=self.gap_ms)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the initial, unmerged session window to each row, dropping null event times."""
        return filter_timed_rows(rows).withColumns(
            {
                WINDOW_START: F.col(EVENT_TIME),
                WINDOW_END: F.col(EVENT_TIME) + self.gap_ms,
            }
        )


# Windows whose bounds depend only on a row's own event time, not on other rows.
FixedWindows = Tumbling | Sliding | CustomWindows
Windows = FixedWindows | Session
