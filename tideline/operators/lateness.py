"""Late-event detection for tumbling, sliding and custom windows under a watermark.

An event is late if it arrives after the row whose watermark closed the window. The check joins
a lookup table with one row per window end, so the events are neither shuffled nor sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import (
    CLOSING_SEQ,
    WINDOW_END,
    IS_LATE,
    WATERMARK,
    SEQ,
    WINDOW_START,
    EVENT_TIME,
    WM_BEFORE,
)
from tideline.functions.aggregates import Aggregates, aggregate_states
from tideline.functions.coded_windows import CodedWindows
from tideline.functions.times import floor_to, long
from tideline.functions.windows import (
    CustomWindows,
    FixedWindows,
    Tumbling,
    filter_timed_rows,
)
from tideline.operators.fixed_windows import (
    HIGH_OVERLAP_THRESHOLD,
    aggregate_window_states,
)
from tideline.operators.outline import FeedOutline
from tideline.operators.running import (
    Frame,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tideline.operators.watermarks import drop_watermark_rows
from tideline.runtime.scratch import materialize

# Maximum number of window ends to broadcast. Each row holds only a few numbers.
MAX_BROADCAST_ENDS = 1_000_000


def assign_windows(
    feed: DataFrame,
    windows: FixedWindows,
    resume_ms: int | None = None,
    of_closing_row: Sequence[str] = (),
    outline: FeedOutline | None = None,
) -> DataFrame:
    """Return one row per event and assigned window, with ``is_late`` and the window's closing row.

    An event is late for a window whose end the watermark had reached, so with overlapping
    windows it can be late for some and on time for others. ``resume_ms`` is the watermark from
    previously processed input. Passing the feed's ``outline`` avoids an extra scan.
    """
    closing = _closing_rows_from_outline(feed, windows, outline, of_closing_row)
    return _judge(windows.assign(feed.drop(WATERMARK)), closing, resume_ms)


def aggregate_and_split_late(
    feed: DataFrame,
    keys: Sequence[str],
    windows: FixedWindows,
    aggregates: Aggregates,
    resume_ms: int | None = None,
    outline: FeedOutline | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return partial aggregates of on-time events, and the excluded events. Each takes one pass.

    A late event has one row per missed window. An event with no event time has one row with null
    window bounds.

    An event that arrives before its pane closes is on time for all its windows. With high window
    overlap, those events are aggregated once per pane and only the rest are checked per window.
    """
    if isinstance(windows, CodedWindows):
        windows = windows.prepared_for(feed if outline is None else outline.rows)
    use_panes = windows.overlap > HIGH_OVERLAP_THRESHOLD and windows.pane_ms > 1
    closing = _closing_rows_from_outline(feed, windows, outline, with_panes=use_panes)
    is_excluded = F.col(IS_LATE) | F.col(EVENT_TIME).isNull()
    late_candidates = drop_watermark_rows(feed)
    if use_panes:
        pane_events = _judge(
            Tumbling(windows.pane_ms).assign(late_candidates, True), closing, resume_ms
        )
        late_candidates = pane_events.filter(is_excluded).drop(CLOSING_SEQ)
    windowed = _judge(
        windows.assign(late_candidates, keep_untimed=True), closing, resume_ms
    )
    on_time = windowed.filter(~is_excluded)
    states = aggregate_states(
        on_time, [*keys, *windows.labels, WINDOW_START, WINDOW_END], aggregates
    )
    if use_panes:
        on_time_for_pane = pane_events.filter(~is_excluded)
        states = states.unionByName(
            aggregate_window_states(on_time_for_pane, keys, windows, aggregates)
        )
    return states, windowed.filter(is_excluded)


def with_closing_row(
    windowed: DataFrame, feed: DataFrame, step_ms: int = 1, columns: Sequence[str] = ()
) -> DataFrame:
    """Add the first row of ``feed`` whose watermark reached each ``window_end_ms``.

    That row's ``seq`` and other ``columns`` get the prefix ``closing_``; they are null for an end
    that was never reached. Every end must be a multiple of ``step_ms``, and the lookup has at most
    one row per multiple. It is broadcast if its row count allows, and shuffled otherwise.
    """
    return _join_closing_rows(
        windowed,
        _find_closing_rows(windowed.dropna(subset=WINDOW_END), feed, step_ms, columns),
    )


def with_latest_published(
    events: DataFrame, windows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``published``, the latest closed window for each event's key as of its arrival.

    The value is a struct of the window's end and its other columns, or null. Windows and events
    are unioned and ordered by watermark, so no event is paired with more than one window.
    """
    value_cols = [name for name in windows.columns if name not in (*keys, WINDOW_END)]
    closings = windows.select(
        *keys,
        F.col(WINDOW_END).alias("_at"),
        F.struct(WINDOW_END, *value_cols).alias("_window"),
    )
    combined = events.withColumn("_at", F.col(WM_BEFORE)).unionByName(closings, True)
    is_event = F.col("_window").isNull()
    latest = with_running_aggregates(
        combined, ["_at", is_event], {"published": running_max("_window")}, keys
    )
    return latest.filter(is_event).select(*events.columns, "published")


def with_open_windows(
    feed: DataFrame, keys: Sequence[str], windows: FixedWindows
) -> DataFrame:
    """Add ``n_open``, the number of open (key, window) pairs just after each timestamped event.

    A pair opens with its first on-time event and closes with its closing row, so the count is a
    running sum of those deltas in arrival order.
    """
    transitions = F.array(
        F.struct(F.col("opening_seq").alias(SEQ), long(1).alias("_change")),
        F.struct(F.col(CLOSING_SEQ).alias(SEQ), long(-1).alias("_change")),
    )
    deltas = (
        assign_windows(feed, windows)
        .filter(~F.col(IS_LATE))
        .groupBy(*keys, *windows.labels, WINDOW_START, WINDOW_END)
        .agg(F.min(SEQ).alias("opening_seq"), F.min(CLOSING_SEQ).alias(CLOSING_SEQ))
        .select(F.inline(transitions))
        .filter(F.col(SEQ).isNotNull())
        .groupBy(SEQ)
        .agg(F.sum("_change").alias("_change"))
    )
    combined = filter_timed_rows(feed).unionByName(
        materialize(deltas, "open-changes").rows, True
    )
    is_event = F.col("_change").isNull()
    with_counts = with_running_aggregates(
        combined, [SEQ, is_event], {"n_open": running_sum("_change")}
    )
    return with_counts.filter(is_event).select(
        *feed.columns, F.zeroifnull("n_open").alias("n_open")
    )


def _closing_rows_from_outline(
    feed: DataFrame,
    windows: FixedWindows,
    outline: FeedOutline | None,
    columns: Sequence[str] = (),
    with_panes: bool = False,
) -> DataFrame | None:
    """Return closing rows for the windows (and panes) in use, or None without a watermark column."""
    if WATERMARK not in feed.columns:
        return None
    outline = outline or FeedOutline.of(feed, windows.pane_ms, columns)
    if windows.pane_ms % outline.step_ms:
        raise ValueError(
            f"an outline in steps of {outline.step_ms} ms is too coarse for {windows}"
        )
    ends = windows.assign(outline.rows).select(WINDOW_END)
    if with_panes:
        ends = ends.union(
            Tumbling(windows.pane_ms).assign(outline.rows).select(WINDOW_END)
        )
    # The overlap of custom windows is only an estimate, so their ends must be counted.
    max_ends = (
        None
        if isinstance(windows, CustomWindows)
        else outline.n_rows * (windows.overlap + 2)
    )
    return _find_closing_rows(ends, outline.rows, windows.pane_ms, columns, max_ends)


def _find_closing_rows(
    windowed: DataFrame,
    feed: DataFrame,
    step_ms: int,
    columns: Sequence[str],
    max_ends: int | None = None,
) -> DataFrame:
    watermarks = feed.filter(F.col(WATERMARK).isNotNull()).select(
        floor_to(WATERMARK, step_ms).alias(WINDOW_END), SEQ, *columns
    )
    combined = watermarks.unionByName(
        windowed.select(WINDOW_END, F.lit(True).alias("in_use")), True
    )
    first_row = F.struct(
        F.min(SEQ).alias(SEQ), *(F.min_by(c, SEQ).alias(c) for c in columns)
    )
    agg_exprs = F.when(F.count(SEQ) > 0, first_row).alias("row"), F.max("in_use").alias(
        "in_use"
    )
    if max_ends is not None and max_ends <= MAX_BROADCAST_ENDS:
        ends = combined.coalesce(1).groupBy(WINDOW_END).agg(*agg_exprs)
        n_ends = max_ends
    else:
        ends, n_ends = materialize(
            combined.groupBy(WINDOW_END).agg(*agg_exprs), "window-ends"
        )
    can_broadcast = n_ends <= MAX_BROADCAST_ENDS
    latest_first = [F.bitwise_not(WINDOW_END)]
    running_aggs = {"closing": running_min("row", Frame.THROUGH)}
    closing = (
        with_running_aggregates(
            ends, latest_first, running_aggs, (), n_ends, 1 if can_broadcast else None
        )
        .filter("in_use")
        .select(
            WINDOW_END,
            *(
                F.col("closing")[name].alias(f"closing_{name}")
                for name in (SEQ, *columns)
            ),
        )
    )
    return F.broadcast(closing) if can_broadcast else closing


def _join_closing_rows(windowed: DataFrame, closing: DataFrame) -> DataFrame:
    return windowed.join(closing, WINDOW_END, "left").select(
        *windowed.columns, *closing.columns[1:]
    )


def _judge(
    windowed: DataFrame, closing: DataFrame | None, resume_ms: int | None
) -> DataFrame:
    is_late = F.col(WINDOW_END) <= long(resume_ms)
    if closing is not None:
        windowed = _join_closing_rows(windowed, closing)
        is_late = is_late | (F.col(CLOSING_SEQ) < F.col(SEQ))
    return windowed.withColumn(IS_LATE, F.coalesce(is_late, F.lit(False)))
