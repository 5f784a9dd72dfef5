"""Accumulate a key's events into a running total (a tab), emitted at a count limit or timeout."""

from __future__ import annotations

from dataclasses import dataclass

from tideline.columns import CLOSED_BY, SEQ, EVENT_TIME
from tideline.functions.windows import require_at_least
from tideline.processors.keyed import Event, Key, KeyedRules


@dataclass
class _TabState:
    seq: int
    deadline_ms: int
    n: int = 0
    total: float | None = None


@dataclass(frozen=True)
class TabProcessor(KeyedRules):
    """Close a key's tab ``hold_ms`` after its latest event, or as soon as it has ``max_events``.

    An event is added to its key's open tab regardless of its event time. If no tab is open, the
    event opens one, unless that tab would already have expired, in which case the event is late.
    Each output row has the ``seq`` of the tab's first event, the ``total`` of its non-null values,
    and ``closed_by``: ``count``, ``timer`` or ``flush``.
    """

    value: str
    hold_ms: int
    max_events: int

    output = (
        f"{SEQ} bigint, deadline_ms bigint, n bigint, total double, {CLOSED_BY} string"
    )

    def __post_init__(self):
        require_at_least(1, hold_ms=self.hold_ms, max_events=self.max_events)

    def on_event(self, key: Key, event: Event) -> None:
        deadline_ms = event[EVENT_TIME] + self.hold_ms
        value = event[self.value]
        if key.state is None and key.has_reached(deadline_ms):
            key.reject(event)
            return
        tab = key.state = key.state or _TabState(event[SEQ], deadline_ms)
        tab.n, tab.deadline_ms = tab.n + 1, max(tab.deadline_ms, deadline_ms)
        if value is not None:
            tab.total = (tab.total or 0.0) + value
        if tab.n == self.max_events:
            self._bill(key, "count")
        else:
            key.set_timer(tab.deadline_ms)

    def on_timer(self, key: Key, name: str, time_ms: int) -> None:
        self._bill(key, "timer")

    def on_flush(self, key: Key) -> None:
        self._bill(key, "flush")

    def _bill(self, key: Key, reason: str) -> None:
        key.emit(**vars(key.state), **{CLOSED_BY: reason})
        key.clear()
