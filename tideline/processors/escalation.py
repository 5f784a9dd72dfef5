"""Inactivity alerts that repeat with exponential backoff until the key is active again."""

from __future__ import annotations

from dataclasses import dataclass

from tideline.columns import EVENT_TIME
from tideline.functions.windows import require_at_least
from tideline.processors.keyed import Event, Key, KeyedRules


@dataclass
class _InactivityState:
    silent_since_ms: int
    level: int = 0


@dataclass(frozen=True)
class InactivityAlerter(KeyedRules):
    """Alert when the watermark is ``patience_ms`` past a key's latest event.

    Each ``alert`` increments ``level`` and doubles the timeout, measured from that event. After an
    alert, the key's next event emits a ``recovered`` notice; if the input ends first, the notice
    is ``unresolved``. An event at least ``patience_ms`` behind the watermark is late and does not
    count as activity.
    """

    patience_ms: int

    output = "silent_since_ms bigint, level int, notice string, notice_ms bigint"

    def __post_init__(self):
        require_at_least(1, patience_ms=self.patience_ms)

    def on_event(self, key: Key, event: Event) -> None:
        if key.has_reached(event[EVENT_TIME] + self.patience_ms):
            key.reject(event)
            return
        previous_state = key.state or _InactivityState(event[EVENT_TIME])
        if previous_state.level:
            key.emit(
                **vars(previous_state), notice="recovered", notice_ms=event[EVENT_TIME]
            )
        key.state = _InactivityState(
            max(previous_state.silent_since_ms, event[EVENT_TIME])
        )
        key.set_timer(key.state.silent_since_ms + self.patience_ms)

    def on_timer(self, key: Key, name: str, time_ms: int) -> None:
        state = key.state
        state.level += 1
        key.emit(**vars(state), notice="alert", notice_ms=time_ms)
        key.set_timer(state.silent_since_ms + self.patience_ms * 2**state.level)

    def on_flush(self, key: Key) -> None:
        if key.state.level:
            key.emit(**vars(key.state), notice="unresolved", notice_ms=key.watermark_ms)
