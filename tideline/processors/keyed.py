"""Per-key rules with state and event-time timers, for streams with many, mostly idle keys."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

# An event's values by column name. SQL nulls are represented as None.
Event = Mapping[str, Any]

DEADLINE_TIMER = "deadline"


@dataclass
class Key:
    """Per-key context passed to rule callbacks. A key with no state or timers is not stored.

    Attributes:
        values: the key's values, by column name.
        state: user-defined state. It must be picklable; ``None`` means no state.
        timers: the event time of each timer, by timer name.
        watermark_ms: the current watermark, or ``None`` if there is none yet.
    """

    values: Mapping[str, Any]
    state: Any = None
    timers: dict[str, int] = field(default_factory=dict)
    watermark_ms: int | None = None
    emitted: list[Mapping[str, Any]] = field(default_factory=list, init=False)
    rejected: list[Event] = field(default_factory=list, init=False)

    def has_reached(self, time_ms: int) -> bool:
        """Return whether the watermark is at or past ``time_ms``."""
        return self.watermark_ms is not None and time_ms <= self.watermark_ms

    def set_timer(self, time_ms: int, name: str = DEADLINE_TIMER) -> None:
        """Register or reschedule the named timer. A timer that is already due fires immediately."""
        self.timers[name] = time_ms

    def cancel_timer(self, name: str = DEADLINE_TIMER) -> None:
        self.timers.pop(name, None)

    def clear(self) -> None:
        """Clear the state and cancel all timers."""
        self.state, self.timers = None, {}

    def emit(self, **values: Any) -> None:
        """Emit an output row containing the key columns and ``values``."""
        self.emitted.append({**self.values, **values})

    def reject(self, event: Event) -> None:
        """Send an event to the side output."""
        self.rejected.append(event)


class KeyedRules(ABC):
    """Callbacks that handle a key's events, its timers and the end of the input.

    Attributes:
        output: the DDL schema of the emitted rows, excluding the key columns.
    """

    output: str

    @abstractmethod
    def on_event(self, key: Key, event: Event) -> None:
        """Process the key's next event."""

    def on_timer(self, key: Key, name: str, time_ms: int) -> None:
        """Handle a timer that the watermark has reached. The timer is removed before this call."""

    def on_flush(self, key: Key) -> None:
        """Emit the key's pending results at the end of the input. Timers not yet due never fire."""

    def describe(self) -> str:
        """Return the class name and settings, which must match to resume from a checkpoint."""
        return f"{type(self).__name__}({vars(self)})"


def fire_due_timers(rules: KeyedRules, key: Key) -> None:
    """Fire due timers ordered by time and then name, including any set by the callbacks."""
    while key.timers and key.has_reached(min(key.timers.values())):
        time_ms, name = min((time_ms, name) for name, time_ms in key.timers.items())
        key.cancel_timer(name)
        rules.on_timer(key, name, time_ms)
