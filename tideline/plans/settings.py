"""Build a windowed query from plain settings, such as CLI arguments or a job submission row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from tideline.functions.aggregates import BUILT_IN_AGGREGATES
from tideline.functions.windows import Session, Sliding, Tumbling, Windows
from tideline.operators.watermarks import HoldBack
from tideline.plans.query import WindowedQuery

WINDOW_KINDS = ("tumbling", "sliding", "session")

# Output column for the query's single aggregate.
VALUE_COL = "value"


class InvalidSettingsError(ValueError):
    """Raised when settings fail validation. ``status`` identifies the invalid setting."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class JobSettings:
    """Window, aggregate and lateness settings, validated on construction.

    Durations that the selected window kind does not use are not validated.
    """

    window_kind: str = "tumbling"
    agg_name: str = "sum"
    size_ms: int = 1000
    slide_ms: int = 500
    gap_ms: int = 2000
    lateness_ms: int = 500

    def __post_init__(self):
        if self.agg_name not in BUILT_IN_AGGREGATES:
            raise InvalidSettingsError(
                "bad_agg",
                f"{self.agg_name!r} is not one of {list(BUILT_IN_AGGREGATES)}",
            )
        if self.window_kind not in WINDOW_KINDS:
            raise InvalidSettingsError(
                "bad_kind", f"{self.window_kind!r} is not one of {WINDOW_KINDS}"
            )
        for status, build in (
            ("bad_window", self.windows),
            ("bad_lateness", self.watermark),
        ):
            try:
                build()
            except ValueError as error:
                raise InvalidSettingsError(status, str(error)) from error

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> JobSettings:
        """Build settings from ``values``, using defaults for missing or null entries."""
        names = (field.name for field in fields(cls))
        return cls(
            **{name: values[name] for name in names if values.get(name) is not None}
        )

    def windows(self) -> Windows:
        if self.window_kind == "session":
            return Session(self.gap_ms)
        if self.window_kind == "sliding":
            return Sliding(self.size_ms, self.slide_ms)
        return Tumbling(self.size_ms)

    def watermark(self) -> HoldBack:
        return HoldBack(self.lateness_ms)

    def query(
        self, keys: Sequence[str], value: str, watermarked: bool = True
    ) -> WindowedQuery:
        """Build a query that aggregates column ``value`` by ``keys`` using these settings."""
        aggregates = {VALUE_COL: BUILT_IN_AGGREGATES[self.agg_name](value)}
        watermark = self.watermark() if watermarked else None
        return WindowedQuery(keys, self.windows(), aggregates, watermark)
