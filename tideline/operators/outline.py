"""Summarize a feed's arrival order and watermark progress in one scan of a few columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tideline.columns import WATERMARK, SEQ, EVENT_TIME
from tideline.functions.times import floor_to
from tideline.runtime.scratch import materialize

_LAST_SEQ = "_last_seq"
_MISSING_SEQ = "_unnumbered"


@dataclass(frozen=True)
class FeedBounds:
    """A feed's sequence bounds and maximum watermark. All fields are None for an empty feed."""

    first_seq: int | None
    last_seq: int | None
    last_event_seq: int | None
    watermark_ms: int | None
    lacks_a_seq: bool | None

    @classmethod
    def of(cls, feed: DataFrame) -> FeedBounds:
        return cls(
            *feed.agg(*_bounds_aggregates(F.col(SEQ), F.col(SEQ).isNull())).first()
        )


@dataclass(frozen=True)
class FeedOutline:
    """A materialized feed summary: one row per event-time and watermark bucket, at its first ``seq``.

    For windows whose bounds are multiples of ``step_ms``, it produces the same windows as the full
    feed and closes them at the same ``seq``.
    """

    rows: DataFrame
    n_rows: int
    step_ms: int
    reach: FeedBounds

    @classmethod
    def of(
        cls, feed: DataFrame, step_ms: int, columns: Sequence[str] = ()
    ) -> FeedOutline:
        """Build the outline in one scan, taking ``columns`` from each bucket's first row."""
        buckets = floor_to(EVENT_TIME, step_ms).alias("_pane"), floor_to(
            WATERMARK, step_ms
        ).alias("_claim")
        summary = feed.groupBy(*buckets).agg(
            F.min(SEQ).alias(SEQ),
            F.max(EVENT_TIME).alias(EVENT_TIME),
            F.max(WATERMARK).alias(WATERMARK),
            F.max(SEQ).alias(_LAST_SEQ),
            F.bool_or(F.col(SEQ).isNull()).alias(_MISSING_SEQ),
            *(F.min_by(name, SEQ).alias(name) for name in columns),
        )
        observation = Observation()
        summary = summary.observe(
            observation, *_bounds_aggregates(F.col(_LAST_SEQ), F.col(_MISSING_SEQ))
        )
        materialized = materialize(
            summary.select(SEQ, EVENT_TIME, WATERMARK, *columns), "outline"
        )
        return cls(*materialized, step_ms, FeedBounds(**observation.get))

    def held_back(self, lateness_ms: int) -> FeedOutline:
        """Return a copy of the outline with every watermark reduced by ``lateness_ms``."""
        if lateness_ms % self.step_ms:
            raise ValueError(f"the hold-back must be a multiple of {self.step_ms} ms")
        bounds = self.reach
        if bounds.watermark_ms is not None:
            bounds = replace(bounds, watermark_ms=bounds.watermark_ms - lateness_ms)
        delayed = self.rows.withColumn(WATERMARK, F.col(WATERMARK) - lateness_ms)
        return replace(self, rows=delayed, reach=bounds)


def _bounds_aggregates(last_seq: Column, is_seq_missing: Column) -> list[Column]:
    return [
        F.min(SEQ).alias("first_seq"),
        F.max(last_seq).alias("last_seq"),
        F.max(F.when(F.col(EVENT_TIME).isNotNull(), last_seq)).alias("last_event_seq"),
        F.max(WATERMARK).alias("watermark_ms"),
        F.bool_or(is_seq_missing).alias("lacks_a_seq"),
    ]
