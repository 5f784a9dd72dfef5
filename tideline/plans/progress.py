"""Tracking of a run's watermark and sequence number across batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.columns import WATERMARK, SEQ
from tideline.operators.outline import FeedBounds
from tideline.operators.watermarks import WatermarkPolicy, interleave
from tideline.runtime.scratch import create_dataframe_from_records


@dataclass(frozen=True)
class Progress:
    """The current watermark and the last processed ``seq``.

    A watermark row applies only to events with a larger ``seq``. If a batch ends with a watermark
    row, the next batch may begin with an event that has the same ``seq``. So ``settled_ms``, the
    watermark guaranteed to apply to every later event, excludes that row, and the row is carried
    over to the next batch.
    """

    watermark_ms: int | None = None
    settled_ms: int | None = None
    last_seq: int | None = None

    def with_pending_mark(self, events: DataFrame) -> DataFrame:
        if self.settled_ms == self.watermark_ms:
            return events
        watermark_row = {SEQ: self.last_seq, WATERMARK: self.watermark_ms}
        schema = f"{SEQ} bigint, {WATERMARK} bigint"
        return interleave(
            events,
            create_dataframe_from_records(events.sparkSession, [watermark_row], schema),
        )

    def after(
        self,
        events: DataFrame,
        policy: WatermarkPolicy | None,
        reach: FeedBounds | None = None,
    ) -> Progress:
        """Return the progress after ``events``, which include any pending watermark row.

        Validates their ``seq`` order under a per-event policy.
        """
        if policy is None:
            return self
        feed = policy.feed(events)
        if not policy.per_event:
            watermark_ms = _max_or_none(
                self.watermark_ms, feed.agg(F.max(WATERMARK)).first()[0]
            )
            return Progress(watermark_ms, watermark_ms)

        reach = reach or FeedBounds.of(feed)
        is_out_of_order = (
            None not in (reach.first_seq, self.last_seq)
            and reach.first_seq < self.last_seq
        )
        if reach.lacks_a_seq or is_out_of_order:
            raise ValueError(
                f"every row needs a {SEQ} that follows those of earlier batches"
            )
        settled_ms = watermark_ms = _max_or_none(self.watermark_ms, reach.watermark_ms)
        if policy.has_marks and reach.last_event_seq != reach.last_seq:
            preceding_rows = feed.filter(F.col(SEQ) < reach.last_seq)
            settled_ms = _max_or_none(
                self.settled_ms, preceding_rows.agg(F.max(WATERMARK)).first()[0]
            )
        return Progress(
            watermark_ms, settled_ms, _max_or_none(self.last_seq, reach.last_seq)
        )


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)
