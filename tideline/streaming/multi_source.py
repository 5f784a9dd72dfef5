"""Stages that merge multiple sources into a single ordered, watermarked input for a run.

Each stage commits its output for a batch before forwarding it downstream. Both steps are idempotent
per batch, so a failure between them neither loses nor duplicates data. Stages can be chained.
"""

from __future__ import annotations

from dataclasses import asdict
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tideline.operators.idle_sources import SlowestActive
from tideline.operators.logs import Logs
from tideline.operators.watermarks import interleave
from tideline.runtime.scratch import scratch_scope
from tideline.sinks.journal import STATE_OUTPUT, Journal

_FEED = "feed"
_WATERMARKS = "marks"
_END_OF_LOGS_MARKER = "end-of-logs"


class Consumer(Protocol):
    """A downstream run or stage."""

    def process(self, events: DataFrame, batch_id: int | str) -> None: ...

    def flush(self) -> None: ...


class LogSequencer:
    """Merges multiple logs, forwarding each row with a ``seq`` as soon as its position is final.

    Log segments may arrive interleaved, out of order or duplicated. Rows are buffered while any
    log lags or has an offset gap, and the buffer is rewritten with every batch.
    """

    def __init__(
        self, spark: SparkSession, logs: Logs, consumer: Consumer, folder: str
    ):
        self._logs, self._consumer = logs, consumer
        self.journal = Journal(
            spark, folder, asdict(logs) | {"names": sorted(logs.names)}
        )

    def process(self, rows: DataFrame, batch_id: int | str) -> None:
        """Process a batch of log segments. Can be passed to ``foreachBatch``."""
        if not self.journal.has(batch_id):
            if self.journal.has(_END_OF_LOGS_MARKER):
                raise ValueError("the logs have been flushed and take no more input")
            self._release(
                rows.unionByName(self.held()) if self.journal.size else rows, batch_id
            )
        self._consumer.process(self.journal.output(_FEED, batch_id), batch_id)

    def flush(self) -> None:
        """End the input. A gap raises ``MissingOffset``; the run stays open for the missing rows."""
        if self.journal.size:
            self.process(self.held().limit(0), _END_OF_LOGS_MARKER)
        self._consumer.flush()

    def feed(self) -> DataFrame:
        """Return all rows forwarded so far."""
        return self.journal.output(_FEED)

    def held(self) -> DataFrame:
        """Return the buffered rows."""
        return self.journal.state()

    def _release(self, rows: DataFrame, batch_id: int | str) -> None:
        with scratch_scope(rows.sparkSession):
            cursors, is_final = (
                self.journal.latest.get("cursors"),
                batch_id == _END_OF_LOGS_MARKER,
            )
            sequenced, buffered, cursors = self._logs.sequence(rows, cursors, is_final)
            write_result = self.journal.write(
                {_FEED: sequenced, STATE_OUTPUT: buffered}
            )
        self.journal.commit(batch_id, **write_result, cursors=cursors)


class SourceWatermarks:
    """Forwards events in ``seq`` order, interleaved with the slowest active source's watermarks.

    The consumer's watermark policy must be ``Supplied()``. The watermark applied to each event is
    independent of batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, rule: SlowestActive, consumer: Consumer, folder: str
    ):
        self._rule, self._consumer = rule, consumer
        self.journal = Journal(spark, folder, asdict(rule))

    def process(self, events: DataFrame, batch_id: int | str) -> None:
        """Process the next batch of events. Can be passed to ``foreachBatch``."""
        if not self.journal.has(batch_id):
            with scratch_scope(events.sparkSession):
                source_state = self.sources() if self.journal.size else None
                watermarks, source_state = self._rule.advance(events, source_state)
                self.journal.append(
                    batch_id, {_WATERMARKS: watermarks, STATE_OUTPUT: source_state}
                )
        self._consumer.process(
            interleave(events, self.journal.output(_WATERMARKS, batch_id)), batch_id
        )

    def flush(self) -> None:
        self._consumer.flush()

    def marks(self) -> DataFrame:
        """Return every ``(seq, watermark_ms)`` so far. The running maximum applies after each row."""
        return self.journal.output(_WATERMARKS)

    def sources(self) -> DataFrame:
        """Return each ``source`` seen so far, with its ``progress_ms`` and ``last_arrival_ms``."""
        return self.journal.state()
