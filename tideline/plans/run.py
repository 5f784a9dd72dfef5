"""Run a windowed query or processor and write to a folder, in one batch or incrementally."""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import CLOSED_BY, WINDOW_END, WATERMARK, EVENT_TIME, WM_BEFORE
from tideline.functions.times import long
from tideline.operators.outline import FeedOutline
from tideline.operators.processors import Processor, advance
from tideline.operators.watermarks import (
    WatermarkPolicy,
    closed_by,
    store_stamped,
    untimed,
)
from tideline.plans.progress import Progress
from tideline.plans.query import ResumeState, WindowedQuery
from tideline.runtime.files import SharedPath
from tideline.runtime.scratch import materialize, scratch_scope
from tideline.runtime.session import map_concurrently
from tideline.sinks.journal import STATE_OUTPUT, Journal, MultiOutput

logger = logging.getLogger(__name__)

WINDOWS = "windows"
RESULTS = "results"
LATE = "late"
UNTIMED = "untimed"

SUMMARY_FILE = "summary.json"

_OPEN = "_open"

Outputs = dict[str, DataFrame | MultiOutput]


@dataclass(frozen=True)
class RunSummary:
    """Row counts written by a run so far. A late event counts once per window it missed."""

    n_windows: int
    n_late: int
    n_untimed: int


class Run(ABC):
    """Base class for runs that store their outputs and checkpointed state in one folder.

    Each batch appends its finalized results, late events and events with no event time, and
    checkpoints the watermark and open state, all in one atomic commit. A new run on the same
    folder resumes from the last commit, and fails if its settings differ.
    Results do not depend on batch boundaries, provided that the batches arrive in ``seq``
    order.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Mapping[str, Any]):
        self.journal = Journal(spark, folder, settings)

    def process(
        self, events: DataFrame, batch_id: int | str, flush: bool = False
    ) -> None:
        """Process a batch unless its id is already committed. ``flush`` marks the final batch.

        The signature is compatible with ``foreachBatch``.
        """
        if not self.journal.has(batch_id):
            self.journal.commit(batch_id, **self.write_batch(events, flush))
            row_counts = {
                name: output["n_rows"]
                for name, output in self.journal.latest["outputs"].items()
            }
            logger.info("batch %s committed: %s", batch_id, row_counts)

    def write_batch(self, events: DataFrame, flush: bool = False) -> dict[str, Any]:
        """Stage a batch's files. They become visible once the returned metadata is committed."""
        if self.flushed:
            raise ValueError("the run has been flushed and takes no more input")
        with scratch_scope(events.sparkSession):
            outputs, progress = self._step(
                self.progress.with_pending_mark(events), flush
            )
            return {
                **self.journal.write(outputs),
                "flushed": flush,
                "progress": vars(progress),
            }

    @abstractmethod
    def flush(self) -> None:
        """Mark the end of the input and emit results for all open state."""

    @property
    def flushed(self) -> bool:
        return self.journal.latest.get("flushed", False)

    @property
    def progress(self) -> Progress:
        return Progress(**self.journal.latest.get("progress", {}))

    @property
    def watermark_ms(self) -> int | None:
        return self.progress.watermark_ms

    def late(self) -> DataFrame:
        """Return the side output of late events, each unchanged and with any window it missed."""
        return self.journal.output(LATE)

    def untimed(self) -> DataFrame:
        """Return the side output of events with a null event time."""
        return self.journal.output(UNTIMED)

    @abstractmethod
    def _step(self, events: DataFrame, flush: bool) -> tuple[Outputs, Progress]:
        """Return the batch's rows for each output, and the updated progress."""

    def _saved(self) -> DataFrame | None:
        return self.journal.state() if self.journal.size and not self.flushed else None


class WindowedRun(Run):
    """A run of a windowed query. Each batch emits the windows closed by its watermark.

    Queries over one table can share its ``outline``; the table must then be the only batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        query: WindowedQuery,
        folder: str,
        outline: FeedOutline | None = None,
    ):
        super().__init__(spark, folder, query.describe())
        self.query, self._outline = query, outline

    def flush(self) -> None:
        if (states := self._saved()) is not None:
            metadata = self.journal.write(
                {WINDOWS: self._finished(states, self.progress)}
            )
            self.journal.commit(
                "flush", **metadata, flushed=True, progress=vars(self.progress)
            )
            logger.info("flushed: %s", self.summary())

    def windows(self) -> DataFrame:
        """Return all committed windows, including the ``closed_by`` column."""
        return self.journal.output(WINDOWS)

    def summary(self) -> RunSummary:
        return RunSummary(*map(self.journal.count, (WINDOWS, LATE, UNTIMED)))

    def _step(self, events: DataFrame, flush: bool) -> tuple[Outputs, Progress]:
        outline = self._outline or self.query.outline(events)
        resume_state = ResumeState(self.progress.settled_ms, self._saved())
        jobs = [
            partial(self.query.evaluate, events, resume_state, outline),
            partial(
                self.progress.after,
                events,
                self.query.watermark,
                outline and outline.reach,
            ),
        ]
        result, progress = map_concurrently(
            events.sparkSession, lambda job: job(), jobs
        )

        output_name = F.when(F.col(EVENT_TIME).isNull(), UNTIMED).otherwise(LATE)
        columns = {LATE: result.late.columns, UNTIMED: result.untimed.columns}
        outputs: Outputs = {
            "set-aside": MultiOutput(result.set_aside, output_name, columns)
        }
        if flush:
            return (
                outputs | {WINDOWS: self._finished(result.states, progress)},
                progress,
            )
        return outputs | self._closed_and_open(result.states, progress), progress

    def _closed_and_open(self, states: DataFrame, progress: Progress) -> Outputs:
        """Split one aggregation into results for closed windows and state for open windows."""
        is_closed = F.coalesce(
            F.col(WINDOW_END) <= long(progress.settled_ms), F.lit(False)
        )
        if not self.query.row_per_window:
            states = materialize(states, "states").rows
            open_states = states.filter(~is_closed).select(F.struct("*").alias(_OPEN))
            return {
                WINDOWS: self._finished(states.filter(is_closed), progress),
                STATE_OUTPUT: open_states,
            }
        rows = self._finished(
            states.withColumn(_OPEN, F.when(~is_closed, F.struct("*"))), progress
        )
        columns = {WINDOWS: rows.drop(_OPEN).columns, STATE_OUTPUT: [_OPEN]}
        return {
            "aggregated": MultiOutput(
                rows, F.when(is_closed, WINDOWS).otherwise(STATE_OUTPUT), columns
            )
        }

    def _saved(self) -> DataFrame | None:
        saved_state = super()._saved()
        return None if saved_state is None else saved_state.select(f"{_OPEN}.*")

    def _finished(self, states: DataFrame, progress: Progress) -> DataFrame:
        watermark_reached = F.col(WINDOW_END) <= long(progress.watermark_ms)
        return self.query.finish(states).withColumn(
            CLOSED_BY, closed_by(watermark_reached)
        )


class ProcessorRun(Run):
    """An incremental run of a custom processor, with the same results as a full-table run.

    Each event sees the same watermark as in a full-table run. A batch invokes the processor for
    keys that have events, and for keys whose ``next_deadline`` the watermark has reached.
    """

    def __init__(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        processor: Processor,
        watermark: WatermarkPolicy,
        folder: str,
    ):
        settings = {
            "keys": keys,
            "processor": processor.describe(),
            "watermark": repr(watermark),
        }
        super().__init__(spark, folder, settings)
        self._keys = keys
        self._processor = processor
        self._policy = watermark

    def flush(self) -> None:
        if self._saved() is not None:
            empty_batch = self.journal.output(
                UNTIMED, self.journal.latest["batch_id"]
            ).limit(0)
            self.process(
                empty_batch.withColumn(WATERMARK, long(None)), "flush", flush=True
            )

    def results(self) -> DataFrame:
        """Return the processor's combined output across all committed batches."""
        return self._processor.combine(self.journal.output(RESULTS), self._keys)

    def _step(self, events: DataFrame, flush: bool) -> tuple[Outputs, Progress]:
        feed = (
            self._policy.feed(events)
            if self._policy.per_event
            else events.drop(WATERMARK)
        )
        jobs = [
            partial(store_stamped, feed, self.progress.settled_ms),
            partial(self.progress.after, events, self._policy),
        ]
        watermarked_events, progress = map_concurrently(
            events.sparkSession, lambda job: job(), jobs
        )
        watermark_ms = progress.watermark_ms if flush else progress.settled_ms
        results, state = advance(
            watermarked_events,
            self._keys,
            self._processor,
            self._saved(),
            watermark_ms,
            flush,
        )
        late_events = self._processor.late(watermarked_events, results).drop(WM_BEFORE)
        outputs: Outputs = {
            RESULTS: results,
            LATE: late_events,
            UNTIMED: untimed(events),
        }
        return outputs if flush else outputs | {STATE_OUTPUT: state}, progress


def run_to_folder(
    query: WindowedQuery,
    events: DataFrame,
    folder: str,
    outline: FeedOutline | None = None,
) -> WindowedRun:
    """Run ``query`` over a whole table, flush, and report the counts in ``summary.json``.

    Repeating it on the same folder does nothing.
    """
    run = WindowedRun(events.sparkSession, query, folder, outline)
    run.process(events, "all", flush=True)
    root = SharedPath(events.sparkSession, folder)
    if not (root / SUMMARY_FILE).exists():
        root.publish(SUMMARY_FILE, json.dumps(vars(run.summary())).encode())
    return run
