"""Shared output, progress reporting and flush logic for runs backed by Spark's state store.

Spark has no end-of-input signal. The flush reads the stopped stream's checkpointed state as a
table, so it needs neither a far-future sentinel row nor any knowledge of the input.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.sinks.journal import Journal, MultiOutput
from tideline.streaming.checkpoints import Checkpoint
from tideline.streaming.lossless import get_checkpoint_path
from tideline.streaming.reports import ProgressRecorder, observe_output
from tideline.streaming.start import start_with_state_metrics

FLUSH = "flush"


class StatefulRun(ABC):
    """A stateful stream that stores its checkpoint, outputs and progress reports in one folder.

    A new run on the same folder resumes from the previous run, or fails if the settings differ.
    Writes and reports are idempotent when Spark replays a batch.
    """

    def __init__(
        self, finalized_df: DataFrame, folder: str, settings: Mapping[str, Any]
    ):
        self._spark = finalized_df.sparkSession
        self._final_rows = finalized_df
        self.journal = Journal(
            self._spark, folder, {"run": type(self).__name__, **settings}
        )
        self.checkpoint = Checkpoint(self._spark, get_checkpoint_path(folder))
        self._reports = ProgressRecorder(self._spark, f"{folder}/reports")

    @contextmanager
    def running(self) -> Iterator[StreamingQuery]:
        """Start or resume the stream, and stop it when the context exits."""
        if self.flushed:
            raise ValueError("the run has been flushed and takes no more input")
        self._recover_reports()
        with ExitStack() as stack:
            self._spark.streams.addListener(self._reports)
            stack.callback(self._spark.streams.removeListener, self._reports)
            observed_df = observe_output(self._final_rows)
            name = self._reports.query_name
            query = start_with_state_metrics(
                observed_df, self._commit, self.checkpoint.path, name
            )
            stack.callback(self._stop, query)
            yield query

    def flush(self) -> None:
        """Mark the end of input and publish the rows remaining in the stopped stream's state."""
        if not self.flushed:
            self.journal.append(
                FLUSH, self._outputs(self._unpublished(), flushing=True)
            )

    @property
    def flushed(self) -> bool:
        return self.journal.has(FLUSH)

    @property
    def watermark_ms(self) -> int | None:
        batch_ids = self.checkpoint.batches()
        return self.checkpoint.watermark_after(batch_ids[-1]) if batch_ids else None

    def reports(self) -> DataFrame:
        """Return input, output and state metrics for each batch, excluding the flush.

        See :class:`ProgressRecorder`.
        """
        return self._reports.table()

    @abstractmethod
    def _outputs(
        self, df: DataFrame, flushing: bool
    ) -> dict[str, DataFrame | MultiOutput]:
        """Build the outputs for the finalized rows in ``df``, which may be read only once."""

    @abstractmethod
    def _held_after(self, batch_id: int) -> DataFrame:
        """Return finalized rows from checkpointed state, as if input ended at ``batch_id``."""

    def _recovered(self, batch_id: int) -> dict[str, Any]:
        """Rebuild a partial progress report from a batch's checkpointed state and output."""
        state_sizes = self.checkpoint.state_sizes(batch_id)
        outputs = self.journal.at(self.journal.number_of(batch_id))["outputs"]
        return {
            "watermark_ms": self.checkpoint.watermark_of(batch_id),
            "n_emitted": sum(output["n_rows"] for output in outputs.values()),
            "n_held": sum(state_sizes.values()),
            "operators": {name: {"n_held": size} for name, size in state_sizes.items()},
        }

    def _unpublished(self) -> DataFrame:
        if self.flushed or not self.journal.size:
            return self._no_rows()
        batch_id = self.journal.latest["batch_id"]
        is_running = any(
            q.name == self._reports.query_name for q in self._spark.streams.active
        )
        if is_running or self.checkpoint.batches()[-1:] != [batch_id]:
            raise RuntimeError(
                "the stream must have finished its last batch and be stopped"
            )
        return self._held_after(batch_id).select(self._final_rows.columns)

    def _no_rows(self) -> DataFrame:
        return self._spark.createDataFrame([], self._final_rows.schema).limit(0)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.journal.has(batch_id):
            # The state store commits a batch only after it has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.journal.append(batch_id, self._outputs(batch_df, flushing=False))

    def _stop(self, query: StreamingQuery) -> None:
        query.stop()
        # Listener events are asynchronous, so the latest batches may not be recorded yet.
        for progress in query.recentProgress:
            self._reports.record(progress)
        self._recover_reports()

    def _recover_reports(self) -> None:
        """Rebuild missing progress reports.

        Spark reports progress after committing a batch, so a crash can lose the report.
        """
        for batch_id in self.checkpoint.batches():
            if not self._reports.has(batch_id):
                self._reports.add(batch_id, **self._recovered(batch_id), recovered=True)
