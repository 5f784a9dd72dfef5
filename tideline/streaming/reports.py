"""Per-batch progress metrics for a streaming query: input rows, output rows and state size."""

from __future__ import annotations

import json
from threading import Lock
from typing import Any
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tideline.columns import EVENT_TIME
from tideline.runtime.files import SharedPath
from tideline.streaming.native import watermark_from_clock

REPORT_SCHEMA = (
    "batch_id bigint, watermark_ms bigint, n_read bigint, latest_ms bigint, n_dropped bigint, "
    "n_emitted bigint, n_held bigint, duration_ms bigint, recovered boolean, "
    "operators map<string, struct<n_held: bigint, n_updated: bigint, n_removed: bigint>>"
)

# Maps Spark's state operator metric names to report field names.
_OPERATOR_METRICS = {
    "numRowsTotal": "n_held",
    "numRowsUpdated": "n_updated",
    "numRowsRemoved": "n_removed",
}

_INPUT_OBSERVATION = "read"
_OUTPUT_OBSERVATION = "emitted"


def observe_input(stream: DataFrame, name: str = "events") -> DataFrame:
    """Observe each batch's count of input rows with an event time, and its maximum event time."""
    return stream.observe(
        f"{_INPUT_OBSERVATION} {name}",
        F.count(EVENT_TIME).alias("n"),
        F.max(EVENT_TIME).alias("latest"),
    )


def observe_output(stream: DataFrame) -> DataFrame:
    """Observe each batch's output row count."""
    return stream.observe(_OUTPUT_OBSERVATION, F.count("*").alias("n"))


class ProgressRecorder(StreamingQueryListener):
    """Records the progress of the query named ``query_name``, in one small file per batch.

    Writes are idempotent: the first report for a batch is kept and later ones are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.query_name = f"tideline-{uuid4().hex}"
        self._folder = SharedPath(spark, folder).make_folder()
        self._writing = Lock()

    def table(self) -> DataFrame:
        """Return one row per batch. ``watermark_ms`` is the watermark in effect during the batch.

        ``n_dropped`` is positive if late rows were dropped, but Spark counts a window's late rows
        as one.
        """
        return self._folder.spark.read.schema(REPORT_SCHEMA).json(self._folder.path)

    def has(self, batch_id: int) -> bool:
        return (self._folder / _report_file_name(batch_id)).exists()

    def add(self, batch_id: int, **metrics: Any) -> None:
        with self._writing:
            if not self.has(batch_id):
                report = json.dumps({"batch_id": batch_id, **metrics})
                self._folder.publish(_report_file_name(batch_id), report.encode())

    def record(self, progress: StreamingQueryProgress) -> None:
        """Record a batch's progress, ignoring other queries and idle updates that ran no batch."""
        progress_data = json.loads(progress.json)
        if (
            progress_data["name"] == self.query_name
            and "addBatch" in progress_data["durationMs"]
        ):
            self.add(
                progress_data["batchId"], **_extract_progress_metrics(progress_data)
            )

    def onQueryProgress(self, event) -> None:
        self.record(event.progress)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def _extract_progress_metrics(progress_data: dict[str, Any]) -> dict[str, Any]:
    observed = progress_data.get("observedMetrics", {})
    operators = progress_data["stateOperators"]
    input_metrics = [
        metrics
        for name, metrics in observed.items()
        if name.startswith(_INPUT_OBSERVATION) and metrics["n"]
    ]
    spark_watermark = np.datetime64(
        progress_data["eventTime"]["watermark"].strip("+Z"), "ms"
    )
    return {
        "watermark_ms": watermark_from_clock(int(spark_watermark.astype(np.int64))),
        "n_read": sum(metrics["n"] for metrics in input_metrics),
        "latest_ms": max(
            (metrics["latest"] for metrics in input_metrics), default=None
        ),
        "n_dropped": sum(op["numRowsDroppedByWatermark"] for op in operators),
        "n_emitted": observed[_OUTPUT_OBSERVATION]["n"],
        "n_held": sum(op["numRowsTotal"] for op in operators),
        "duration_ms": progress_data["durationMs"]["triggerExecution"],
        "recovered": False,
        "operators": {
            op["operatorName"]: {
                field: op[spark_name] for spark_name, field in _OPERATOR_METRICS.items()
            }
            for op in operators
        },
    }


def _report_file_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}.json"
