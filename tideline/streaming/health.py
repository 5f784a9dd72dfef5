"""Per-batch health metrics for a running windowed stream."""

from __future__ import annotations

import math
import time
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.times import long
from tideline.plans.run import LATE, WINDOWS, WindowedRun
from tideline.sinks.journal import STATE_OUTPUT, Journal

# Round latencies to this many significant digits so the histogram stays small on long runs.
LATENCY_DIGITS = 3

_HEALTH_OUTPUT = "health"


class HealthMonitor:
    """Forwards batches to a run and appends one metrics row per batch to a separate table."""

    def __init__(
        self, spark: SparkSession, run: WindowedRun, folder: str, arrival_col: str
    ):
        """``arrival_col`` is the column holding each event's arrival time."""
        self._run, self._arrival = run, arrival_col
        self._journal = Journal(spark, folder, run.query.describe())

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Process a batch and record its metrics. Compatible with ``foreachBatch``."""
        if self._journal.has(batch_id):
            return
        start_time = time.monotonic()
        self._run.process(events, batch_id)
        latency_ms = float(
            f"{(time.monotonic() - start_time) * 1000:.{LATENCY_DIGITS}g}"
        )

        latencies = Counter(dict(self._journal.latest.get("latencies", ())))
        latencies[latency_ms] += 1
        output_stats = self._run.journal.latest["outputs"]
        watermark = long(self._run.watermark_ms)
        metrics = {
            "batch_id": long(batch_id),
            "n_events": F.count("*"),
            "events_per_s": F.try_divide(F.count("*") * 1000, F.lit(latency_ms)),
            "watermark_ms": watermark,
            "watermark_lag_ms": F.max(self._arrival) - watermark,
            "n_open_windows": long(output_stats[STATE_OUTPUT]["n_rows"]),
            "n_published": long(output_stats[WINDOWS]["n_rows"]),
            "n_late": long(output_stats[LATE]["n_rows"]),
            "latency_ms": F.lit(latency_ms),
            "p50_latency_ms": F.lit(weighted_percentile(latencies, 50)),
            "p99_latency_ms": F.lit(weighted_percentile(latencies, 99)),
        }
        metrics_df = events.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        commit_metadata = self._journal.write({_HEALTH_OUTPUT: metrics_df})
        self._journal.commit(
            batch_id, **commit_metadata, latencies=sorted(latencies.items())
        )

    def table(self) -> DataFrame:
        """Return one row per processed batch, with percentiles cumulative through that batch."""
        return self._journal.output(_HEALTH_OUTPUT)


def weighted_percentile(counts: Mapping[float, int], percent: int) -> float:
    """Return the nearest-rank percentile from a mapping of values to frequencies."""
    rank = math.ceil(percent * sum(counts.values()) / 100)
    return next(
        value for value in sorted(counts) if (rank := rank - counts[value]) <= 0
    )
