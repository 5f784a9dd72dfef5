"""Deterministic synthetic events, and out-of-order simulation for any event table.

Every random value is a hash of the seed and the row ID, so results are reproducible across
partitionings and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import SEQ, EVENT_TIME
from tideline.functions.times import long
from tideline.functions.windows import require_at_least

DEFAULT_ZONES = tuple(f"zone-{i}" for i in range(8))

# Generated fares are uniformly distributed over [low, high).
FARE_BOUNDS = (1.0, 100.0)

_FRACTION_STEPS = 2**48


@dataclass(frozen=True)
class Disorder:
    """Shifts event times to simulate late and out-of-order arrival.

    A ``late_fraction`` of events is shifted back by 1 to ``max_lateness_ms``. The rest get up to
    ``jitter_ms`` of jitter in either direction. No event gets both.
    """

    late_fraction: float = 0.05
    max_lateness_ms: int = 2000
    jitter_ms: int = 250
    seed: int = 42

    def __post_init__(self):
        require_at_least(
            0, max_lateness_ms=self.max_lateness_ms, jitter_ms=self.jitter_ms
        )
        if not 0 <= self.late_fraction <= 1:
            raise ValueError(
                f"late_fraction must be from 0 to 1, not {self.late_fraction}"
            )

    def apply(self, events: DataFrame, id_column: str = SEQ) -> DataFrame:
        """Shift ``event_ms`` and add a ``delayed`` flag. Rows sharing an ID get the same shift."""
        late_fraction = self.late_fraction if self.max_lateness_ms else 0.0
        is_delayed = _random_fraction(self.seed, "delayed", id_column) < late_fraction
        lag = 1 + _below(max(self.max_lateness_ms, 1), self.seed, "lag", id_column)
        jitter = (
            _below(2 * self.jitter_ms + 1, self.seed, "jitter", id_column)
            - self.jitter_ms
        )
        shift = F.when(is_delayed, -lag).otherwise(jitter)
        return events.withColumns(
            {EVENT_TIME: F.col(EVENT_TIME) + shift, "delayed": is_delayed}
        )


@dataclass(frozen=True)
class Load:
    """Generates evenly spaced ``(seq, zone_key, fare, event_ms)`` events.

    Zones and fares are uniformly distributed. A rate of 0 or less spaces events 1 ms apart.
    """

    start_ms: int
    events_per_second: int = 1000
    zones: Sequence[str] = DEFAULT_ZONES
    seed: int = 42

    def __post_init__(self):
        if not self.zones:
            raise ValueError("a load needs at least one zone")

    def table(self, spark: SparkSession, n_events: int) -> DataFrame:
        """Return the first ``n_events`` events as a batch DataFrame."""
        return self._events(spark.range(n_events).toDF(SEQ))

    def stream(self, spark: SparkSession, duration_s: float = math.inf) -> DataFrame:
        """Stream the same events as ``table`` in real time for ``duration_s`` seconds."""
        rate_df = (
            spark.readStream.format("rate").option("rowsPerSecond", self._rate).load()
        )
        seq_df = rate_df.select(F.col("value").alias(SEQ))
        return self._events(seq_df.filter(F.col(SEQ) < self._rate * duration_s))

    @property
    def _rate(self) -> int:
        return self.events_per_second if self.events_per_second > 0 else 1000

    def _events(self, seq_df: DataFrame) -> DataFrame:
        low, high = FARE_BOUNDS
        zone_index = _below(len(self.zones), self.seed, "zone", SEQ).cast("int")
        elapsed_ms = (F.col(SEQ) * (1000 / self._rate)).cast("long")
        return seq_df.select(
            SEQ,
            F.lit(list(self.zones))[zone_index].alias("zone_key"),
            (low + _random_fraction(self.seed, "fare", SEQ) * (high - low)).alias(
                "fare"
            ),
            (elapsed_ms + self.start_ms).alias(EVENT_TIME),
        )


def _below(bound: int, seed: int, salt: str, id_column: str) -> Column:
    """Return a uniform pseudorandom integer in ``[0, bound)``, independent for each salt."""
    salted_seed = F.xxhash64(long(seed), F.lit(salt))
    return F.pmod(F.xxhash64(salted_seed, id_column), long(bound))


def _random_fraction(seed: int, salt: str, id_column: str) -> Column:
    return _below(_FRACTION_STEPS, seed, salt, id_column) / _FRACTION_STEPS
