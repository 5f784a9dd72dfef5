"""A persisted window table that rolls up older windows to coarser granularity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START
from tideline.functions.aggregates import (
    Aggregates,
    finish,
    state_signatures,
    maximum,
    merge_agg_exprs,
)
from tideline.functions.times import floor_to, long
from tideline.functions.windows import Tumbling
from tideline.operators.fixed_windows import aggregate_window_states
from tideline.runtime.scratch import materialize, scratch_scope
from tideline.sinks.shards import (
    ShardedTable,
    shard_name,
    collect_shard_names,
    range_bucket,
)

TIER_COL = "tier"

# Catch-all for data past the last tier's retention, stored as a single unbounded window.
OVERFLOW_TIER = "older"

_CLOCK_COL = "_clock"


@dataclass(frozen=True)
class RetentionTier:
    """A tier of ``size_ms`` windows for data at most ``keep_ms`` older than the reference time."""

    name: str
    size_ms: int
    keep_ms: int


class TieredRollupTable:
    """Mergeable aggregation states per key, in retention tiers that get coarser with age.

    The reference time is the maximum ``clock`` of all timestamped events so far, floored to the
    coarsest window. Each load rolls expired rows up into their new tier using only their states,
    and cleans up the files it replaces. The table therefore does not grow with age, and accepts
    arbitrarily late events. Loads are atomic and idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        tiers: Sequence[RetentionTier],
        aggregates: Aggregates,
        clock: str,
    ):
        self._step_ms = tiers[-1].size_ms
        is_nested = all(
            b.size_ms % a.size_ms == 0 and a.keep_ms < b.keep_ms
            for a, b in pairwise(tiers)
        )
        if not is_nested or any(tier.keep_ms % self._step_ms for tier in tiers):
            raise ValueError(
                "tiers must nest, and be kept for multiples of the coarsest window"
            )
        self._keys = keys
        self._tiers = tiers
        self._aggregates = aggregates
        self._clock = clock
        settings = {
            "keys": keys,
            "tiers": repr(list(tiers)),
            "aggregates": state_signatures(aggregates),
        }
        self.log = ShardedTable(spark, folder, settings)

    def upsert(self, events: DataFrame, load_id: int | str) -> None:
        """Merge events into the table and roll up expired rows. Usable with ``foreachBatch``."""
        if self.log.has(load_id):
            return
        finest_windows = Tumbling(self._tiers[0].size_ms)
        clock_agg = {_CLOCK_COL: maximum(self._clock)}
        shard_col = shard_name(TIER_COL, range_bucket(WINDOW_START, self._step_ms))
        with scratch_scope(events.sparkSession):
            partials_df = aggregate_window_states(
                events, self._keys, finest_windows, {**self._aggregates, **clock_agg}
            )
            partials_df = materialize(partials_df, "partials").rows
            previous_reference = long(self.log.latest.get("present_ms"))
            reference_expr = F.greatest(
                floor_to(F.max(_CLOCK_COL), self._step_ms), previous_reference
            )
            reference_ms = partials_df.agg(reference_expr).first()[0]

            df, replaced_shards = self._aged(partials_df, reference_ms), set()
            if self.log.size:
                expired_shards = collect_shard_names(
                    self._outgrown(reference_ms), shard_col
                )
                df = df.union(self._aged(self.log.rows(expired_shards), reference_ms))
                replaced_shards = expired_shards | collect_shard_names(df, shard_col)
                df = df.union(self.log.rows(replaced_shards - expired_shards))
            df = df.groupBy(TIER_COL, *self._keys, WINDOW_START, WINDOW_END).agg(
                *merge_agg_exprs(self._aggregates)
            )
            self.log.replace(
                load_id, replaced_shards, df, shard_col, present_ms=reference_ms
            )

    def results(self) -> DataFrame:
        """Return finalized aggregates, one row per tier, key and window."""
        tier_names = F.lit([*(tier.name for tier in self._tiers), OVERFLOW_TIER])
        return finish(self.log.rows(), self._aggregates).withColumn(
            TIER_COL, F.get(tier_names, TIER_COL)
        )

    def _aged(self, states: DataFrame, reference_ms: int | None) -> DataFrame:
        """Assign each state its tier index as of ``reference_ms`` and its window in that tier."""
        age = _window_age_ms(reference_ms)
        tier_index = F.lit(len(self._tiers))
        window_size = long(None)
        for index, tier in reversed(list(enumerate(self._tiers))):
            tier_index = F.when(age <= tier.keep_ms, index).otherwise(tier_index)
            window_size = F.when(age <= tier.keep_ms, long(tier.size_ms)).otherwise(
                window_size
            )
        start = floor_to(WINDOW_START, window_size)
        bounds = start.alias(WINDOW_START), (start + window_size).alias(WINDOW_END)
        return states.select(
            tier_index.alias(TIER_COL), *self._keys, *bounds, *self._aggregates
        )

    def _outgrown(self, reference_ms: int | None) -> DataFrame:
        """Return the stored rows that have exceeded their tier's retention period."""
        if reference_ms == self.log.latest["present_ms"]:
            return self.log.rows(())
        retention_ms = F.get(
            F.array(*(long(tier.keep_ms) for tier in self._tiers)), TIER_COL
        )
        return self.log.rows().filter(_window_age_ms(reference_ms) > retention_ms)


def _window_age_ms(reference_ms: int | None) -> Column:
    return long(reference_ms).cast("decimal(20)") - F.col(WINDOW_START)
