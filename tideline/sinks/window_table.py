"""A persisted table of windows or sessions that supports upserts of arbitrarily late events."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.columns import WINDOW_END, WINDOW_START
from tideline.functions.aggregates import (
    Aggregates,
    finish,
    state_signatures,
    maximum,
    total,
)
from tideline.functions.times import WEEK_MS, long
from tideline.functions.windows import Session, Windows, require_at_least
from tideline.operators.states import merge_states, partial_states
from tideline.runtime.scratch import materialize, scratch_scope
from tideline.sinks.shards import (
    MAX_RANGE_BUCKETS,
    ShardedTable,
    shard_name,
    collect_shard_names,
    range_bucket,
)

# Per-row lineage: the version that last changed the row, and how many stored rows merged into it.
_VERSION_COL = "version"
_N_MERGED = "n_absorbed"


class WindowTable:
    """Mergeable aggregation states per key and window, sharded by key and window start.

    A load reads and rewrites only the affected shards and never reprocesses old events. Loads are
    atomic, and idempotent for a given load ID.
    Opening the table with different keys, windows or aggregates raises ``IncompatibleStateError``.
    The version before the latest load remains readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        windows: Windows,
        aggregates: Aggregates,
        shard_ms: int = WEEK_MS,
        n_key_buckets: int = 4,
    ):
        require_at_least(1, shard_ms=shard_ms, n_key_buckets=n_key_buckets)
        self.keys = keys
        self.windows = windows
        self.aggregates = aggregates
        self._bucket = F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(n_key_buckets))
        self._first = range_bucket(F.coalesce(WINDOW_START, WINDOW_END), shard_ms)
        self._last = range_bucket(WINDOW_END, shard_ms)
        # Sessions that extend past the next time bucket go to an overflow shard that every load checks.
        fits_time_shard = (
            self._last <= self._first + 1
            if isinstance(windows, Session)
            else F.lit(True)
        )
        self._shard = shard_name(self._bucket, F.when(fits_time_shard, self._first))
        settings = {
            "keys": keys,
            "windows": repr(windows),
            "aggregates": state_signatures(aggregates),
            "shards": [n_key_buckets, shard_ms],
        }
        self.log = ShardedTable(spark, folder, settings, keep_replaced=True)

    def upsert(self, events: DataFrame, load_id: int | str, **metadata: Any) -> None:
        """Merge events into the table, saving ``metadata`` in the same commit.

        Usable with ``foreachBatch``.
        """
        if self.log.has(load_id):
            return
        df = partial_states(
            events, self.keys, self.windows, self.aggregates
        ).withColumns({_VERSION_COL: long(self.log.size), _N_MERGED: long(0)})
        with scratch_scope(events.sparkSession):
            affected_shards = set()
            if self.log.size:
                df = materialize(df, "partials").rows
                affected_shards = self._touched(df)
                df = df.unionByName(
                    self.log.rows(affected_shards).withColumn(_N_MERGED, long(1))
                )
            lineage_aggs = {
                _VERSION_COL: maximum(_VERSION_COL),
                _N_MERGED: total(_N_MERGED),
            }
            df = merge_states(
                df, self.keys, self.windows, {**self.aggregates, **lineage_aggs}
            )
            self.log.replace(load_id, affected_shards, df, self._shard, **metadata)

    def states(self, version: int = -1) -> DataFrame:
        """Return the mergeable states at the latest or previous version (numbered from 0)."""
        df = self.log.rows()
        latest_version = self.log.size - 1
        if (version := range(self.log.size)[version]) < latest_version - 1:
            raise LookupError(
                f"version {version} has been replaced; the last is {latest_version}"
            )
        if version < latest_version:
            is_unaffected = (F.col(_VERSION_COL) < latest_version) & ~self._shard.isin(
                self.log.latest["replaced"]
            )
            df = df.filter(is_unaffected).union(self.log.replaced())
        return df.drop(_VERSION_COL, _N_MERGED)

    def results(self, version: int = -1) -> DataFrame:
        """Return the finalized aggregates at the latest or previous version."""
        return finish(self.states(version), self.aggregates)

    def changes(self) -> DataFrame:
        """Return the current results with each row's change type from the latest load.

        ``row_state`` is ``inserted``, ``updated`` or ``unchanged``. ``n_absorbed`` counts the rows
        of the previous version that the row contains: two or more where sessions were merged.
        """
        is_unchanged = F.col(_VERSION_COL) < self.log.size - 1
        n_merged = F.when(is_unchanged, 1).otherwise(F.col(_N_MERGED))
        row_state = (
            F.when(is_unchanged, "unchanged")
            .when(n_merged > 0, "updated")
            .otherwise("inserted")
        )
        df = self.log.rows().withColumns({"row_state": row_state, _N_MERGED: n_merged})
        return finish(df.drop(_VERSION_COL), self.aggregates)

    def _touched(self, new_states: DataFrame) -> set[str]:
        """Return the shards that may receive a new state or contain a session overlapping one."""
        if not isinstance(self.windows, Session):
            return collect_shard_names(new_states, self._shard)
        candidate_buckets = F.sequence(
            self._first - 1, F.least(self._last, self._first + MAX_RANGE_BUCKETS)
        )
        bounds_df = (
            new_states.withColumn("_near", F.explode(candidate_buckets))
            .groupBy(shard_name(self._bucket, F.col("_near")).alias("_shard"))
            .agg(F.min(WINDOW_START).alias("_from"), F.max(WINDOW_END).alias("_to"))
        )
        overlaps = (F.col(WINDOW_START) < F.col("_to")) & (
            F.col("_from") < F.col(WINDOW_END)
        )
        stored_df = self.log.rows(collect_shard_names(bounds_df, "_shard"))
        overlapping_df = stored_df.join(
            bounds_df, (self._shard == F.col("_shard")) & overlaps, "semi"
        )
        overflow_shard = shard_name(self._bucket, long(None))
        return collect_shard_names(
            new_states.unionByName(overlapping_df),
            F.explode(F.array(self._shard, overflow_shard)),
        )
