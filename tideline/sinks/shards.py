"""A partitioned Parquet table in which each load atomically overwrites a subset of partitions.

Data is stored in plain ``rows/shard=<name>/`` directories that any engine can read. A load stages
its shards, commits, and then renames them into place. If it is interrupted after the commit, the
next access to the table completes the swap.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.functions.times import as_column, long
from tideline.runtime.files import NewFolder, SharedPath
from tideline.sinks.commits import CommitLog

# Range buckets wrap around at this limit, which bounds the shard count regardless of the data.
MAX_RANGE_BUCKETS = 1024

_SHARD_COL = "shard"
_ROWS_DIR = "rows"
_REPLACED_DIR = "replaced"
_MOVE_COMPLETE_MARKER = "_all-moved"

# Shards written by this application, keyed by each table's latest commit directory:
# (shards still in the table, shards replaced by that commit).
_own_shards: dict[NewFolder, tuple[set[str], set[str]]] = {}


def range_bucket(value: Column | str, length: int) -> Column:
    """Return the index of the bucket of width ``length`` that contains a timestamp or ID."""
    return F.call_function("div", as_column(value), long(length))


def shard_name(group: Column | str, number: Column) -> Column:
    """Build the shard name for a group and range bucket. A null bucket gives a group-level shard."""
    return F.concat_ws("-", group, F.pmod(number, F.lit(MAX_RANGE_BUCKETS)))


def collect_shard_names(rows: DataFrame, shard_col: Column | str) -> set[str]:
    return {name for (name,) in rows.select(shard_col).distinct().collect()}


class ShardedTable(CommitLog):
    """A sharded table that moves overwritten shards to ``commits/<number>/replaced/``.

    Replaced shards written by this application are deleted immediately, or by the next load if
    ``keep_replaced`` is set. Others are never deleted, but are no longer read after a later load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Mapping[str, Any],
        keep_replaced: bool = False,
    ):
        super().__init__(spark, folder, settings)
        self._table = self._root / _ROWS_DIR
        self._keep_replaced = keep_replaced
        self._swapped = 0

    def rows(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the named shards, or all shards by default."""
        self._complete_swap()
        return self._read(self._table, _names(self._table) if names is None else names)

    def replaced(self) -> DataFrame:
        """Read the rows replaced by the latest load, if they were retained."""
        self._complete_swap()
        return self._read(
            self._last_commit() / _REPLACED_DIR, self.latest.get("replaced", ())
        )

    def replace(
        self,
        load_id: int | str,
        old_shards: Collection[str],
        rows: DataFrame,
        shard_col: Column,
        **metadata: Any,
    ) -> None:
        """Replace ``old_shards`` with ``rows``. Every existing target shard must be listed."""
        self._complete_swap()
        attempt = self.new_attempt()
        sharded_df = rows.withColumn(_SHARD_COL, shard_col).hint(
            "rebalance", _SHARD_COL
        )
        sharded_df.write.partitionBy(_SHARD_COL).parquet((attempt / _ROWS_DIR).path)
        new_shards = set(_names(attempt / _ROWS_DIR))
        old_shards = {name for name in old_shards if _shard(self._table, name).exists()}

        previous_commit = self.own_latest()
        owned_shards, expired_shards = _own_shards.pop(previous_commit, (set(), set()))
        self.commit(
            load_id,
            attempt,
            replaced=sorted(old_shards),
            schema=rows.schema.jsonValue(),
            **metadata,
        )
        self._complete_swap()
        _own_shards[attempt] = (
            owned_shards - old_shards | new_shards,
            owned_shards & old_shards,
        )
        commit_dir, to_delete = (
            (previous_commit, expired_shards)
            if self._keep_replaced
            else (attempt, owned_shards & old_shards)
        )
        for name in to_delete:
            commit_dir.remove_part(f"{_REPLACED_DIR}/{_SHARD_COL}={name}")

    def _complete_swap(self) -> None:
        """Apply any pending shard renames from the latest commit."""
        if self._swapped == self.size:
            return
        staging_dir = self._last_commit() / _ROWS_DIR
        replaced_dir = self._last_commit() / _REPLACED_DIR
        if not (replaced_dir / _MOVE_COMPLETE_MARKER).exists():
            for name in set(self.latest["replaced"]) - set(
                _names(replaced_dir.make_folder())
            ):
                _shard(self._table, name).move_to(_shard(replaced_dir, name))
            (replaced_dir / _MOVE_COMPLETE_MARKER).make_folder()
        for name in _names(staging_dir):
            _shard(staging_dir, name).move_to(_shard(self._table.make_folder(), name))
        self._swapped = self.size

    def _read(self, folder: SharedPath, names: Iterable[str]) -> DataFrame:
        if not self.size:
            raise LookupError("no load has been committed")
        shards = (_shard(folder, name) for name in names)
        reader = folder.spark.read.schema(StructType.fromJson(self.latest["schema"]))
        return reader.parquet(*(shard.path for shard in shards if shard.exists()))


def _shard(folder: SharedPath, name: str) -> SharedPath:
    return folder / f"{_SHARD_COL}={name}"


def _names(folder: SharedPath) -> list[str]:
    return [entry.removeprefix(f"{_SHARD_COL}=") for entry in folder.names()]
