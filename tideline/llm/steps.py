"""Helpers to materialize the steps of a long job and choose join strategies by row count."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.arrays import combine, runs
from tideline.llm.batches import SLICE_BYTES, Columns, map_slices
from tideline.runtime.scratch import MaterializedTable, materialize
from tideline.runtime.session import fallback_settings

# Id tables with up to this many rows are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

# A key is hot if it has over 1 / MAX_HOT_KEYS of the rows, so there are fewer hot keys than this.
MAX_HOT_KEYS = 10_000

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    return fallback_settings(spark, _STEP_SETTINGS)


def store(rows: DataFrame, label: str) -> MaterializedTable:
    """Materialize ``rows`` in the shared checkpoint directory so they survive executor loss."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label)


def broadcast_if_small(ids: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a table of fixed-width ids if its row count upper bound allows."""
    return F.broadcast(ids) if row_count_bound <= MAX_BROADCAST_IDS else ids


def skew_aware_left_join(
    rows: DataFrame, n_rows: int, lookup: DataFrame, key: str
) -> DataFrame:
    """Left-join a lookup table with unique keys, whose ``n`` is each key's count in ``rows``.

    Hot keys use a broadcast join, so their rows are not shuffled.
    """
    is_hot = F.col("n") > n_rows // MAX_HOT_KEYS
    hot_keys = F.broadcast(lookup.filter(is_hot).drop("n"))
    cold_keys = lookup.filter(~is_hot).drop("n")
    shuffle_joined = rows.join(hot_keys, key, "left_anti").join(cold_keys, key, "left")
    return shuffle_joined.unionByName(rows.join(hot_keys, key))


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, keeping all columns."""
    ids, n_ids = store(excluded.select("doc_id"), "unwanted")
    return docs.join(
        broadcast_if_small(ids, n_ids), docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the smallest text. Only duplicate rows are shuffled."""
    duplicate_counts = (
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    ids, n_ids = store(duplicate_counts.select("doc_id"), "repeated-ids")
    if not n_ids:
        return docs
    join_cond = docs["doc_id"] == ids["doc_id"]
    duplicate_ids = broadcast_if_small(ids, n_ids)
    min_text_row = F.min_by(
        F.struct("*"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    )
    deduplicated = (
        docs.join(duplicate_ids, join_cond, "left_semi")
        .groupBy("doc_id")
        .agg(min_text_row.alias("row"))
    )
    return docs.join(duplicate_ids, join_cond, "left_anti").union(
        deduplicated.select("row.*")
    )


def find_duplicate_key_entries(
    docs: DataFrame, extract_entries: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Return the extracted entries whose 64-bit ``key`` occurs more than once in the corpus.

    A key that repeats within a slice is already a known duplicate. One of its entries goes to the
    key's partition so other slices can match it, and the rest are salted to avoid skew on hot keys.
    """

    def extract_salted_entries(batch: pa.RecordBatch) -> Columns:
        columns = extract_entries(batch)
        keys = columns["key"]
        order = np.argsort(keys)
        starts, lengths = runs(keys[order])
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[order] = np.repeat(lengths > 1, lengths)
        salts = combine((keys, columns["doc_id"].view(np.uint64))).astype(np.int16) | 1
        salts[order[starts]] = 0
        return {**columns, "lane": salts, "repeats": is_duplicate}

    salted = map_slices(
        docs,
        extract_salted_entries,
        f"{schema}, lane smallint, repeats boolean",
        2 * SLICE_BYTES,
    )
    has_match = F.count("*").over(Window.partitionBy("key", "lane")) > 1
    return (
        salted.withColumn("repeats", F.col("repeats") | has_match)
        .filter("repeats")
        .drop("lane", "repeats")
    )
