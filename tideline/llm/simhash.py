"""Near-duplicate detection with SimHash: find 64-bit fingerprints within a small Hamming distance.

Texts are read once and never shuffled, and fingerprints are deduplicated before the search. If the
bits are split into ``radius + 1`` blocks, two linked fingerprints match on at least one block, so
Spark buckets them by each block. Oversized buckets are split recursively on the bits that vary
within them. This preserves every link and scales to both large corpora and large clusters of near
duplicates. Comparisons within a bucket are bit-sliced; see :mod:`tideline.llm.bit_planes`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tideline.functions.times import long
from tideline.llm.arrays import (
    CACHE_BLOCK_SIZE,
    lengths_to_offsets,
    owners,
    concat_ranges,
    runs,
)
from tideline.llm.batches import Columns, select_id_and_text, map_partitions, map_slices
from tideline.llm.bit_planes import unpack_bits, find_close_pairs, pack_bits
from tideline.llm.components import connected_components
from tideline.llm.steps import skew_aware_left_join, store
from tideline.llm.words import Words, to_utf8_buffer

SEED = 42

# Buckets with more fingerprints are split further. This affects the plan but not the results.
MAX_BUCKET_SIZE = 4096

# Each split replicates rows radius + 1 times, and a larger radius leaves fewer bits per block.
MAX_RADIUS = 7

# Batches of (left, right) indices of linked fingerprints.
Pairs = Iterable[tuple[np.ndarray, np.ndarray]]


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a BIGINT SimHash ``fingerprint`` for each row of ``docs``.

    A-Z is lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the text's shingles, including duplicates. A text shorter than
    ``shingle_words`` is a single shingle, and a text that is null or has no words maps to 0.
    Processing a text takes about 40 times its size in memory.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, not {shingle_words}")

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        hashes, n_shingles = _shingle_hashes(
            Words.split(batch["text"], lower=True), shingle_words
        )
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _majority_vote_fingerprints(hashes, n_shingles),
        }

    return map_slices(
        select_id_and_text(docs), fingerprint_batch, "doc_id bigint, fingerprint bigint"
    )


class SimHash:
    """Links and clusters documents whose fingerprints differ in at most ``radius`` bits.

    Every row is treated as a document, even if its id is null or duplicated. Texts that are null
    or have no words get fingerprint 0, which links like any other. Empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, radius: int = 3, shingle_words: int = 3):
        """Compute and materialize the fingerprints. This triggers Spark jobs."""
        if not 0 <= radius <= MAX_RADIUS:
            raise ValueError(
                f"radius must lie between 0 and {MAX_RADIUS}, not {radius}"
            )
        self._radius = radius
        self._docs = store(fingerprints(docs, shingle_words), "fingerprints")
        self._distinct = store(
            _min_id_and_count_by_key(self._docs.rows, "fingerprint"), "distinct"
        )

    def links(self) -> DataFrame:
        """Return all linked fingerprint pairs, ``left < right``, and their Hamming ``distance``."""
        distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
        return (
            self._search(lambda pairs, size: pairs)
            .distinct()
            .withColumn("distance", distance)
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component, and is null only if all of
        its ids are null. Tasks emit a spanning forest of their links, so a dense cluster produces
        no more rows than it has members.
        """
        forests = store(
            self._search(_spanning_forest).toDF("left_id", "right_id"), "forests"
        )
        roots = connected_components(forests.rows).toDF("fingerprint", "root")
        with_roots = self._distinct.rows.join(roots, "fingerprint", "left")
        with_roots = store(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
        )
        component_ids = store(
            _min_id_and_count_by_key(with_roots.rows, "root"), "class-names"
        ).rows
        assignments = skew_aware_left_join(
            with_roots.rows.drop("doc_id"), with_roots.n_rows, component_ids, "root"
        )
        assignments = assignments.select(
            "fingerprint", "n", F.col("doc_id").alias("component_id")
        )
        clustered_docs = skew_aware_left_join(
            *self._docs, store(assignments, "classes").rows, "fingerprint"
        )
        return clustered_docs.select("doc_id", "fingerprint", "component_id")

    def _search(self, reduce_pairs: Callable[[Pairs, int], Pairs]) -> DataFrame:
        radius = self._radius

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for buckets, values in _rebatch_by_bucket(batches):
                starts, sizes = runs(buckets)
                pairs = find_close_pairs(
                    values, np.repeat(starts + sizes, sizes), radius
                )
                for left, right in reduce_pairs(pairs, len(values)):
                    yield {"left": values[left], "right": values[right]}

        entries = reduce(DataFrame.unionByName, self._small_buckets())
        sorted_entries = entries.repartition("bucket").sortWithinPartitions(
            "bucket", "fingerprint"
        )
        return map_partitions(
            sorted_entries, search_partition, "left bigint, right bigint"
        )

    def _small_buckets(self) -> Iterator[DataFrame]:
        """Yield ``bucket`` and ``fingerprint`` per split level. Linked pairs share a bucket."""
        n_blocks = self._radius + 1
        initial_masks = pack_bits(
            np.arange(64) % n_blocks == np.arange(n_blocks)[:, None]
        )
        masks = F.array(*map(long, initial_masks.ravel().tolist()))
        rows, n_rows = self._distinct
        rows = rows.withColumns({"bucket": long(0), "masks": masks})
        while True:
            block = F.col("fingerprint").bitwiseAND(F.col("mask"))
            entries = rows.withColumn("mask", F.explode("masks")).select(
                F.xxhash64("bucket", "mask", block).alias("bucket"), "fingerprint"
            )
            oversized, n_oversized = store(
                _find_oversized_buckets(entries, n_blocks), "crowded-buckets"
            )
            if not n_oversized:
                yield entries
                return
            with_masks = store(
                skew_aware_left_join(entries, n_rows * n_blocks, oversized, "bucket"),
                "buckets",
            ).rows
            yield with_masks.filter(F.col("masks").isNull()).drop("masks")
            rows = with_masks.dropna(subset="masks")
            n_rows = oversized.agg(F.sum("n")).first()[0]


def _min_id_and_count_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )


def _find_oversized_buckets(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Return the buckets to split, with size ``n`` and ``masks`` that divide their varying bits."""
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    single_bit_masks = F.array(*(F.shiftleft(long(1), bit) for bit in range(64)))
    varying_bits = F.filter(
        single_bit_masks, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_block_mask(block: int) -> Column:
        block_bits = F.filter(
            varying_bits, lambda bit, index: index % n_blocks == block
        )
        return F.aggregate(block_bits, long(0), lambda acc, bit: acc.bitwiseOR(bit))

    return (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("n"), varying_mask.alias("varying"))
        .filter((F.col("n") > MAX_BUCKET_SIZE) & (F.bit_count("varying") >= n_blocks))
        .select(
            "bucket",
            "n",
            F.array(*map(build_block_mask, range(n_blocks))).alias("masks"),
        )
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of buckets and fingerprints, never splitting a bucket across arrays."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.hstack(
            (pending, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()])
        )
        complete, pending = np.hsplit(
            pending, [np.searchsorted(pending[0], pending[0, -1])]
        )
        if complete.size:
            yield complete
    if pending.size:
        yield pending


def _spanning_forest(pairs: Pairs, size: int) -> Pairs:
    """Yield an edge from each connected component's smallest index to every other member."""
    roots = np.arange(size)
    for left, right in pairs:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (next_roots := roots[roots])).any():
                roots = next_roots
    non_roots = np.flatnonzero(roots != np.arange(size))
    yield roots[non_roots], non_roots


def _shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
    text_buffer, _ = to_utf8_buffer(
        words.phrases(np.arange(len(words)), np.array([len(words)]))
    )
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    widths = np.clip(words.counts, 1, size)
    n_shingles = words.counts - widths + 1
    first_words = concat_ranges(words.first[:-1], n_shingles)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, n_shingles)] - 1
    hashes = (
        xxh64_intdigest(text_buffer[start:end], SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(first_words)), n_shingles


def _majority_vote_fingerprints(
    hashes: np.ndarray, n_shingles: np.ndarray
) -> np.ndarray:
    votes = np.zeros((len(n_shingles), 64), np.int64)
    text_indices = owners(n_shingles)
    for start in range(0, len(hashes), CACHE_BLOCK_SIZE):
        chunk = slice(start, start + CACHE_BLOCK_SIZE)
        text_starts, _ = runs(text_indices[chunk])
        # Sum four 16-bit counters per machine word; a chunk is too short to overflow them.
        packed = unpack_bits(hashes[chunk]).astype(np.uint16).view(np.uint64)
        votes[text_indices[chunk][text_starts]] += np.add.reduceat(
            packed, text_starts
        ).view(np.uint16)
    return pack_bits(2 * votes > n_shingles[:, None]).ravel()
