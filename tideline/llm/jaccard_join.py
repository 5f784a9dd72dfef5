"""An exact n-gram Jaccard self-join using token-combination prefix filtering (see ``prefixes``).

Documents with identical shingle sets are deduplicated first, and the rest are indexed by signature.
Candidate pairs are pruned by an overlap upper bound and a bitmap filter, then verified on their
full sets. A link is a pair that meets the similarity threshold. A cluster of near-duplicates has
quadratically many links, so clustering avoids computing most of them: each document is first
compared with one pivot from its buckets, and the remaining candidates are processed in waves that
skip pairs already in the same connected component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.times import long
from tideline.llm import bitmaps
from tideline.llm.arrays import (
    LOW_32_MASK,
    HashIndex,
    mix,
    lengths_to_offsets,
    runs,
    hash_to_slots,
)
from tideline.llm.batches import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    slice_batches,
)
from tideline.llm.components import connected_components
from tideline.llm.packed import PACKED_SCHEMA, joined, pack_by_bucket, unpack
from tideline.llm.prefixes import SimilarityConfig
from tideline.llm.steps import (
    broadcast_if_small,
    skew_aware_left_join,
    store,
    find_duplicate_key_entries,
)
from tideline.llm.tiles import with_other_prefix, bucket_sizes, tiled_bucket_join
from tideline.runtime.scratch import MaterializedTable

# Maximum size of the broadcast frequency table, and the minimum document frequency to be in it.
# All other shingles rank as equally rare, which can add candidates but never drops a match.
MAX_KNOWN_FREQUENCIES = 2_000_000
MIN_KNOWN_FREQUENCY = 4

# Target number of shingles counted or compared per task.
TASK_SHINGLES = 4_000_000

# Approximate number of candidate pairs per posting in the first wave, doubled in each later wave.
# Waves continue until no pairs remain, so this affects the execution plan but not the result.
FIRST_WAVE_PAIRS = 16


class JaccardJoin:
    """A Jaccard similarity index over a corpus. Constructing it triggers Spark jobs.

    Text is split on ASCII whitespace, with A-Z lower-cased. A null text or one without words has
    an empty shingle set and matches nothing. Rows with a null ``doc_id`` also match nothing. Rows
    with the same ``doc_id`` are assumed to be duplicates of one document. Shingles are compared by
    their 64-bit hashes.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self.similarity = similarity
        self._docs = select_id_and_text(docs)
        self._sets = store(_summarize_shingle_sets(self._docs, similarity), "sets").rows
        valid_sets = self._sets.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        self.copies, n_duplicates = store(_find_duplicate_sets(valid_sets), "copies")

        duplicate_ids = broadcast_if_small(self.copies.select("doc_id"), n_duplicates)
        unique_docs = self._docs.dropna(subset="doc_id").join(
            duplicate_ids, "doc_id", "left_anti"
        )
        n_shingles = valid_sets.agg(F.sum("n_shingles")).first()[0] or 0
        frequencies = _ShingleFrequencies.count(unique_docs, similarity, n_shingles)
        self._postings = store(
            _postings(unique_docs, similarity, frequencies), "postings"
        )

    def links(self) -> DataFrame:
        """Return every link between distinct sets as ``left_id``, ``right_id`` and ``jaccard``.

        Each set is represented by its smallest id; ``copies`` maps other ids to ``original_id``.
        """
        probes = self._postings.rows
        pairs = tiled_bucket_join(
            probes, self._postings, bucket_sizes(probes), self._bitmaps()
        )
        return self._verify(self._screened(pairs.filter("doc_id < other_doc_id")))

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other ids it matches, per input row.

        Exact duplicates are counted without generating their pairs. Unlike :meth:`classes`, this
        verifies every link between distinct sets. Rows with no matches get 0.
        """
        duplicate_counts = self.copies.groupBy("original_id").agg(
            F.count("*").alias("n")
        )
        links = self.links().select("left_id", "right_id")
        symmetric_links = links.union(links.select("right_id", "left_id")).toDF(
            "own_id", "original_id"
        )
        neighbours = symmetric_links.join(duplicate_counts, "original_id", "left")
        partial_counts = duplicate_counts.union(
            neighbours.select("own_id", F.zeroifnull("n") + 1)
        )
        totals = partial_counts.groupBy("original_id").agg(F.sum("n").alias("n"))
        docs_with_counts = self._with_originals().join(totals, "original_id", "left")
        return docs_with_counts.select("doc_id", F.zeroifnull("n").alias("n_links"))

    def classes(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and the smallest id in its component."""
        pivots = store(_bucket_pivots(self._postings.rows), "centres").rows
        pivot_links = self._verify(self._likeliest_centres(pivots))
        components = self._merged_in_waves(pivots, connected_components(pivot_links))
        return (
            self._with_originals()
            .join(
                components.withColumnRenamed("doc_id", "original_id"),
                "original_id",
                "left",
            )
            .withColumn("component_id", F.coalesce("component_id", "original_id"))
            .select("doc_id", "n_shingles", "component_id")
        )

    def _with_originals(self) -> DataFrame:
        """Add ``original_id``, the canonical id of the shingle set, to each input row."""
        sets_with_ids = self._sets.join(self.copies, "doc_id", "left")
        return sets_with_ids.withColumn(
            "original_id", F.coalesce("original_id", "doc_id")
        )

    def _bitmaps(self) -> DataFrame:
        return self._sets.select("doc_id", "bitmap").distinct()

    def _screened(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that pass both the overlap bound and the bitmap filter."""
        percent = self.similarity.threshold_percent
        total_size = F.col("size").cast("bigint") + F.col("other_size")
        min_difference = bitmaps.difference_lower_bound("bitmap", "other_bitmap")
        passes_bitmap_filter = (100 + percent) * min_difference <= (
            100 - percent
        ) * total_size
        return pairs.filter(self._may_link() & passes_bitmap_filter)

    def _may_link(self) -> Column:
        """Check whether the overlap upper bound of two postings can reach the threshold.

        This always holds for the first signature that a linked pair shares.
        """
        percent = self.similarity.threshold_percent
        max_overlap = F.least("room", "other_room").cast("bigint")
        total_size = F.col("size").cast("bigint") + F.col("other_size")
        return (100 + percent) * max_overlap >= percent * total_size

    def _likeliest_centres(self, pivots: DataFrame) -> DataFrame:
        """Pair each document with the pivot that is a candidate match in most of its buckets."""
        return (
            skew_aware_left_join(
                *self._postings, with_other_prefix(pivots, "key", "n"), "key"
            )
            .filter((F.col("doc_id") != F.col("other_doc_id")) & self._may_link())
            .groupBy("doc_id", "size", "other_doc_id", "other_size")
            .count()
            .groupBy("doc_id", "size")
            .agg(F.max(F.struct("count", "other_doc_id", "other_size")).alias("best"))
            .select("doc_id", "size", "best.*")
        )

    def _merged_in_waves(self, pivots: DataFrame, components: DataFrame) -> DataFrame:
        """Iteratively merge the components along all remaining links.

        Each bucket has one leader component, so any pair from different components includes an
        *outlier*, a posting outside the leader. Each wave joins a sample of the outliers with their
        buckets and then drops them. The new links grow the leader components, leaving fewer
        outliers for the next wave. The last wave processes all that remain.
        """
        postings = self._postings
        leaders = _with_component_id(pivots, components)
        pair_budget = FIRST_WAVE_PAIRS * postings.n_rows
        while True:
            outliers, n_outliers = store(
                self._strays(postings, leaders, components), "strays"
            )
            if not n_outliers:
                return components
            n_splits = math.ceil(
                outliers.agg(F.sum("n_members")).first()[0] / pair_budget
            )
            probes = outliers.filter(
                F.pmod(F.xxhash64("doc_id", long(n_outliers)), long(n_splits)) == 0
            )
            sizes = bucket_sizes(probes, "n_members")
            doc_metadata = _with_component_id(self._bitmaps(), components)
            pairs = tiled_bucket_join(probes, postings, sizes, doc_metadata)
            links = self._verify(
                self._screened(pairs.filter("component_id <> other_component_id"))
            )
            if not links.isEmpty():
                components = connected_components(
                    links.drop("jaccard").union(components)
                )
            if n_splits == 1:
                return components
            postings = store(
                _unresolved_postings(postings, outliers, probes), "open-postings"
            )
            leaders = _largest_component_per_bucket(postings.rows, components)
            pair_budget *= 2

    def _strays(
        self, postings: MaterializedTable, leaders: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Return candidate postings outside their bucket's leader component, with ``n_members``."""
        bucket_bounds = leaders.select(
            "key",
            "n",
            F.col("n").alias("n_members"),
            F.col("component_id").alias("leader"),
            F.col("least_size").alias("other_size"),
            F.col("most_room").alias("other_room"),
        )
        candidates = skew_aware_left_join(*postings, bucket_bounds, "key").filter(
            self._may_link()
        )
        outliers = _with_component_id(candidates, components).filter(
            "component_id <> leader"
        )
        return outliers.select(*postings.rows.columns, "n_members")

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Keep pairs that meet the threshold, shuffling each text once per task that needs it."""
        pairs = candidates.select(
            F.least("doc_id", "other_doc_id").alias("left_id"),
            F.greatest("doc_id", "other_doc_id").alias("right_id"),
            (F.col("size") + F.col("other_size")).alias("work"),
        )
        pairs, n_pairs = store(pairs.distinct(), "candidates")
        if not n_pairs:
            return pairs.select("left_id", "right_id", F.lit(1.0).alias("jaccard"))
        n_tasks = pairs.agg(F.sum("work")).first()[0] / TASK_SHINGLES
        parallelism = pairs.sparkSession.sparkContext.defaultParallelism
        side = math.ceil(math.sqrt(max(n_tasks, parallelism)))
        pairs = _with_task(pairs, side)

        task_doc_ids = pairs.select(
            "task", F.explode(F.array("left_id", "right_id")).alias("doc_id")
        )
        texts = self._docs.join(
            broadcast_if_small(task_doc_ids.distinct(), 2 * n_pairs), "doc_id"
        )
        partitioned = texts.unionByName(
            pairs, allowMissingColumns=True
        ).repartitionById(side**2, "task")
        return store(_filter_similar_pairs(partitioned, self.similarity), "links").rows


@dataclass(frozen=True)
class _ShingleFrequencies:
    """Document frequencies of the most frequent shingles."""

    n_buckets: int
    known: HashIndex
    counts: np.ndarray

    @classmethod
    def count(
        cls, docs: DataFrame, similarity: SimilarityConfig, n_shingles: int
    ) -> _ShingleFrequencies:
        """Count shingles by bucket and low four hash bytes, which is precise enough for ordering."""
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(parallelism, math.ceil(n_shingles / TASK_SHINGLES))

        def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            sets = (
                shingle_set
                for batch in slice_batches(batches)
                for shingle_set in similarity.shingle_sets(batch[0])
            )
            for shingles in joined(sets, TASK_SHINGLES // 4):
                yield pack_by_bucket(
                    hash_to_slots(shingles, n_buckets), shingles.astype(np.uint32)[None]
                )

        def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            bucket, chunks = 0, [np.zeros(0, np.uint32)]
            for batch in batches:
                bucket = batch["bucket"][0].as_py()
                chunks += (chunk[0] for chunk in unpack(batch["packed"], 1, np.uint32))
            low_bits = np.sort(np.concatenate(chunks))
            duplicates = low_bits[1:][low_bits[1:] == low_bits[:-1]]
            starts, lengths = runs(duplicates)
            is_frequent = lengths + 1 >= MIN_KNOWN_FREQUENCY
            yield {
                "name": cls._names(bucket, duplicates[starts[is_frequent]]),
                "n": lengths[is_frequent] + 1,
            }

        bucketed = map_partitions(docs.select("text"), bucket_shingles, PACKED_SCHEMA)
        shingle_counts = map_partitions(
            bucketed.repartitionById(n_buckets, "bucket"),
            count_shingles,
            "name bigint, n bigint",
        )
        table = _select_most_frequent(*store(shingle_counts, "frequencies")).toArrow()
        keys = table["name"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return cls(n_buckets, HashIndex(keys[order]), table["n"].to_numpy()[order])

    def of(self, shingles: np.ndarray) -> np.ndarray:
        query_indices, entry_indices = self.known.find(
            self._names(hash_to_slots(shingles, self.n_buckets), shingles)
        )
        frequencies = np.zeros(len(shingles), np.int64)
        frequencies[query_indices] = self.counts[entry_indices]
        return frequencies

    @staticmethod
    def _names(buckets: np.ndarray | int, shingles: np.ndarray) -> np.ndarray:
        return mix(np.uint64(buckets) << np.uint64(32) | shingles & LOW_32_MASK)


def _select_most_frequent(counts: DataFrame, n_rows: int) -> DataFrame:
    """Keep the highest log-frequency bins, up to ``MAX_KNOWN_FREQUENCIES`` shingles in total."""
    if n_rows <= MAX_KNOWN_FREQUENCIES:
        return counts
    frequency_bin = F.floor(4 * F.log2("n")).alias("level")
    for cutoff, bin_size in sorted(counts.groupBy(frequency_bin).count().collect()):
        n_rows -= bin_size
        if n_rows <= MAX_KNOWN_FREQUENCIES:
            break
    return counts.filter(frequency_bin > cutoff)


def _summarize_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        sets = list(similarity.shingle_sets(batch["text"]))
        digests = [xxhash.xxh128_digest(shingles) for shingles in sets]
        summary = {"n_shingles": list(map(len, sets)), "digest": digests}
        return {
            "doc_id": batch["doc_id"],
            **summary,
            "bitmap": bitmaps.build_bitmaps(sets),
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, bitmap array<bigint>"
    return map_slices(docs, summarize_batch, schema)


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to ``original_id``, the smallest id with the same set."""
    id_bounds = F.min("doc_id").alias("original_id"), F.max("doc_id").alias("last_id")
    duplicate_digests = store(
        sets.groupBy("digest").agg(*id_bounds).filter("original_id < last_id"), "copied"
    ).rows
    duplicates = sets.join(duplicate_digests, "digest").filter("doc_id > original_id")
    return duplicates.select("doc_id", "original_id").distinct()


def _postings(
    docs: DataFrame, similarity: SimilarityConfig, frequencies: _ShingleFrequencies
) -> DataFrame:
    """Build postings for signatures shared by several documents; ``room`` bounds the overlap."""
    broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(frequencies)

    def build_postings(batch: pa.RecordBatch) -> Columns:
        sets = list(similarity.shingle_sets(batch["text"]))
        sizes = np.array(list(map(len, sets)))
        counts = np.split(
            broadcast_frequencies.value.of(np.concatenate(sets)),
            lengths_to_offsets(sizes)[1:-1],
        )
        signatures = [
            (row, keys, n_skipped)
            for row, shingles in enumerate(sets)
            for keys, n_skipped in similarity.signatures(shingles, counts[row])
            if len(keys)
        ]
        rows, keys, n_skipped = zip(*signatures or [(0, sets[0], sizes[:0])])
        rows = np.repeat(rows, list(map(len, keys)))
        return {
            "key": np.concatenate(keys),
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "size": sizes[rows],
            "room": sizes[rows] - np.concatenate(n_skipped),
        }

    return find_duplicate_key_entries(
        docs, build_postings, "key bigint, doc_id bigint, size int, room int"
    )


def _bucket_pivots(postings: DataFrame) -> DataFrame:
    """Return each bucket's bounds and its posting with the lowest fraction of rarer shingles."""
    skipped_fraction = 1 - F.col("room") / F.col("size")
    return _aggregate_buckets(
        postings, F.min(F.struct(skipped_fraction, "doc_id", "size", "room"))
    )


def _largest_component_per_bucket(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each bucket's bounds and the ``component_id`` of its largest component."""
    n_members = F.count("*")
    sizes = components.groupBy("component_id").agg(
        n_members.alias("n"), n_members.alias("weight")
    )
    weighted_components = skew_aware_left_join(
        components, components.count(), store(sizes, "group-sizes").rows, "component_id"
    )
    largest = F.max(F.struct(F.zeroifnull("weight"), "component_id"))
    return store(
        _aggregate_buckets(_with_component_id(postings, weighted_components), largest),
        "leaders",
    ).rows


def _aggregate_buckets(postings: DataFrame, best_expr: Column) -> DataFrame:
    bounds = F.min("size").alias("least_size"), F.max("room").alias("most_room")
    buckets = postings.groupBy("key").agg(
        best_expr.alias("best"), F.count("*").alias("n"), *bounds
    )
    return buckets.select("key", "n", "least_size", "most_room", "best.*")


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's ``component_id``, defaulting to its ``doc_id`` for singletons."""
    labelled = rows.join(components, "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _unresolved_postings(
    postings: MaterializedTable, outliers: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return the unprocessed postings of buckets with outliers. All other buckets are resolved."""
    unresolved = skew_aware_left_join(
        *postings, bucket_sizes(outliers, "n_members"), "key"
    ).dropna()
    return unresolved.drop("n_probes").join(
        processed, postings.rows.columns, "left_anti"
    )


def _with_task(pairs: DataFrame, side: int) -> DataFrame:
    """Partition pairs evenly across ``side * side`` tasks while limiting text replication.

    A pair with a low-degree document is partitioned by that document, which avoids skew in star
    graphs. Pairs between two hubs (high-degree documents) use grid partitioning, so a dense cluster
    sends each text to only a few tasks.
    """
    id_cols = "left_id", "right_id"
    endpoints = pairs.select(F.explode(F.array(*id_cols)).alias("hub"))
    hubs = store(
        endpoints.groupBy("hub").count().filter(F.col("count") > side), "hubs"
    ).rows
    grid_row, grid_col = (F.pmod(F.hash(name), F.lit(side)) for name in id_cols)
    task = grid_row * side + grid_col
    for name in id_cols:
        pairs = pairs.join(hubs.toDF(name, f"{name}_partners"), name, "left")
        doc_task = F.pmod(F.hash(name), F.lit(side**2))
        task = F.when(F.col(f"{name}_partners").isNull(), doc_task).otherwise(task)
    return pairs.select(task.alias("task"), *id_cols)


def _filter_similar_pairs(
    texts_and_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sets_by_id, pair_batches = {}, []
        for batch in slice_batches(batches):
            texts = batch.filter(batch["doc_id"].is_valid())
            sets_by_id.update(
                zip(texts["doc_id"].to_pylist(), similarity.shingle_sets(texts["text"]))
            )
            pair_batches.append(
                np.array([batch[name].drop_null() for name in ("left_id", "right_id")])
            )
        for pairs in pair_batches:
            sizes = [
                _intersection_and_union_sizes(sets_by_id[a], sets_by_id[b])
                for a, b in pairs.T.tolist()
            ]
            overlap, union = np.array(sizes, np.int64).reshape(-1, 2).T
            is_similar = 100 * overlap >= similarity.threshold_percent * union
            left, right = pairs[:, is_similar]
            yield {
                "left_id": left,
                "right_id": right,
                "jaccard": (overlap / union)[is_similar],
            }

    return map_partitions(
        texts_and_pairs,
        verify_partition,
        "left_id bigint, right_id bigint, jaccard double",
    )


def _intersection_and_union_sizes(
    left: np.ndarray, right: np.ndarray
) -> tuple[int, int]:
    merged = np.sort(np.concatenate((left, right)), kind="stable")
    overlap = np.count_nonzero(merged[1:] == merged[:-1])
    return overlap, len(merged) - overlap
