"""Exact BM25 search over a full corpus for a table of queries.

A document's *impact vector* holds each term's score contribution, so its score is the inner product
with a query's term counts. Spark computes corpus statistics, sorts each partition's vectors by norm
and merges the per-partition top k; :mod:`tideline.llm.norm_buckets` searches one partition.
Neither texts nor vectors are shuffled, so frequent terms and duplicate documents do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.times import LONG_MAX, floor_div, long
from tideline.llm.arrays import to_list_array, list_lengths
from tideline.llm.batches import (
    SLICE_BYTES,
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    slice_batches,
)
from tideline.llm.norm_buckets import SparseVectors, TopKSparseProducts
from tideline.llm.steps import store
from tideline.llm.words import ALPHANUMERIC, Words
from tideline.operators.running import running_sum, with_running_aggregates

# Queries are broadcast in blocks that exceed this size by less than one query.
QUERY_BLOCK_BYTES = 8 * 2**20
_BYTES_PER_RESULT = 24

# A pilot sample of 1 in PILOT_STRIDE documents is searched first to set initial score thresholds
# for the rest. Tasks then emit about PILOT_STRIDE * k candidates per query in total, regardless of
# the number of tasks.
PILOT_STRIDE = 16

# Fixed-point scales: term weights are in thousandths and saturated term counts in millionths.
_WEIGHT_SCALE = 1_000
_COUNT_SCALE = 1_000_000


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties are deterministic across machines.

    Attributes:
        k1_tenths: term frequency saturation parameter, in tenths. Higher values saturate slower.
        b_percent: strength of document length normalization, as a percentage.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must be a percentage: {self}"
            )

    def weight(self, n_docs: int, doc_freq: int) -> int:
        return math.floor(
            _WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        )

    def saturated(
        self, counts: SparseVectors, lengths: list[int], n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Apply BM25 saturation and document length normalization to the term counts."""
        b = self.b_percent
        length_norm = np.array(
            [100 - b + b * n * n_docs // n_terms for n in lengths], np.int64
        )
        scaled = 1000 * counts.values
        return (
            _COUNT_SCALE
            * scaled
            // (scaled + self.k1_tenths * length_norm[counts.rows])
        )


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased, and every occurrence of a query term counts. Only positive
    scores are returned, and ties are broken by ascending ``doc_id``.

    Texts that are null or have no terms never match and are excluded from the statistics; empty
    input returns no rows. ``docs`` is not deduplicated, so a duplicate row can be returned twice.
    Documents with a null id count in the statistics but are not returned. Query rows are
    deduplicated, and different texts with the same id, including null, are ranked separately.
    Memory use is about 30 times the text size. The corpus is scanned once per query block.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = queries.select("item_id", F.col("text").cast("string"))
    placeholders = {"rank": F.lit(0), "doc_id": long(0), "score": long(0)}
    empty_df = queries.select("item_id").withColumns(placeholders).limit(0)
    blocks = (
        _QueryBlockSearch(docs, block, queries.dtypes[0][1], k)
        for block in _split_query_blocks(queries, k)
    )
    results = (block.search(scoring).select(empty_df.columns) for block in blocks)
    return reduce(DataFrame.unionByName, results, empty_df)


def _split_query_blocks(queries: DataFrame, k: int) -> Iterator[pa.Table]:
    """Split the distinct queries into blocks by the cumulative size of ids, texts and results."""
    distinct_queries, n_queries = store(
        queries.dropna(subset="text").distinct(), "queries"
    )
    query_bytes = F.octet_length(
        F.concat_ws("", F.col("item_id").cast("string"), "text")
    )
    aggregates = {"before": running_sum(query_bytes + long(k * _BYTES_PER_RESULT))}
    query_df = with_running_aggregates(
        distinct_queries, [F.xxhash64("item_id", "text")], aggregates, n_rows=n_queries
    )
    block = floor_div(F.zeroifnull("before"), QUERY_BLOCK_BYTES).alias("block")
    query_df = store(query_df.select("item_id", "text", block), "query-blocks").rows
    for (block_id,) in query_df.select("block").distinct().collect():
        yield query_df.filter(F.col("block") == block_id).toArrow()


class _QueryBlockSearch:
    """Searches the corpus for one block of queries, whose terms define the vector dimensions."""

    def __init__(self, docs: DataFrame, block: pa.Table, id_type: str, k: int):
        self._docs = select_id_and_text(docs)
        self._id_type = id_type
        self._k = k
        self._broadcast = docs.sparkSession.sparkContext.broadcast
        self._ids = block["item_id"].combine_chunks()
        terms = Words.split(block["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        self._vocabulary = terms.strings(np.arange(len(terms))).unique()
        self._queries = _term_counts(terms, self._vocabulary)

    def search(self, scoring: Bm25) -> DataFrame:
        counts = store(self._counted_documents(), "term-counts").rows
        stats = self._statistics(counts, scoring)
        candidates = counts.dropna(subset="doc_id")
        in_pilot = F.pmod(F.xxhash64("doc_id"), F.lit(PILOT_STRIDE)) == 0

        min_scores = np.ones(len(self._queries), np.int64)
        pilot_hits = self._best(
            self._impacts(candidates.filter(in_pilot), stats), min_scores
        )
        pilot_hits = store(self._ranked(pilot_hits), "pilot-results").rows
        kth_hits = (
            pilot_hits.filter(F.col("rank") == self._k)
            .select("query", "score")
            .toArrow()
        )
        min_scores = min_scores.copy()
        min_scores[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()

        remaining_hits = self._best(
            self._impacts(candidates.filter(~in_pilot), stats), min_scores
        )
        return store(
            self._ranked(remaining_hits.unionByName(pilot_hits.drop("rank"))), "results"
        ).rows

    def _counted_documents(self) -> DataFrame:
        """Compute each document's length and its term counts over the block's vocabulary."""
        vocabulary = self._broadcast(self._vocabulary)

        def count_terms(batch: pa.RecordBatch) -> Columns:
            terms = Words.split(batch["text"], ALPHANUMERIC, lower=True)
            counts = _vectors_to_columns(_term_counts(terms, vocabulary.value))
            return {"doc_id": batch["doc_id"], "length": terms.counts, **counts}

        schema = "doc_id bigint, length bigint, terms array<int>, values array<int>"
        return map_slices(self._docs, count_terms, schema).filter(F.col("length") > 0)

    def _statistics(self, counts: DataFrame, scoring: Bm25) -> _CorpusStats:
        n_docs, n_terms = counts.agg(F.count("*"), F.sum("length")).first()
        doc_counts = (
            counts.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(self._vocabulary), np.int64)
        doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
        weights = np.array(
            [scoring.weight(n_docs, n) for n in doc_freqs.tolist()], np.int64
        )
        query_weights = self._queries.sums(
            self._queries.values * weights[self._queries.coordinates]
        )
        if query_weights.max() * _COUNT_SCALE > LONG_MAX:
            raise OverflowError(
                "a query is so long that its scores may not fit 64 bits"
            )
        return _CorpusStats(scoring, n_docs, n_terms, weights)

    def _impacts(self, counts: DataFrame, stats: _CorpusStats) -> DataFrame:
        """Compute the non-zero impact vectors, sorted by descending norm within each partition."""
        broadcast_stats = self._broadcast(stats)

        def compute_impacts(batch: pa.RecordBatch) -> Columns:
            impacts = broadcast_stats.value.impacts(
                _batch_to_vectors(batch), batch["length"].to_pylist()
            )
            return {
                "doc_id": batch["doc_id"],
                "norm": impacts.norms,
                **_vectors_to_columns(impacts),
            }

        schema = "doc_id bigint, norm double, terms array<int>, values array<bigint>"
        vectors = map_slices(counts, compute_impacts, schema).filter(F.col("norm") > 0)
        return vectors.sortWithinPartitions(F.desc("norm")).drop("norm")

    def _best(self, impacts: DataFrame, min_scores: np.ndarray) -> DataFrame:
        """Return each partition's top k documents per query that meet the query's minimum score."""
        broadcast_args = self._broadcast(
            (self._ids, self._queries, len(self._vocabulary), self._k, min_scores)
        )

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            item_ids, *search_args = broadcast_args.value
            top_k = TopKSparseProducts(*search_args)
            for batch in slice_batches(batches, 4 * SLICE_BYTES):
                top_k.search(batch["doc_id"].to_numpy(), _batch_to_vectors(batch))
            query_indices, doc_ids, scores = top_k.best
            hits = {"query": query_indices, "doc_id": doc_ids, "score": scores}
            yield {"item_id": item_ids.take(query_indices), **hits}

        schema = f"item_id {self._id_type}, query bigint, doc_id bigint, score bigint"
        return map_partitions(impacts, search_partition, schema)

    def _ranked(self, hits: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= self._k)


@dataclass(frozen=True, eq=False)
class _CorpusStats:
    """Corpus statistics needed for scoring: the corpus size and an IDF weight per query term."""

    scoring: Bm25
    n_docs: int
    n_terms: int
    weights: np.ndarray

    def impacts(self, counts: SparseVectors, lengths: list[int]) -> SparseVectors:
        saturated = self.scoring.saturated(counts, lengths, self.n_docs, self.n_terms)
        impacts = self.weights[counts.coordinates] * saturated
        return SparseVectors(counts.sizes, counts.coordinates, impacts)


def _term_counts(terms: Words, vocabulary: pa.Array) -> SparseVectors:
    """Count the occurrences of each vocabulary term per text. Terms are compared as strings."""
    term_ids = (
        pc.index_in(terms.strings(np.arange(len(terms))), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(term_ids >= 0)
    packed_keys, counts = np.unique(
        terms.rows[matched] << 32 | term_ids[matched], return_counts=True
    )
    sizes = np.bincount(packed_keys >> 32, minlength=len(terms.counts))
    return SparseVectors(sizes, packed_keys & 0xFFFFFFFF, counts)


def _vectors_to_columns(vectors: SparseVectors) -> Columns:
    entries = {"terms": vectors.coordinates, "values": vectors.values}
    return {
        name: to_list_array(column, vectors.sizes) for name, column in entries.items()
    }


def _batch_to_vectors(batch: pa.RecordBatch) -> SparseVectors:
    terms, values = (batch[name].flatten().to_numpy() for name in ("terms", "values"))
    return SparseVectors(list_lengths(batch["terms"]), terms, values.astype(np.int64))
