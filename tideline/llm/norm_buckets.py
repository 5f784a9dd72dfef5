"""Exact top-k inner product search over sparse, non-negative integer vectors within one task.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Vectors are processed in descending norm
order, in buckets of similar norm. Each query has a threshold: the minimum score for a result.

1. By Cauchy-Schwarz, a query skips a bucket if its norm times the bucket's maximum norm is below
   the threshold.
2. Within a bucket, partial products are computed over the query's most promising coordinates. The
   remainder is bounded using the bucket's per-coordinate maxima and the vector norms.
3. Candidates that can still reach the threshold are scored exactly in integer arithmetic, and the
   results raise the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tideline.llm.arrays import (
    lengths_to_offsets,
    owners,
    chunk_by_size,
    concat_ranges,
    runs,
)

# Maximum ratio of the largest to the smallest norm in a bucket.
BUCKET_RATIO = 1.25

# Maximum fraction of the threshold that may come from coordinates that are bounded, not computed.
BOUNDED_FRACTION = 0.25

# Covers floating-point rounding error in the bounds, so no valid result is pruned.
ROUNDING_MARGIN = 1 + 1e-6

# Approximate number of products held in memory at once.
PRODUCTS_PER_BLOCK = 1 << 19


@dataclass(frozen=True, eq=False)
class SparseVectors:
    """Vectors in a CSR-style layout: vector ``i`` has ``sizes[i]`` entries sorted by coordinate."""

    sizes: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row (vector) index of each entry."""
        return owners(self.sizes)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt(self.sums(self.values.astype(float) ** 2))

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by vector, in floating point."""
        return np.bincount(self.rows, entry_values, len(self))

    def take(self, indices: np.ndarray) -> SparseVectors:
        entries = concat_ranges(self.offsets[indices], self.sizes[indices])
        return SparseVectors(
            self.sizes[indices], self.coordinates[entries], self.values[entries]
        )

    def keeping(self, mask: np.ndarray) -> SparseVectors:
        """Return the same vectors with only the entries selected by ``mask``."""
        sizes = np.bincount(self.rows[mask], minlength=len(self))
        return SparseVectors(sizes, self.coordinates[mask], self.values[mask])

    def transposed(self, n_coordinates: int) -> SparseVectors:
        """Return the transpose: an inverted index from each coordinate to its vectors."""
        order = np.argsort(self.coordinates, kind="stable")
        sizes = np.bincount(self.coordinates, minlength=n_coordinates)
        return SparseVectors(sizes, self.rows[order], self.values[order])


class TopKSparseProducts:
    """Running top ``k`` inner products that reach each query's minimum; ties go to the smaller id.

    Attributes:
        best: array with three rows: query indices, vector ids and inner products.
        n_bounded: number of (query, vector) pairs that passed bucket-level pruning.
        n_scored: number of those pairs that also passed coordinate-level pruning.
    """

    def __init__(
        self, queries: SparseVectors, n_coordinates: int, k: int, min_scores: np.ndarray
    ):
        self._queries = queries
        self._n_coordinates = n_coordinates
        self._k = k
        self._thresholds = min_scores.copy()
        self.best = np.empty((3, 0), np.int64)
        self.n_bounded = self.n_scored = 0

    def search(self, ids: np.ndarray, vectors: SparseVectors) -> None:
        """Update the top ``k`` with non-zero vectors, in any order; descending norm is fastest."""
        for start, size in zip(*runs(np.log(vectors.norms) // np.log(BUCKET_RATIO))):
            max_norm = vectors.norms[start : start + size].max()
            active_idx = np.flatnonzero(
                self._queries.norms * max_norm * ROUNDING_MARGIN >= self._thresholds
            )
            if len(active_idx):
                self.n_bounded += len(active_idx) * size
                bucket = vectors.take(np.arange(start, start + size))
                results = [
                    self._leaders(np.stack((query_idx, ids[start + rows], scores)))
                    for candidates in self._survivors(active_idx, bucket)
                    for query_idx, rows, scores in self._scored(*candidates, bucket)
                ]
                self.best = self._leaders(np.hstack((self.best, *results)))

    def _survivors(
        self, active_idx: np.ndarray, bucket: SparseVectors
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, row) pairs whose upper bound reaches the query's threshold."""
        queries = self._queries.take(active_idx)
        postings = bucket.transposed(self._n_coordinates)
        max_values = np.zeros(self._n_coordinates, np.int64)
        np.maximum.at(max_values, bucket.coordinates, bucket.values)
        bounds = queries.values * max_values[queries.coordinates].astype(float)
        is_tail = _select_within_budget(
            queries, bounds, BOUNDED_FRACTION * self._thresholds[active_idx]
        )
        focus = queries.keeping(~is_tail)
        tail_sums = queries.sums(bounds * is_tail)
        tail_norms = queries.keeping(is_tail).norms

        costs = len(bucket) + focus.sums(postings.sizes[focus.coordinates]).astype(
            np.int64
        )
        for chunk in chunk_by_size(costs, PRODUCTS_PER_BLOCK):
            partial_scores = _dot_product_matrix(
                focus.take(np.arange(chunk.start, chunk.stop)), postings, len(bucket)
            )
            tail_bounds = np.minimum(
                tail_sums[chunk, None], tail_norms[chunk, None] * bucket.norms
            )
            cutoffs = self._thresholds[active_idx[chunk]]
            if len(bucket) > self._k:
                cutoffs = np.maximum(
                    cutoffs, np.partition(partial_scores, -self._k)[:, -self._k]
                )
            local_idx, rows = np.nonzero(
                (partial_scores + tail_bounds) * ROUNDING_MARGIN >= cutoffs[:, None]
            )
            yield active_idx[chunk][local_idx], rows

    def _scored(
        self, query_idx: np.ndarray, rows: np.ndarray, bucket: SparseVectors
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the candidate pairs with their exact inner products."""
        self.n_scored += len(rows)
        keys = bucket.rows * self._n_coordinates + bucket.coordinates
        for chunk in chunk_by_size(self._queries.sizes[query_idx], PRODUCTS_PER_BLOCK):
            queries = self._queries.take(query_idx[chunk])
            lookup_keys = (
                rows[chunk][queries.rows] * self._n_coordinates + queries.coordinates
            )
            positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            products = (
                queries.values
                * bucket.values[positions]
                * (keys[positions] == lookup_keys)
            )
            yield query_idx[chunk], rows[chunk], np.add.reduceat(
                products, queries.offsets[:-1]
            )

    def _leaders(self, scored: np.ndarray) -> np.ndarray:
        """Keep the top ``k`` per query and raise its threshold to the ``k``-th best score."""
        query_idx, ids, scores = scored = scored[
            :, scored[2] >= self._thresholds[scored[0]]
        ]
        scored = scored[:, np.lexsort((ids, -scores, query_idx))]
        ranks = concat_ranges(1, runs(scored[0])[1])
        queries_with_k, _, kth_scores = scored[:, ranks == self._k]
        self._thresholds[queries_with_k] = kth_scores
        return scored[:, ranks <= self._k]


def _select_within_budget(
    vectors: SparseVectors, costs: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Return a mask of each vector's lowest-cost entries whose total fits within its budget."""
    order = np.lexsort((costs, vectors.rows))
    cum_costs = np.append(0, np.cumsum(costs[order]))
    mask = np.empty(len(costs), bool)
    mask[order] = (
        cum_costs[1:] <= (cum_costs[vectors.offsets[:-1]] + budgets)[vectors.rows]
    )
    return mask


def _dot_product_matrix(
    queries: SparseVectors, postings: SparseVectors, n_vectors: int
) -> np.ndarray:
    """Return the matrix of dot products between ``queries`` and the vectors in ``postings``."""
    hits = postings.take(queries.coordinates)
    flat_idx = queries.rows[hits.rows] * n_vectors + hits.coordinates
    products = np.bincount(
        flat_idx, queries.values[hits.rows] * hits.values, len(queries) * n_vectors
    )
    return products.reshape(len(queries), n_vectors)
