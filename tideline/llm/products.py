"""Top-k inner product search between query vectors and the candidate vectors of a task."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike

from tideline.llm.arrays import concat_ranges, runs
from tideline.llm.batches import Columns

# Maximum number of inner products computed in one block.
MAX_PRODUCTS = 2_000_000


class TopKDenseProducts:
    """Running top ``k`` candidates per query, with ties broken by the smaller id.

    Candidates are shortlisted by matrix multiplication. Its rounding depends on the block, so the
    shortlist is rescored with a left-to-right sum, which gives a pair the same score in any block.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: ArrayLike = -np.inf,
    ):
        """Candidates that score below a query's entry in ``min_scores`` may be pruned."""
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._lengths = np.linalg.norm(queries, axis=1)
        self._longest = 0.0
        self._rough = np.full((len(queries), k), np.reshape(min_scores, (-1, 1)))
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def meet(
        self, query_rows: np.ndarray, ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Score the queries at ``query_rows`` against candidates that are new to them."""
        ids, first_indices = np.unique(ids, return_index=True)
        candidates = candidates[first_indices]
        self._longest = max(self._longest, np.linalg.norm(candidates, axis=1).max())
        step = max(MAX_PRODUCTS // len(ids), 1)
        for start in range(0, len(query_rows), step):
            rows, columns = self._shortlist(
                query_rows[start : start + step], candidates
            )
            dims = zip(self._queries.T, candidates.T)
            scores = sum(
                query_dim[rows] * cand_dim[columns] for query_dim, cand_dim in dims
            )
            self._found.append(self._leading(rows, ids[columns], scores))

    def columns(self) -> Columns:
        rows, ids, scores = self._leading(*map(np.concatenate, zip(*self._found)))
        return {"query_id": self._query_ids[rows], "vec_id": ids, "score": scores}

    def _shortlist(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        approx = self._queries[rows] @ candidates.T
        top = np.partition(np.hstack((self._rough[rows], approx)), -self._k, axis=1)[
            :, -self._k :
        ]
        self._rough[rows] = top
        thresholds = top[:, 0] - 1e-12 * self._lengths[rows] * self._longest
        positions, columns = np.nonzero(approx >= thresholds[:, None])
        return rows[positions], columns

    def _leading(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, -scores, rows))
        top_k = order[concat_ranges(0, runs(rows[order])[1]) < self._k]
        return rows[top_k], ids[top_k], scores[top_k]
