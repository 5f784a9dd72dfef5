"""Shingle sets and token-combination signatures for prefix filtering.

Shingles are sorted by ascending frequency and grouped into frequency classes. A set is indexed by
single shingles from the rarest class, pairs from the next class, triples from the one after, and
so on. To limit their number, combinations are formed only within cells (hash partitions of a class).

If the prefix has n shingles in a cell, a candidate that shares none of their k-combinations is
missing at least n - k + 1 of them. The prefix is extended until the total number of misses exceeds
what the similarity threshold allows, so two similar sets always share a signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tideline.llm.arrays import combine, distinct, mix, concat_ranges, runs
from tideline.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and indexing settings for matching texts by their shingle sets.

    ``combine_from`` holds the minimum document frequencies at which a shingle is indexed in pairs,
    triples and so on. It affects the number of candidates but never the final matches. Cells grow
    as the threshold decreases, so below about 50% it is better to stop at pairs.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    combine_from: tuple[int, ...] = (64, 65_536)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold_percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be within 1 to 100"
            )
        if not self.combine_from or sorted(self.combine_from) != list(
            self.combine_from
        ):
            raise ValueError(
                "combine_from must hold one or more frequencies in ascending order"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A non-empty text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = Words.split(texts, lower=True)
        ngrams = words.grams(self.shingle_words)
        for start, end in pairwise(words.first.tolist()):
            if end - start >= self.shingle_words:
                yield distinct(ngrams[start : end - self.shingle_words + 1])
            elif end > start:
                yield combine(words.hashes[start:end, None], salt=end - start)
            else:
                yield ngrams[:0]

    def signatures(
        self, shingles: np.ndarray, frequencies: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a set's signatures and their miss counts.

        The miss count is the minimum number of shingles that a candidate is missing if that
        signature is the first one the two sets share.
        """
        size = len(shingles)
        miss_cutoff = size - self._least_overlap(size) + 1
        order = np.argsort(frequencies, kind="stable")
        n_single = min(
            np.count_nonzero(frequencies < self.combine_from[0]), miss_cutoff
        )
        yield shingles[order[:n_single]], np.arange(n_single)
        if n_single == miss_cutoff:
            return
        frequent = shingles[order[n_single:]]
        arities = 1 + np.searchsorted(
            self.combine_from, frequencies[order[n_single:]], "right"
        )
        for n_cells in self._cell_counts(size):
            if n_cells:
                yield from _shingle_combinations(
                    frequent, arities, n_cells, n_single, miss_cutoff
                )
            else:
                yield frequent[: miss_cutoff - n_single], np.arange(
                    n_single, miss_cutoff
                )

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.threshold_percent // 100)

    def _cells(self, size: int) -> int:
        """Return the largest power-of-two cell count at which the prefix always fits, or 0."""
        unused_per_cell = sum(range(len(self.combine_from) + 1))
        max_cells = max(self._least_overlap(size) - 1, 0) // unused_per_cell
        return 1 << max_cells.bit_length() >> 1

    def _cell_counts(self, size: int) -> Iterator[int]:
        """Yield each cell count to index, since a pair is matched at the smaller set's count."""
        n_cells = self._cells(self._least_overlap(size))
        while n_cells <= self._cells(size):
            yield n_cells
            n_cells = 2 * n_cells or 1


def _shingle_combinations(
    shingles: np.ndarray,
    arities: np.ndarray,
    n_cells: int,
    initial_misses: int,
    miss_cutoff: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    cells = arities * n_cells + (shingles % np.uint64(n_cells)).astype(np.int64)
    cell_order = np.argsort(cells, kind="stable")
    rank_in_cell = concat_ranges(0, runs(cells[cell_order])[1])
    completes_combination = np.empty(len(shingles), bool)
    completes_combination[cell_order] = rank_in_cell >= arities[cell_order] - 1
    misses = (
        initial_misses + np.cumsum(completes_combination) - completes_combination
    )[cell_order]
    shingles = shingles[cell_order]
    arities = arities[cell_order]
    for arity in np.unique(arities):
        last_idx = idx = np.flatnonzero((arities == arity) & (misses < miss_cutoff))
        sums = shingles[last_idx]
        for _ in range(arity - 1):
            n_choices = rank_in_cell[idx]
            last_idx = np.repeat(last_idx, n_choices)
            idx = concat_ranges(idx - n_choices, n_choices)
            sums = np.repeat(sums, n_choices) + shingles[idx]
        yield mix(sums, salt=n_cells), misses[last_idx]
