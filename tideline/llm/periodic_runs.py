"""Find and collapse periodic runs (tandem repeats): consecutive repetitions of a word sequence.

A *maximal pair* is two occurrences of a phrase that differ in both their preceding and following
words. If they are ``period`` words apart and overlap, they form a run that cannot be extended. Runs
can therefore be derived from nearby maximal pairs without scanning the text.

The pairs come from a bottom-up traversal of the LCP interval tree of the text's suffix array.
Suffixes from different children of an interval diverge right after its common prefix. Each interval
groups its suffixes by preceding word (their class), and only different classes are paired.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import to_list_array, span_coverage_mask
from tideline.llm.batches import Columns, select_id_and_text, map_slices
from tideline.llm.suffixes import SuffixArray
from tideline.llm.words import Words

_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
)

# Sorted positions of an interval's suffixes, keyed by preceding word.
ClassLists = dict[int, list[int]]


@dataclass(frozen=True)
class RunLimits:
    """A run must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError(f"min_repeats must be at least 2, not {self.min_repeats}")

    @property
    def min_depth(self) -> int:
        """The minimum phrase length (run length minus period) for a maximal pair to form a run."""
        length = max(self.min_words, self.min_repeats)
        return length - length // self.min_repeats

    def max_period(self, depth: int) -> int:
        """Return the largest period allowed for a maximal pair of ``depth`` words."""
        return depth // (self.min_repeats - 1)


def collapse_runs(docs: DataFrame, limits: RunLimits = RunLimits()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the collapsed ``text`` per row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists the
    ``start``, ``length`` and smallest ``period`` of every maximal run, sorted by start and period;
    runs may overlap and nest. A word is dropped if it falls within any run after that run's first
    period. The remaining words are joined with single spaces.

    Null or blank text has no runs and becomes an empty string. Rows are processed independently,
    regardless of id, with no shuffle. Memory usage is about 250 bytes per word.
    """

    def collapse_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        doc_idx, starts, lengths, periods = find_runs(words, limits)
        offsets = words.first[doc_idx] + starts
        kept_idx = np.flatnonzero(
            ~span_coverage_mask(len(words), offsets + periods, offsets + lengths)
        )
        n_kept = np.diff(np.searchsorted(kept_idx, words.first))
        runs = pa.record_batch({"start": starts, "length": lengths, "period": periods})
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_dropped": words.counts - n_kept,
            "runs": to_list_array(
                runs.to_struct_array(), np.bincount(doc_idx, minlength=len(batch))
            ),
            "text": words.phrases(kept_idx, n_kept),
        }

    return map_slices(select_id_and_text(docs), collapse_batch, _SCHEMA)


def most_repetitive_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact ``length / period``, or null if there is none."""

    def max_by_repeats(acc: Column, run: Column) -> Column:
        return F.when(run.length * acc.period > acc.length * run.period, run).otherwise(
            acc
        )

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def find_runs(words: Words, limits: RunLimits) -> tuple[np.ndarray, ...]:
    """Return each run's doc index, start, length and period, sorted by doc, start and period."""
    suffixes = SuffixArray(words)
    left_words = np.roll(suffixes.symbols, 1)
    leaves = _left_diverse_suffixes(suffixes, left_words, limits.min_depth)
    depths = suffixes.common_prefixes(leaves[:-1], leaves[1:])

    # Keep the first period per span: its multiples come from shallower intervals, visited later.
    periods: dict[tuple[int, int], int] = {}
    for start, period, depth in _find_nearby_maximal_pairs(
        leaves, depths, left_words.data, limits
    ):
        if period + depth >= limits.min_words:
            periods.setdefault((start, period + depth), period)

    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    starts, min_periods, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    doc_idx = np.searchsorted(suffixes.origins, starts, "right") - 1
    return doc_idx, starts - suffixes.origins[doc_idx], lengths, min_periods


def _left_diverse_suffixes(
    suffixes: SuffixArray, left_words: np.ndarray, min_depth: int
) -> np.ndarray:
    """Return the sorted suffixes of subtrees at least ``min_depth`` deep with multiple classes.

    Single-class subtrees contain no maximal pair. Skipping them prunes every suffix of a repeated
    passage except the one starting at its first word.
    """
    starts, sizes = suffixes.groups(min_depth)
    classes = left_words[suffixes.order]
    is_diverse = np.minimum.reduceat(classes, starts) != np.maximum.reduceat(
        classes, starts
    )
    return suffixes.order[np.repeat(is_diverse, sizes)]


def _find_nearby_maximal_pairs(
    leaves: np.ndarray, depths: np.ndarray, left_words: Sequence[int], limits: RunLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, distance and length of nearby maximal pairs, in post-order.

    ``depths`` holds the LCP lengths of adjacent leaves. Small-to-large merging ensures that each
    suffix is moved O(log n) times.
    """
    stack: list[tuple[int, int, ClassLists]] = []
    for leaf, next_depth in zip(leaves.tolist(), [*depths.tolist(), 0]):
        size, lists = 1, {left_words[leaf]: [leaf]}
        while stack and stack[-1][0] >= next_depth:
            depth, sibling_size, sibling = stack.pop()
            smaller, lists = (
                (lists, sibling) if size <= sibling_size else (sibling, lists)
            )
            for pos_a, pos_b in _find_nearby_pairs(
                smaller, lists, left_words, limits.max_period(depth)
            ):
                yield min(pos_a, pos_b), abs(pos_a - pos_b), depth
            for word, positions in smaller.items():
                for position in positions:
                    insort(lists.setdefault(word, []), position)
            size += sibling_size
        if next_depth >= limits.min_depth:
            stack.append((next_depth, size, lists))


def _find_nearby_pairs(
    smaller: ClassLists, larger: ClassLists, left_words: Sequence[int], reach: int
) -> Iterator[tuple[int, int]]:
    """Yield position pairs, one from each side, of different classes and at most ``reach`` apart.

    Only the nearest position per list and direction is used, since the next is a multiple of the
    period away. A phrase with many distinct preceding words has many lists, so in that case only
    the lists for words within ``reach`` are checked.
    """
    for word, positions in smaller.items():
        for position in positions:
            nearby = left_words[max(position - reach, 0) : position + reach + 1]
            for other_word in (
                larger if len(larger) <= len(nearby) else larger.keys() & nearby
            ):
                if other_word != word:
                    candidates = larger[other_word]
                    insert_idx = bisect_left(candidates, position)
                    for candidate in candidates[
                        max(insert_idx - 1, 0) : insert_idx + 1
                    ]:
                        if abs(candidate - position) <= reach:
                            yield position, candidate
