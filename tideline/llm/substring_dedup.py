"""Exact substring deduplication using super-k-mer partitioning.

The minimiser of a word window is its short n-gram with the smallest hash. Identical windows have
the same minimiser, and consecutive windows usually do too, so each such run is shuffled to the
minimiser's bucket as one packed string (a super-k-mer). Within the bucket, the windows are unpacked
and sorted by their words to find the first occurrence of each.

A first pass over just the minimisers filters out runs that would be alone in their bucket. These
cannot be duplicates, so most of the text is never sent to a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import (
    to_list_array,
    span_coverage_mask,
    list_lengths,
    owners,
    concat_ranges,
    runs,
    sliding_argmin,
)
from tideline.llm.batches import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    slice_batches,
)
from tideline.llm.steps import broadcast_if_small, store, find_duplicate_key_entries
from tideline.llm.words import Words

# A minimiser with more runs is a hot key: its windows are distributed, not sorted in one task.
MAX_BUCKET_RUNS = 256

_RUN_SCHEMA = "doc_id bigint, start int, n_windows int"


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = 20, minimiser_words: int = 6
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Words are split on ASCII
    whitespace and compared without normalization; all windows are evaluated on the original input.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open
    spans of word positions) and ``text`` (the remaining words joined by single spaces). Null text
    is treated as empty. Rows with the same ``doc_id`` are assumed to be copies of one document and
    get the same result; rows with a null id are excluded from matching and keep all their words.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError("minimiser_words must be between 1 and window_words")
    docs = select_id_and_text(docs)
    shared_runs = store(
        _runs_with_shared_minimiser(docs, window_words, minimiser_words), "shared-runs"
    ).rows
    candidates = store(
        _collect_per_document(shared_runs, "doubtful"), "doubtful-runs"
    ).rows
    packed = store(
        _pack_runs(docs.join(candidates, "doc_id"), window_words), "super-k-mers"
    ).rows

    hot_keys = (
        shared_runs.groupBy("key").count().filter(F.col("count") > MAX_BUCKET_RUNS)
    )
    hot_keys = broadcast_if_small(*store(hot_keys.select("key"), "crowded-minimisers"))
    first_occurrences = _first_occurrences_by_bucket(
        packed.join(hot_keys, "key", "left_anti"), window_words
    ).unionByName(
        _first_occurrences_by_window(
            packed.join(hot_keys, "key", "left_semi"), window_words
        )
    )
    first_occurrences = store(
        _collect_per_document(first_occurrences, "firsts"), "first-windows"
    ).rows
    annotated_docs = docs.join(candidates, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    return _remove_duplicate_spans(annotated_docs, window_words)


def _runs_with_shared_minimiser(
    docs: DataFrame, window_words: int, minimiser_words: int
) -> DataFrame:
    """Return the runs of windows that share their minimiser, ``key``, with another run."""

    def extract_runs(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        ngram_hashes = words.grams(minimiser_words)
        window_starts = words.window_starts(window_words)
        minimisers = sliding_argmin(ngram_hashes, window_words - minimiser_words + 1)[
            window_starts
        ]
        run_starts, n_windows = runs(minimisers)
        rows = words.rows[window_starts[run_starts]]
        return {
            "key": ngram_hashes[minimisers[run_starts]],
            "doc_id": batch["doc_id"].to_numpy()[rows],
            "start": window_starts[run_starts] - words.first[rows],
            "n_windows": n_windows,
        }

    return find_duplicate_key_entries(
        docs.dropna(subset="doc_id"), extract_runs, f"key bigint, {_RUN_SCHEMA}"
    )


def _collect_per_document(entries: DataFrame, name: str) -> DataFrame:
    fields = [column for column in entries.columns if column != "doc_id"]
    return entries.groupBy("doc_id").agg(F.collect_set(F.struct(*fields)).alias(name))


def _locate(
    run_lists: pa.ListArray, words: Words, window_words: int
) -> dict[str, np.ndarray]:
    """Flatten each text's in-bounds runs, adding their ``row`` and first word index, ``at``."""
    flat_runs = run_lists.flatten()
    run_fields = {
        field.name: flat_runs.field(field.name).to_numpy() for field in flat_runs.type
    }
    rows = owners(list_lengths(run_lists))
    run_fields |= {"row": rows, "at": words.first[rows] + run_fields["start"]}
    in_bounds = (
        run_fields["start"] + run_fields["n_windows"] + window_words - 1
        <= words.counts[rows]
    )
    return {name: values[in_bounds] for name, values in run_fields.items()}


def _pack_runs(docs: DataFrame, window_words: int) -> DataFrame:
    def pack_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        run_fields = _locate(batch["doubtful"], words, window_words)
        lengths = run_fields["n_windows"] + window_words - 1
        packed = words.phrases(concat_ranges(run_fields["at"], lengths), lengths)
        return {
            **run_fields,
            "doc_id": batch["doc_id"].take(run_fields["row"]),
            "packed": packed,
        }

    return map_slices(docs, pack_batch, f"key bigint, {_RUN_SCHEMA}, packed string")


def _first_occurrences_by_bucket(packed: DataFrame, window_words: int) -> DataFrame:
    """Find runs of first-occurrence windows by sorting the windows in each bucket."""

    def find_first_occurrences(buckets: pa.RecordBatch) -> Columns:
        words = Words.split(buckets["packed"])
        word_ids = (
            words.strings(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        starts = words.window_starts(window_words)
        windows = sliding_window_view(word_ids, window_words)[starts]
        _, earliest = np.unique(
            windows.view(f"V{windows[0].nbytes}").ravel(), return_index=True
        )
        earliest = starts[np.sort(earliest)]
        rows = words.rows[earliest]
        run_starts, n_windows = runs(earliest - np.arange(len(earliest)), rows)
        rows = rows[run_starts]
        return {
            "doc_id": buckets["doc_id"].take(rows),
            "start": buckets["start"].to_numpy()[rows]
            + earliest[run_starts]
            - words.first[rows],
            "n_windows": n_windows,
        }

    sorted_runs = packed.repartition("key").sortWithinPartitions(
        "key", "doc_id", "start"
    )
    return map_partitions(
        sorted_runs,
        lambda batches: map(find_first_occurrences, _rebatch_by_key(batches)),
        _RUN_SCHEMA,
    )


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no key is split across batches."""
    pending = []
    for batch in slice_batches(batches):
        batch = pa.concat_batches([*pending, batch])
        n_complete = pc.index(batch["key"], batch["key"][-1]).as_py()
        pending = [batch.slice(n_complete)]
        if n_complete:
            yield batch.slice(0, n_complete)
    yield from pending


def _first_occurrences_by_window(packed: DataFrame, window_words: int) -> DataFrame:
    """Find first occurrences for hot minimisers: deduplicate the runs, then group by window."""
    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    offsets = F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1)).alias("shift")
    return (
        packed.groupBy("packed", "n_windows")
        .agg(earliest)
        .select("earliest.*", F.split("packed", " ").alias("words"), offsets)
        .withColumn("start", F.col("start") + F.col("shift"))
        .groupBy(F.array_join(F.slice("words", F.col("shift") + 1, window_words), " "))
        .agg(earliest)
        .select("earliest.*", F.lit(1).alias("n_windows"))
    )


def _remove_duplicate_spans(annotated_docs: DataFrame, window_words: int) -> DataFrame:
    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])

        def mark_window_starts(name: str) -> np.ndarray:
            run_fields = _locate(batch[name], words, window_words)
            return span_coverage_mask(
                len(words), run_fields["at"], run_fields["at"] + run_fields["n_windows"]
            )

        duplicate_starts = np.flatnonzero(
            mark_window_starts("doubtful") & ~mark_window_starts("firsts")
        )
        is_removed = span_coverage_mask(
            len(words), duplicate_starts, duplicate_starts + window_words
        )
        removed = np.flatnonzero(is_removed)
        rows = words.rows[removed]
        n_removed = np.bincount(rows, minlength=len(batch))
        run_starts, lengths = runs(removed - np.arange(len(removed)), rows)
        span_starts = removed[run_starts] - words.first[rows[run_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts, span_starts + lengths], ["start", "end"]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": to_list_array(
                spans, np.bincount(rows[run_starts], minlength=len(batch))
            ),
            "text": words.phrases(
                np.flatnonzero(~is_removed), words.counts - n_removed
            ),
        }

    schema = (
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>, text string"
    )
    return map_slices(annotated_docs, deduplicate_batch, schema)
