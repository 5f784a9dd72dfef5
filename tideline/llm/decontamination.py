"""Benchmark contamination detection using winnowing fingerprints.

Each sliding window of words is fingerprinted by its minimum-hash k-gram. Identical windows select
the same k-gram, so joining documents and benchmark items on fingerprint yields a seed for every
shared window. Each seed is then extended word by word in both directions and counts as a match if
it spans at least a full window.

Benchmark items often share an instruction, so identical seeds are deduplicated and extended once.
Their item ids are joined back only after the hits have been aggregated per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import to_list_array, mix, concat_ranges, runs, sliding_argmin
from tideline.llm.batches import (
    Columns,
    select_id_and_text,
    map_partitions,
    slice_batches,
)
from tideline.llm.steps import store
from tideline.llm.words import ALPHANUMERIC, Words

# Size of the broadcast bitmap of benchmark fingerprints, fixed regardless of benchmark size.
# It is only a pre-filter that drops seeds that cannot match before the join.
FILTER_BITS = 1 << 27

_SEED_SCHEMA = (
    "fingerprint bigint, position int, before array<string>, onward array<string>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased. An item shorter than a window must match in full.

    Returns one row per input row: ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of
    the matched words) and ``item_ids``, with both arrays sorted. Null and empty texts have no
    words and match nothing. Rows with the same ``doc_id`` share their hits, and rows with a null
    ``doc_id`` have none. An item with a null id contributes to ``hit_words`` but not ``item_ids``.
    Processing a text takes tens of times its size in memory.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("gram_words must be between 1 and window_words")
    item_seeds = store(
        _group_seed_contexts(_extract_item_seeds(benchmark, window_words, gram_words)),
        "item-seeds",
    ).rows
    scanned_docs = store(
        _extract_document_seeds(docs, item_seeds, gram_words), "document-seeds"
    ).rows

    doc_seeds = scanned_docs.filter(F.col("fingerprint").isNotNull()).alias("doc")
    backward_length = _common_prefix_length("doc.before", "item.before")
    forward_length = _common_prefix_length("doc.onward", "item.onward")
    span = F.sequence(
        F.col("position") - F.col("back"), F.col("position") + F.col("forth") - 1
    )
    hits = (
        doc_seeds.join(item_seeds.drop("item_ids").alias("item"), "fingerprint")
        .withColumns({"back": backward_length, "forth": forward_length})
        .filter(F.col("back") + F.col("forth") >= F.col("window_words"))
        .groupBy("doc_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_set(span))).alias("hit_words"),
            F.collect_set("owners").alias("owners"),
        )
    )
    hits = store(hits, "hits").rows
    matched_items = (
        hits.select("doc_id", F.explode("owners").alias("owners"))
        .join(
            store(item_seeds.select("owners", "item_ids").distinct(), "owners").rows,
            "owners",
        )
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"))
    )
    hits = hits.drop("owners").join(matched_items, "doc_id")
    array_cols = [
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in hits.columns[1:]
    ]
    word_counts = scanned_docs.filter(F.col("fingerprint").isNull()).select(
        "doc_id", "n_words"
    )
    return word_counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", *array_cols
    )


def _group_seed_contexts(seeds: DataFrame) -> DataFrame:
    """Deduplicate seeds, collecting their ``item_ids`` and a hash of that list as ``owners``."""
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    contexts = seeds.groupBy("fingerprint", "window_words", "before", "onward").agg(
        item_ids
    )
    return contexts.withColumn("owners", F.unhex(F.sha2(F.to_json("item_ids"), 256)))


def _extract_item_seeds(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"], ALPHANUMERIC, lower=True)
            widths = np.minimum(words.counts, window_words)
            for width in np.unique(widths[widths > 0]).tolist():
                starts, fingerprints = _winnow(words, width, gram_words)
                has_width = widths[words.rows[starts]] == width
                yield {
                    "item_id": batch["item_id"].take(words.rows[starts[has_width]]),
                    "window_words": np.full(has_width.sum(), width),
                    **_build_seed_columns(
                        words,
                        starts[has_width],
                        fingerprints[has_width],
                        width,
                        gram_words,
                    ),
                }

    items = benchmark.select("item_id", F.col("text").cast("string"))
    return map_partitions(
        items,
        extract_seeds,
        f"item_id {items.dtypes[0][1]}, window_words int, {_SEED_SCHEMA}",
    )


def _extract_document_seeds(
    docs: DataFrame, item_seeds: DataFrame, gram_words: int
) -> DataFrame:
    """Emit a word-count row per document and a row per seed that passes the filter, in one scan."""
    widths = [
        row.window_words
        for row in item_seeds.select("window_words").distinct().collect()
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_filter_bitmap(item_seeds))

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"], ALPHANUMERIC, lower=True)
            nulls = pa.nulls(len(batch))
            null_seed_columns = dict.fromkeys(
                ("fingerprint", "position", "before", "onward"), nulls
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                **null_seed_columns,
            }
            for width in widths:
                starts, fingerprints = _winnow(words, width, gram_words)
                bits = fingerprints.view(np.int64) & FILTER_BITS - 1
                candidates = np.flatnonzero(bitmap.value[bits >> 6] >> (bits & 63) & 1)
                yield {
                    "doc_id": batch["doc_id"].take(words.rows[starts[candidates]]),
                    "n_words": pa.nulls(len(candidates)),
                    **_build_seed_columns(
                        words,
                        starts[candidates],
                        fingerprints[candidates],
                        width,
                        gram_words,
                    ),
                }

    return map_partitions(
        select_id_and_text(docs),
        extract_seeds,
        f"doc_id bigint, n_words bigint, {_SEED_SCHEMA}",
    )


def _build_filter_bitmap(item_seeds: DataFrame) -> np.ndarray:
    nonzero_cells = (
        item_seeds.select(
            F.col("fingerprint").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _winnow(words: Words, width: int, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and fingerprints of the k-grams selected by ``width``-word windows."""
    gram_size = min(gram_words, width)
    gram_hashes = words.grams(gram_size)
    starts = sliding_argmin(gram_hashes, width - gram_size + 1)[
        words.window_starts(width)
    ]
    starts = starts[runs(starts)[0]]
    return starts, mix(gram_hashes[starts], salt=width)


def _build_seed_columns(
    words: Words,
    starts: np.ndarray,
    fingerprints: np.ndarray,
    width: int,
    gram_words: int,
) -> Columns:
    """Pair each fingerprint with the context words any enclosing window covers, nearest first."""
    rows = words.rows[starts]
    positions = starts - words.first[rows]
    n_backward = np.minimum(positions, max(width - gram_words, 0))
    n_forward = np.minimum(words.counts[rows] - positions, width)
    return {
        "fingerprint": fingerprints,
        "position": positions,
        "before": to_list_array(
            words.strings(np.repeat(starts, n_backward) - concat_ranges(1, n_backward)),
            n_backward,
        ),
        "onward": to_list_array(
            words.strings(concat_ranges(starts, n_forward)), n_forward
        ),
    }


def _common_prefix_length(left: str, right: str) -> Column:
    matches = F.array_append(
        F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
    )
    return (F.array_position(matches, False) - 1).cast("int")
