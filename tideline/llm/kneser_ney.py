"""An interpolated modified Kneser-Ney language model, trained in Spark and memory-mapped.

N-grams are counted in a chain of shuffles from the highest order down. Each task writes its shard
of the n-grams as sorted hash arrays. It then emits their suffixes, which aggregate to continuation
counts (numbers of distinct predecessors), and their context totals. Records are pre-aggregated
and partitioned by their own hash, so frequent words and contexts do not cause skew.

All records needed to predict a word share the preceding word. A large corpus is therefore counted
in several passes, partitioned by that word, with one pass's shuffle files on disk at a time. Passes
start large and shrink as the model uses more disk space, which reduces the number of corpus scans.

A model of a few gigabytes is memory-mapped in full by every worker. For larger models, n-gram
lookups are shuffled to the tasks that map their shards; see :mod:`tideline.llm.routed_lookups`.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import (
    combine,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    sort_hashes,
)
from tideline.llm.batches import (
    SLICE_BYTES,
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    slice_batches,
)
from tideline.llm.hash_arrays import (
    MAX_MAPPED_FILES,
    ShardedHashTable,
    supports_memory_map,
)
from tideline.llm.packed import PACKED_SCHEMA, joined, pack_by_bucket, unpack
from tideline.llm.routed_lookups import LookupFn, map_with_lookups
from tideline.llm.steps import shuffle_cleanup, store
from tideline.llm.words import Words
from tideline.runtime.files import NewFolder, SharedPath
from tideline.runtime.scratch import new_scratch_path, scratch_scope

# Bytes of training text per pass and per task. These affect job sizing, not the fitted model.
PASS_BYTES = 32 << 20
SHARD_BYTES = 8 << 20

# More shards mean fewer repeated words per message and therefore worse compression.
# With this many passes, even an incompressible shuffle stays smaller than the final model.
MAX_PASSES = 8

# Size of each pass, in words, as a fraction of the previous pass.
PASS_SHRINKAGE = 0.8

# Number of records a task buffers before aggregating them.
AGGREGATION_BATCH_SIZE = 500_000

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

_START, _END = mix(np.arange(2), salt=1)

# An n-gram record holds its word hashes, its Kneser-Ney count and its raw count. A context record
# holds its hash, its successors' total count, and the number of successors with count 1, 2 and 3+.
_N_GRAM_COUNTS = 2
_N_CONTEXT_COUNTS = 4
_MESSAGE_SCHEMA = f"{PACKED_SCHEMA}, is_context boolean"

# Written last, so its presence marks the model as complete.
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class _ModelLayout:
    """Storage layout of a model's tables."""

    folder: str
    order: int
    n_passes: int
    n_shards: int
    # Models whose metadata omits this field were fitted with this value.
    shrinkage: float = 0.75

    def grams(self, length: int) -> ShardedHashTable:
        n_fields = _N_GRAM_COUNTS if length == 1 else 1
        return ShardedHashTable(
            f"{self.folder}/grams-{length}", self.n_shards, n_fields, length == 1
        )

    def contexts(self, length: int) -> ShardedHashTable:
        return ShardedHashTable(
            f"{self.folder}/contexts-{length}", self.n_shards, _N_CONTEXT_COUNTS
        )

    def tables(self) -> list[ShardedHashTable]:
        lengths = range(1, self.order + 1)
        return [*map(self.grams, lengths), *map(self.contexts, lengths[:-1])]

    def fits_every_worker(self) -> bool:
        n_files = self.n_shards * (1 + self.n_passes * (len(self.tables()) - 1))
        return n_files <= MAX_MAPPED_FILES and supports_memory_map(self.folder)

    def pass_of(self, previous_words: np.ndarray) -> np.ndarray:
        pass_ids = np.zeros(len(previous_words), np.uint8)
        for boundary in np.cumsum(_pass_fractions(self.n_passes, self.shrinkage))[:-1]:
            pass_ids += previous_words >= np.uint64(round(boundary * 2**16) << 48)
        return pass_ids


@dataclass(frozen=True)
class _DistinctNGrams:
    """The distinct n-grams of a token stream.

    ``ends`` maps each n-gram to one of its end positions, and ``numbers`` maps each position to
    the index of the n-gram that ends there.
    """

    hashes: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of_words(cls, tokens: np.ndarray) -> _DistinctNGrams:
        encoded = pa.array(tokens).dictionary_encode()
        indices = encoded.indices.to_numpy()
        ends = np.empty(len(encoded.dictionary), np.int64)
        ends[indices] = np.arange(len(tokens))
        return cls(combine([encoded.dictionary.to_numpy()]), ends, indices)

    @classmethod
    def of(cls, tokens: np.ndarray, length: int) -> _DistinctNGrams:
        """Extract distinct n-grams, sorted by hash so lookups read large tables sequentially."""
        padded = np.concatenate((tokens[1 - length :], tokens))
        words = (padded[shift : shift + len(tokens)] for shift in range(length))
        hashes, sort_order = sort_hashes(combine(words))
        is_new = np.append(True, hashes[1:] != hashes[:-1])
        indices = np.empty(len(tokens), np.int32)
        indices[sort_order] = np.cumsum(is_new, dtype=np.int32) - 1
        run_starts = np.flatnonzero(is_new)
        return cls(hashes.take(run_starts), sort_order.take(run_starts), indices)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model backed by count tables in a folder shared by all executors.

    ``spectra[n]`` holds the counts of counts: how many n-grams have a count of 1, 2, 3, 4 and 5+.
    """

    layout: _ModelLayout
    spectra: dict[int, np.ndarray]
    train_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each text as one sequence of words (A-Z lower-cased) followed by an end token.

        Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training),
        ``score`` (the log10 probability), ``perplexity``, and ``base_score``, the log10
        probability under a smoothed unigram baseline. All unknown words share one extra vocabulary
        entry. A null or empty text is just the end token. Memory use is tens of times the text
        size. If the model is too large to memory-map, scoring runs eagerly into scratch tables.
        """
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        docs = select_id_and_text(docs)
        slice_bytes = 3 * SLICE_BYTES
        if self.layout.fits_every_worker():
            scored = map_slices(docs, self._score, schema, slice_bytes)
        else:
            scored = map_with_lookups(
                docs, self._score, self.layout.tables(), schema, slice_bytes
            )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -scored.score / scored.n_tokens)
        )

    def discounts(self, length: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+, using Chen and Goodman's estimate."""
        n = self.spectra[length][:4]
        counts = np.arange(1, 4)
        if n.all():
            estimate = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
            if (estimate > 0).all():
                return np.append(0, estimate)
        return np.append(0, FALLBACK_DISCOUNTS)

    def _score(
        self, batch: pa.RecordBatch, lookup: LookupFn = ShardedHashTable.lookup
    ) -> Columns:
        layout = self.layout
        tokens, positions, n_tokens = _token_stream(batch["text"], layout.order)
        unigrams = lower_order = _DistinctNGrams.of_words(tokens)
        continuation_counts, raw_counts = lookup(layout.grams(1), 0, unigrams.hashes)
        probability = self._unigram(continuation_counts)
        for length in range(2, layout.order + 1):
            ngrams = _DistinctNGrams.of(tokens, length)
            pass_ids = layout.pass_of(tokens).take(lower_order.ends)
            total, *n_successors = lookup(
                layout.contexts(length - 1), pass_ids, lower_order.hashes
            )
            context_ids = lower_order.numbers.take(ngrams.ends - 1).astype(np.int64)
            (count,) = lookup(
                layout.grams(length), pass_ids.take(context_ids), ngrams.hashes
            )
            masses = np.column_stack((total, self._freed(length, n_successors))).take(
                context_ids, axis=0
            )
            lower_order_prob = probability.take(lower_order.numbers.take(ngrams.ends))
            probability = self._interpolate(length, count, *masses.T, lower_order_prob)
            lower_order = ngrams

        smoothed_total = self.train_tokens + BASELINE_SMOOTHING * (
            self.spectra[1].sum() + 1
        )
        word_ids = unigrams.numbers.take(positions).astype(np.int64)
        per_token = {
            "n_known": (raw_counts > 0).astype(np.int64).take(word_ids),
            "base_score": np.log10(
                (raw_counts + BASELINE_SMOOTHING) / smoothed_total
            ).take(word_ids),
            "score": np.log10(probability).take(lower_order.numbers.take(positions)),
        }
        doc_starts = lengths_to_offsets(n_tokens)[:-1]
        sums = {
            name: np.add.reduceat(values, doc_starts)
            for name, values in per_token.items()
        }
        return {"doc_id": batch["doc_id"], "n_tokens": n_tokens, **sums}

    def _unigram(self, continuation_counts: np.ndarray) -> np.ndarray:
        n1, n2, *n3_plus = self.spectra[1]
        uniform = np.full(len(continuation_counts), 1 / (self.spectra[1].sum() + 1))
        n_bigrams = self.spectra[2].sum()
        discount_mass = self._freed(1, (n1, n2, sum(n3_plus)))
        return self._interpolate(
            1, continuation_counts, n_bigrams, discount_mass, uniform
        )

    def _freed(self, length: int, n_successors: Iterable[np.ndarray]) -> np.ndarray:
        """Return a context's discount mass, given how many successors have count 1, 2 and 3+."""
        return sum(
            discount * n
            for discount, n in zip(self.discounts(length)[1:], n_successors)
        )

    def _interpolate(
        self,
        length: int,
        count: np.ndarray,
        total: np.ndarray,
        discount_mass: np.ndarray,
        lower_order_prob: np.ndarray,
    ) -> np.ndarray:
        mass = (
            count
            - self.discounts(length).take(count, mode="clip")
            + discount_mass * lower_order_prob
        )
        return np.where(total > 0, mass / np.maximum(total, 1), lower_order_prob)


def fit_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Fit a model on all n-grams of up to ``order`` words in ``docs``, without pruning.

    Text is tokenized on ASCII whitespace. Duplicate rows are counted each time. With empty input,
    the vocabulary contains only the unknown word, which has probability 1.

    The model is saved to ``folder``, which must not exist yet, for :func:`load_language_model`.
    By default it is written to the checkpoint folder and lasts for the application's lifetime.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    root = NewFolder(spark, folder or new_scratch_path(spark, "language-model"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_passes = min(n_bytes // PASS_BYTES + 1, MAX_PASSES)
    n_shards = math.ceil(
        (n_bytes + 1) * _pass_fractions(n_passes, PASS_SHRINKAGE)[0] / SHARD_BYTES
    )
    shape = dict(
        order=order, n_passes=n_passes, n_shards=n_shards, shrinkage=PASS_SHRINKAGE
    )
    layout = _ModelLayout(_arrow_uri(root), **shape)

    with scratch_scope(spark):
        word_counts = []
        for pass_id in range(n_passes):
            messages = _highest_order_ngrams(texts, layout, pass_id)
            for length in range(order, 0, -1):
                messages = _reduce_ngram_order(messages, layout, pass_id, length)
            word_counts.append(store(messages, "word-counts").rows)
        with shuffle_cleanup(spark):
            n_tokens = _write_vocabulary(reduce(DataFrame.union, word_counts), layout)
    counts_of_counts = [
        counts.tolist() for counts in _read_counts_of_counts(spark, layout).values()
    ]
    metadata = {"shape": shape, "spectra": counts_of_counts, "train_tokens": n_tokens}
    root.publish(_METADATA_FILE, json.dumps(metadata).encode())
    return load_language_model(spark, root.path)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a fitted model, which may have been moved. Raise ``FileNotFoundError`` if incomplete."""
    root = SharedPath(spark, folder)
    if not (root / _METADATA_FILE).exists():
        raise FileNotFoundError(f"{folder} holds no finished language model")
    metadata = json.loads((root / _METADATA_FILE).read_bytes())
    layout = _ModelLayout(_arrow_uri(root), **metadata["shape"])
    counts_of_counts = dict(enumerate(np.array(metadata["spectra"]), start=1))
    return LanguageModel(layout, counts_of_counts, metadata["train_tokens"])


def _pass_fractions(n_passes: int, shrinkage: float) -> np.ndarray:
    sizes = shrinkage ** np.arange(n_passes)
    return sizes / sizes.sum()


def _arrow_uri(folder: SharedPath) -> str:
    return folder.uri().replace("s3a://", "s3://")


def _token_stream(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes with start/end markers, the target positions, and their count per text."""
    words = Words.split(texts, lower=True)
    offsets = lengths_to_offsets(words.counts + order)
    tokens = np.full(offsets[-1], _START)
    is_word = np.ones(len(tokens), bool)
    is_word[concat_ranges(offsets[:-1], np.full(len(texts), order - 1))] = False
    positions = np.flatnonzero(is_word)
    is_word[offsets[1:] - 1], tokens[offsets[1:] - 1] = False, _END
    tokens[is_word] = words.hashes
    return tokens, positions, words.counts + 1


def _highest_order_ngrams(
    texts: DataFrame, layout: _ModelLayout, number: int
) -> DataFrame:
    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        tokens, positions, _ = _token_stream(batch["text"], layout.order)
        positions = positions.take(
            np.flatnonzero(layout.pass_of(tokens).take(positions - 1) == number)
        )
        words = [tokens.take(positions - lag) for lag in reversed(range(layout.order))]
        return np.vstack((*words, np.ones((_N_GRAM_COUNTS, len(positions)), np.uint64)))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ngrams in joined(
            map(extract_ngrams, slice_batches(batches)), AGGREGATION_BATCH_SIZE
        ):
            yield _encode_messages(layout, ngrams, layout.order, is_context=False)

    return map_partitions(texts, count_ngrams, _MESSAGE_SCHEMA)


def _reduce_ngram_order(
    messages: DataFrame, layout: _ModelLayout, number: int, length: int
) -> DataFrame:
    """Write one pass's n-grams and contexts of ``length`` words and emit the next lower order."""

    def reduce_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        ngrams, contexts = _aggregate_messages(batches, length)
        if length < layout.order:
            hashes, records = contexts.result()
            layout.contexts(length).write(number, shard, hashes, records[1:])
        hashes, records = ngrams.result()
        if length == 1:
            yield _encode_messages(layout, records, 1, is_context=False)
            return
        words = records[:length]
        count = records[length]
        raw_count = records[length + 1]
        layout.grams(length).write(number, shard, hashes, count[None])
        suffixes = np.vstack((words[1:], np.ones_like(count), raw_count))
        yield _encode_messages(layout, suffixes, length - 1, is_context=False)
        totals = np.vstack(
            (combine(words[:-1]), count, count == 1, count == 2, count > 2)
        )
        yield _encode_messages(layout, totals, 1, is_context=True)

    return map_partitions(
        _partition_by_shard(messages, layout), reduce_shard, _MESSAGE_SCHEMA
    )


def _partition_by_shard(messages: DataFrame, layout: _ModelLayout) -> DataFrame:
    """Repartition to one partition per shard. Placeholder rows ensure empty shards are written."""
    placeholders = messages.sparkSession.range(0, layout.n_shards, 1, 1)
    placeholders = placeholders.select(F.col("id").cast("int").alias("bucket"))
    padded = messages.unionByName(placeholders, allowMissingColumns=True)
    return padded.repartitionById(layout.n_shards, "bucket")


def _write_vocabulary(messages: DataFrame, layout: _ModelLayout) -> int:
    """Write the word counts of all passes as one table and return the number of tokens."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hashes, records = _aggregate_messages(batches, 1)[0].result()
        layout.grams(1).write(0, TaskContext.get().partitionId(), hashes, records[1:])
        yield {"n_tokens": [int(records[-1].sum())]}

    shard_totals = map_partitions(
        _partition_by_shard(messages, layout), write_shard, "n_tokens bigint"
    )
    return shard_totals.agg(F.sum("n_tokens")).first()[0]


def _read_counts_of_counts(
    spark: SparkSession, layout: _ModelLayout
) -> dict[int, np.ndarray]:
    lengths = range(1, layout.order + 1)

    def read_histograms(batch: pa.RecordBatch) -> Columns:
        histograms = [
            (length, *layout.grams(length).histogram(file_id))
            for file_id in batch["id"].to_pylist()
            for length in lengths
            if length > 1 or file_id < layout.n_shards
        ]
        ngram_lengths, values, frequencies = zip(*histograms)
        return {
            "length": np.array(ngram_lengths)[owners(list(map(len, frequencies)))],
            "level": np.minimum(np.concatenate([fields[0] for fields in values]), 5),
            "n": np.concatenate(frequencies),
        }

    file_ids = spark.range(layout.n_passes * layout.n_shards)
    grouped = map_slices(
        file_ids, read_histograms, "length int, level int, n bigint"
    ).groupBy("length", "level")
    counts_of_counts = {length: np.zeros(5, np.int64) for length in lengths}
    for length, level, n in grouped.sum("n").collect():
        counts_of_counts[length][level - 1] = n
    return counts_of_counts


class _CountAccumulator:
    """Sums records by key incrementally, so memory scales with the number of distinct keys."""

    def __init__(self, n_keys: int, is_context: bool):
        self._n_keys = n_keys
        self._is_context = is_context
        self.n_fields = n_keys + (_N_CONTEXT_COUNTS if is_context else _N_GRAM_COUNTS)
        self._parts = [np.zeros((self.n_fields, 0), np.uint64)]
        self._n_waiting = 0

    def add(self, records: np.ndarray) -> _CountAccumulator:
        if self._n_waiting > max(2 * AGGREGATION_BATCH_SIZE, self._parts[0].shape[1]):
            self._parts, self._n_waiting = [self.result()[1]], 0
        self._parts.append(records)
        self._n_waiting += records.shape[1]
        return self

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Drain the buffer and return the sorted key hashes and their aggregated records."""
        records, self._parts = np.concatenate(self._parts, axis=1), []
        hashes = records[0] if self._is_context else combine(records[: self._n_keys])
        hashes, sort_order = sort_hashes(hashes)
        run_ends = np.flatnonzero(hashes != np.append(hashes[1:], ~hashes[-1:]))
        summed = np.empty((self.n_fields, len(run_ends)), np.uint64)
        summed[: self._n_keys] = records[: self._n_keys].take(
            sort_order.take(run_ends), axis=1
        )
        for field in range(self._n_keys, self.n_fields):
            summed[field] = running_total = (
                records[field].take(sort_order).cumsum().take(run_ends)
            )
            summed[field, 1:] -= running_total[:-1]
        return hashes.take(run_ends), summed


def _encode_messages(
    layout: _ModelLayout, records: np.ndarray, n_keys: int, is_context: bool
) -> Columns:
    hashes, records = _CountAccumulator(n_keys, is_context).add(records).result()
    rows = pack_by_bucket(layout.grams(n_keys).shard_of(hashes), records)
    return {**rows, "is_context": np.full(len(rows["bucket"]), is_context)}


def _aggregate_messages(
    batches: Iterable[pa.RecordBatch], length: int
) -> tuple[_CountAccumulator, _CountAccumulator]:
    ngrams = _CountAccumulator(length, is_context=False)
    contexts = _CountAccumulator(1, is_context=True)
    for batch in map(pa.RecordBatch.drop_null, batches):
        is_context = batch["is_context"].to_numpy(zero_copy_only=False)
        for accumulator, mask in (ngrams, ~is_context), (contexts, is_context):
            for records in unpack(batch["packed"].filter(mask), accumulator.n_fields):
                accumulator.add(records)
    return ngrams, contexts
