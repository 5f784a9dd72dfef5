"""A quality classifier based on random-indexing word vectors.

Every word has a fixed, sparse, random index vector. Its word vector is the sum of the index
vectors of its neighbours over the whole corpus, so words in similar contexts get similar vectors.
A document is embedded as the mean of its word vectors. A two-layer network maps the embedding to
a logit, which is calibrated into a probability by temperature scaling on held-out examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tideline.llm.arrays import to_list_array, mix, hash_to_slots
from tideline.llm.batches import (
    Columns,
    make_column_function,
    select_id_and_text,
    map_partitions,
    map_slices,
    slice_batches,
)
from tideline.llm.training import minimize_with_adam, labelled_sample, sigmoid
from tideline.llm.words import WORDS_AND_SYMBOLS, Words

# Partial sums are shuffled in blocks of this many word vectors.
BLOCK_WORDS = 64

# Every nth labelled example is held out to fit the temperature.
CALIBRATION_STRIDE = 5

_N_POOL_STATISTICS = 4


@dataclass(frozen=True)
class QualityNetwork:
    """Input standardization, a hidden ReLU layer and a temperature-scaled linear output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, targets: np.ndarray, hidden_units: int
    ) -> QualityNetwork:
        held_out = np.arange(len(inputs)) % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
        uncalibrated = cls._train(inputs[~held_out], targets[~held_out], hidden_units)
        temperature = fit_temperature(
            uncalibrated.logits(inputs[held_out]), targets[held_out]
        )
        return cls(
            uncalibrated.centre, uncalibrated.scale, uncalibrated.layers, temperature
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w_hidden, b_hidden, w_out, b_out = self.layers
        hidden = np.maximum(
            (inputs - self.centre) / self.scale @ w_hidden + b_hidden, 0
        )
        return (hidden @ w_out + b_out) / self.temperature

    @classmethod
    def _train(
        cls, inputs: np.ndarray, targets: np.ndarray, hidden_units: int
    ) -> QualityNetwork:
        n_examples, n_features = inputs.shape
        rng = np.random.default_rng(0)
        w_hidden = rng.normal(0, n_features**-0.5, (n_features, hidden_units))
        b_hidden = np.zeros(hidden_units)
        w_out = np.zeros(hidden_units)
        b_out = np.zeros(1)
        layers = [w_hidden, b_hidden, w_out, b_out]
        if not n_examples:
            return cls(np.zeros(n_features), np.ones(n_features), layers)
        centre = inputs.mean(axis=0)
        scale = inputs.std(axis=0) + 1e-3
        standardized = (inputs - centre) / scale
        weight_decay = 1e-4 + 2 / max(n_examples, 100)

        def compute_gradients() -> list[np.ndarray]:
            batch_rows = rng.integers(n_examples, size=256)
            hidden = np.maximum(standardized[batch_rows] @ w_hidden + b_hidden, 0)
            grad_logits = (sigmoid(hidden @ w_out + b_out) - targets[batch_rows]) / len(
                batch_rows
            )
            grad_hidden = np.outer(grad_logits, w_out) * (hidden > 0)
            return [
                standardized[batch_rows].T @ grad_hidden + weight_decay * w_hidden,
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits + weight_decay * w_out,
                grad_logits.sum(keepdims=True),
            ]

        minimize_with_adam(layers, compute_gradients, steps=1500, rate=0.01)
        return cls(centre, scale, layers)


@dataclass(frozen=True)
class QualityModel:
    """Broadcast word vectors and the classifier network trained on them."""

    vectors: Broadcast
    network: QualityNetwork

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each input row.

        Texts are not truncated. A null or empty text is scored as the zero vector.
        """

        def score_texts(texts: pa.Array) -> np.ndarray:
            return sigmoid(
                self.network.logits(_pool_features(texts, self.vectors.value))
            )

        score_fn = make_column_function(docs.sparkSession, score_texts, "double")
        return select_id_and_text(docs).select(
            "doc_id", score_fn("text").alias("score")
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_slots: int = 1 << 16,
    dimensions: int = 64,
    hidden_units: int = 32,
    max_rows: int = 50_000,
) -> QualityModel:
    """Fit word vectors on all of ``docs`` and train the network on ``labels``.

    ``labels`` has ``doc_id`` and ``label`` columns; at most ``max_rows`` rows are used, and null
    labels are ignored. With no labels, every text scores 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        fit_word_vectors(docs, n_slots, dimensions)
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        pooled = _pool_features(batch["text"], vectors.value)
        inputs = to_list_array(pooled.ravel(), np.full(len(pooled), pooled.shape[1]))
        return {"doc_id": batch["doc_id"], "label": batch["label"], "inputs": inputs}

    sample = labelled_sample(docs, labels, max_rows)
    schema = "doc_id bigint, label int, inputs array<float>"
    examples = (
        map_slices(sample, extract_features, schema)
        .distinct()
        .toArrow()
        .sort_by("doc_id")
    )
    inputs = examples["inputs"].combine_chunks().flatten().to_numpy()
    inputs = inputs.reshape(-1, dimensions + _N_POOL_STATISTICS)
    return QualityModel(
        vectors, QualityNetwork.fit(inputs, examples["label"].to_numpy(), hidden_units)
    )


def fit_word_vectors(docs: DataFrame, n_slots: int, dimensions: int) -> np.ndarray:
    """Compute L2-normalized word vectors from every pair of adjacent words in the corpus.

    Words are hashed to ``n_slots`` rows, so the table has a fixed size and no word is out of
    vocabulary. Case and symbol runs are preserved, since both distinguish prose from noise.
    """
    if n_slots % BLOCK_WORDS:
        raise ValueError(f"n_slots must be a multiple of {BLOCK_WORDS}")
    block_size = BLOCK_WORDS * dimensions

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # An index vector has one +1 and one -1, placed differently for left and right neighbours.
        dims = [
            hash_to_slots(mix(np.arange(n_slots), salt), dimensions)
            for salt in range(4)
        ]
        sums = np.zeros(n_slots * dimensions, np.int64)
        for batch in slice_batches(batches):
            words = Words.split(batch["text"], WORDS_AND_SYMBOLS)
            slots = hash_to_slots(words.hashes, n_slots)
            bigram_starts = words.window_starts(2)
            left = slots[bigram_starts]
            right = slots[bigram_starts + 1]
            for word, neighbour, plus, minus in (left, right, *dims[:2]), (
                right,
                left,
                *dims[2:],
            ):
                np.add.at(sums, word * dimensions + plus[neighbour], 1)
                np.add.at(sums, word * dimensions + minus[neighbour], -1)
        blocks = sums.reshape(-1, block_size)
        nonzero_blocks = np.flatnonzero(blocks.any(axis=1))
        yield {
            "block": nonzero_blocks,
            "sums": [_pack_integers(blocks[i]) for i in nonzero_blocks],
        }

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches):
            for block_id, packed in zip(
                batch["block"].to_pylist(), batch["sums"].to_pylist()
            ):
                totals[block_id] = totals.get(block_id, 0) + _unpack_integers(
                    packed, block_size
                )
        yield {
            "block": list(totals),
            "sums": list(map(_pack_integers, totals.values())),
        }

    schema = "block int, sums binary"
    partial_sums = map_partitions(
        select_id_and_text(docs).select("text"), accumulate, schema
    )
    table = np.zeros((n_slots // BLOCK_WORDS, block_size), np.float32)
    for row in map_partitions(
        partial_sums.repartition("block"), merge_sums, schema
    ).collect():
        table[row.block] = _unpack_integers(row.sums, block_size)
    table = table.reshape(n_slots, dimensions)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Targets get add-one smoothing, so perfect predictions cannot drive the temperature to zero.
    """
    if not len(logits):
        return 1.0
    smoothed = (targets * len(targets) + 1) / (len(targets) + 2)

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - smoothed * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean-pool each text's word vectors and append the repetition and length stats this loses."""
    words = Words.split(texts, WORDS_AND_SYMBOLS)
    pooled = np.zeros((len(texts), vectors.shape[1] + _N_POOL_STATISTICS), np.float32)
    for features, slots in zip(
        pooled, np.split(hash_to_slots(words.hashes, len(vectors)), words.first[1:-1])
    ):
        unique_slots, counts = np.unique(slots, return_counts=True)
        size = len(slots) + 1
        frequencies = (counts / size).astype(np.float32)
        statistics = (
            np.linalg.norm(frequencies),
            len(unique_slots) / size,
            np.log(size),
            size**-0.5,
        )
        features[:] = np.append(
            frequencies @ vectors.take(unique_slots, axis=0), statistics
        )
    return pooled


def _pack_integers(sums: np.ndarray) -> bytes:
    """Serialize integers using the narrowest signed type that holds them."""
    return sums.astype(np.min_scalar_type(-int(np.abs(sums).max()) - 1)).tobytes()


def _unpack_integers(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(packed, f"i{len(packed) // size}").astype(np.int64)
