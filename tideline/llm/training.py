"""Shared model training utilities: bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import select_id_and_text

_N_HASH_VALUES = 1 << 48


def hash_sample(df: DataFrame, max_rows: int, id_column: str = "doc_id") -> DataFrame:
    """Return the ``max_rows`` rows with the smallest id hashes, regardless of partitioning.

    A hash threshold filters out most other rows before the sort.
    """
    id_hash = F.pmod(F.xxhash64(id_column), F.lit(_N_HASH_VALUES))
    n_rows, min_hash = df.agg(F.count("*"), F.min(id_hash)).first()
    threshold = (min_hash or 0) + min(
        (2 * max_rows + 100) * _N_HASH_VALUES // max(n_rows, 1), _N_HASH_VALUES
    )
    return df.filter(id_hash <= threshold).orderBy(id_hash, id_column).limit(max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` ids, sampled by hash.

    Labels other than 0 and 1, including null, are ignored. An id with both labels is labelled 1.
    """
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sampled_labels = hash_sample(valid_labels, max_rows).groupBy("doc_id")
    sampled_labels = sampled_labels.agg(F.max("label").cast("int").alias("label"))
    return select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Optimize ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, m, v, gradient in zip(
            parameters, first_moments, second_moments, compute_gradients()
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-9)
