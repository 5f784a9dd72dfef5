"""Shuffle integer records as one compressed value per bucket instead of one Spark row each."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from tideline.llm.arrays import runs
from tideline.llm.batches import Columns

PACKED_SCHEMA = "bucket int, packed binary"


def pack_by_bucket(buckets: np.ndarray, records: np.ndarray) -> Columns:
    """Compress an ``(n_fields, n_records)`` array into one ``PACKED_SCHEMA`` row per bucket."""
    order = argsort_by_bucket(buckets)
    starts, lengths = runs(buckets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    groups = (order[start : start + length] for start, length in zip(starts, lengths))
    packed = [compress(records.take(indices, axis=1).tobytes()) for indices in groups]
    return {"bucket": buckets[order[starts]], "packed": packed}


def unpack(
    packed: pa.Array, n_fields: int, dtype: type = np.uint64
) -> Iterator[np.ndarray]:
    """Decompress the values produced by ``pack_by_bucket`` into record arrays."""
    decompress = zstandard.ZstdDecompressor().decompress
    for value in packed:
        yield np.frombuffer(decompress(value.as_py()), dtype).reshape(n_fields, -1)


def joined(chunks: Iterable[np.ndarray], min_records: int) -> Iterator[np.ndarray]:
    """Concatenate record arrays until a batch reaches ``min_records``, to avoid tiny payloads."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += chunk.shape[-1]
        if size >= min_records:
            batch = np.concatenate(buffer, axis=-1)
            buffer = []
            size = 0
            yield batch
    if size:
        yield np.concatenate(buffer, axis=-1)


def argsort_by_bucket(buckets: np.ndarray) -> np.ndarray:
    """Return a stable argsort by bucket. Narrow integer types get a linear-time radix sort."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
