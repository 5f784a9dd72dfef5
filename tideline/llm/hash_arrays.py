"""Read-only lookup tables from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

Each shard is sorted by hash. A directory indexes the entries by their leading bits, so only the
low four bytes of each hash are stored. Value rows are dictionary-encoded. An entry takes about
seven bytes, and the false positive rate is about one in a billion lookups. Tables that need exact
lookups store all eight bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tideline.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    combine,
    mix,
    lengths_to_offsets,
    hash_to_slots,
)
from tideline.llm.packed import argsort_by_bucket

ENTRIES_PER_SLOT = 4

# Per-worker cache sizes for memory-mapped files and for files fetched from remote storage.
MAX_MAPPED_FILES = 2048
MAX_FETCHED_FILES = 64


class Shard(NamedTuple):
    directory: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching hashes in ``hashes`` and in the shard."""
        slots = hash_to_slots(hashes, len(self.directory) - 1)
        ends = self.directory.take(slots + 1).astype(np.int64)
        sizes = ends - self.directory.take(slots)
        cumulative_sizes = np.cumsum(sizes)
        query_indices = np.bincount(cumulative_sizes)[:-1].cumsum()
        entry_indices = (ends - cumulative_sizes).take(query_indices) + np.arange(
            len(query_indices)
        )
        query_tails = hashes.astype(self.tails.dtype)
        hits = np.flatnonzero(
            self.tails.take(entry_indices) == query_tails.take(query_indices)
        )
        return query_indices.take(hits), entry_indices.take(hits)


@dataclass(frozen=True)
class ShardedHashTable:
    """A table of ``n_fields`` counts per hash, stored in a folder shared by all executors.

    The table has any number of independently written parts, each with ``n_shards`` files.
    """

    folder: str
    n_shards: int
    n_fields: int
    whole_hashes: bool = False

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return hash_to_slots(hashes * GOLDEN_GAMMA, self.n_shards)

    def write(
        self, part: int, shard: int, sorted_hashes: np.ndarray, values: np.ndarray
    ) -> None:
        """Write one shard to a temporary file and rename it, so task retries are idempotent."""
        n_slots = len(sorted_hashes) // ENTRIES_PER_SLOT + 1
        slot_sizes = np.bincount(
            hash_to_slots(sorted_hashes, n_slots), minlength=n_slots
        )
        encoded = pa.array(combine(map(mix, values))).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        arrays = Shard(
            lengths_to_offsets(slot_sizes).astype(np.uint32),
            sorted_hashes.astype(np.uint64 if self.whole_hashes else np.uint32),
            codes.astype(np.min_scalar_type(len(unique_indices))),
            values[:, unique_indices].T.astype(np.int64).ravel(),
        )
        batch = pa.record_batch(
            [to_list_array(array, [len(array)]) for array in arrays], Shard._fields
        )

        filesystem, path = fs.FileSystem.from_uri(
            self._path(part * self.n_shards + shard)
        )
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.draft-{uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)

    def lookup(self, parts: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's counts in the given part, one row per field, or zeros if missing."""
        file_ids = parts * np.int64(self.n_shards) + self.shard_of(hashes)
        order = argsort_by_bucket(file_ids)
        offsets = lengths_to_offsets(np.bincount(file_ids))
        hashes = hashes.take(order)
        result = np.zeros((self.n_fields, len(hashes)), np.int64)
        for file_id in np.flatnonzero(np.diff(offsets)).tolist():
            shard = _opened(self._path(file_id))
            query_slice = slice(offsets[file_id], offsets[file_id + 1])
            query_indices, entry_indices = shard.find(hashes[query_slice])
            rows = shard.values.reshape(-1, self.n_fields).take(
                shard.codes.take(entry_indices), axis=0
            )
            result_indices = order[query_slice].take(query_indices)
            for counts, field_values in zip(result, rows.T):
                counts[result_indices] = field_values
        return result

    def histogram(self, file_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a file's distinct values, one row per field, and the number of hashes with each."""
        shard = _opened(self._path(file_id))
        return shard.values.reshape(-1, self.n_fields).T, np.bincount(shard.codes)

    def _path(self, file_id: int) -> str:
        return f"{self.folder}/{file_id:06d}.arrow"


def supports_memory_map(uri: str) -> bool:
    """Return whether the URI refers to a locally mounted filesystem rather than remote storage."""
    return uri.startswith(("/", "file:"))


def _opened(uri: str) -> Shard:
    return _memory_map_shard(uri) if supports_memory_map(uri) else _fetch_shard(uri)


@lru_cache(MAX_MAPPED_FILES)
def _memory_map_shard(uri: str) -> Shard:
    with pa.memory_map(fs.FileSystem.from_uri(uri)[1]) as file:
        return _read_shard(file)


@lru_cache(MAX_FETCHED_FILES)
def _fetch_shard(uri: str) -> Shard:
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        return _read_shard(file)


def _read_shard(file: pa.NativeFile) -> Shard:
    batch = pa.ipc.open_file(file).get_batch(0)
    return Shard(*(column.values.to_numpy() for column in batch.columns))
