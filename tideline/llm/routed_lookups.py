"""Distributed hash lookups in tables that are too large to memory-map on every worker.

Each slice of rows sends its lookup requests to the tasks that map the matching shards, and the
responses are shuffled back. A task opens the files of only one shard, so per-worker memory does
not grow with the tables.

Requests and responses are several times larger than the source text. Slices are therefore
processed in waves, with only one wave's shuffle data on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.llm.arrays import to_list_array, lengths_to_offsets, owners, concat_ranges
from tideline.llm.batches import Columns, map_slices
from tideline.llm.hash_arrays import ShardedHashTable
from tideline.llm.packed import PACKED_SCHEMA, argsort_by_bucket, pack_by_bucket, unpack
from tideline.llm.steps import store

# The signature of ShardedHashTable.lookup.
LookupFn = Callable[[ShardedHashTable, np.ndarray | int, np.ndarray], np.ndarray]
BatchFn = Callable[[pa.RecordBatch, LookupFn], Columns]

# Bytes of text per wave. Each wave rescans the documents, so the number of waves is capped.
WAVE_BYTES = 16 << 20
MAX_ROUNDS = 10

# A request is a hash, plus one byte each in ``files`` for its table and part.
_REQUEST_SCHEMA = f"slice bigint, {PACKED_SCHEMA}, files binary"

# Responses preserve request order, so they need no request id. Each count takes one byte; the
# few that reach ``_OVERFLOW_SENTINEL`` are also stored at full width in ``large``.
_RESPONSE_SCHEMA = "asker bigint, bucket int, packed binary, large array<bigint>"
_OVERFLOW_SENTINEL = 255


def map_with_lookups(
    docs: DataFrame,
    func: BatchFn,
    tables: Sequence[ShardedHashTable],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply ``func`` to slices of documents, with lookups into ``tables``. Triggers Spark jobs.

    Supports up to 256 tables of 256 parts each. All tables must use the same sharding.

    ``func`` runs twice per slice. The first pass only records its requests, so these must not
    depend on lookup results. Slices are hash-partitioned and sorted, so both passes and any
    retried task see the same rows. Only rows with equal id and text are forced into one slice.
    """
    n_bytes = docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 0
    n_waves = min(n_bytes // WAVE_BYTES + 1, MAX_ROUNDS)
    n_slices = n_waves * (n_bytes // (n_waves * slice_bytes) + 1)
    sliced_docs = docs.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_slices))
    )
    arrow_schemas = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (_REQUEST_SCHEMA, schema)
    )
    router = _LookupRouter(func, tables, *arrow_schemas)

    def run_wave(number: int) -> DataFrame:
        slices = sliced_docs.where(F.col("slice") % n_waves == number).groupBy("slice")
        requests = slices.applyInArrow(
            lambda key, rows: router.ask(key[0].as_py(), rows), _REQUEST_SCHEMA
        )
        by_shard = requests.repartitionById(tables[0].n_shards, "bucket")
        cogrouped = slices.cogroup(
            map_slices(by_shard, router.answer, _RESPONSE_SCHEMA).groupBy("asker")
        )
        results = cogrouped.applyInArrow(
            lambda rows, responses: router.finish(rows, responses), schema
        )
        return store(results, "wave").rows

    return reduce(DataFrame.union, map(run_wave, range(n_waves)))


@dataclass(frozen=True)
class _LookupRouter:
    work: BatchFn
    tables: Sequence[ShardedHashTable]
    question_schema: pa.Schema
    result_schema: pa.Schema

    def ask(self, number: int, docs: pa.Table) -> pa.Table:
        requests, files = [], []

        def record_lookup(
            table: ShardedHashTable, parts: np.ndarray | int, hashes: np.ndarray
        ) -> np.ndarray:
            file_ids = np.empty((2, len(hashes)), np.uint8)
            file_ids[0], file_ids[1] = self.tables.index(table), parts
            requests.append(hashes)
            files.append(file_ids)
            return np.zeros((table.n_fields, len(hashes)), np.int64)

        self.work(_sort_documents(docs), record_lookup)
        hashes = np.concatenate(requests)
        shards = self.tables[0].shard_of(hashes)
        packed = dict(pack_by_bucket(shards, hashes[None]))
        packed["files"] = pack_by_bucket(shards, np.hstack(files))["packed"]
        return pa.table(
            {"slice": [number] * len(packed["bucket"]), **packed}, self.question_schema
        )

    def answer(self, batch: pa.RecordBatch) -> Columns:
        requests = [hashes for (hashes,) in unpack(batch["packed"], 1)]
        hashes = np.concatenate(requests)
        request_rows = owners(list(map(len, requests)))
        table_ids, parts = np.hstack(list(unpack(batch["files"], 2, np.uint8)))
        counts = np.zeros((self._n_fields, len(hashes)), np.int64)
        for table_id, table in enumerate(self.tables):
            idx = np.flatnonzero(table_ids == table_id)
            for field, values in zip(
                counts, table.lookup(parts.take(idx), hashes.take(idx))
            ):
                field[idx] = values
        clipped = np.minimum(counts, _OVERFLOW_SENTINEL).astype(np.uint8)
        fields, positions = _overflow_positions(clipped)
        n_overflows = np.bincount(request_rows.take(positions), minlength=len(requests))
        return {
            "asker": batch["slice"],
            "bucket": batch["bucket"],
            "packed": pack_by_bucket(request_rows, clipped)["packed"],
            "large": to_list_array(counts[fields, positions], n_overflows),
        }

    def finish(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        chunks = list(unpack(responses["packed"], self._n_fields, np.uint8))
        clipped = np.hstack((np.empty((self._n_fields, 0), np.uint8), *chunks))
        counts = clipped.astype(np.int64)
        counts[_overflow_positions(clipped)] = (
            responses["large"].combine_chunks().flatten().to_numpy()
        )
        cursors = np.zeros(self.tables[0].n_shards, np.int64)
        cursors[responses["bucket"].to_numpy()] = lengths_to_offsets(
            [chunk.shape[1] for chunk in chunks]
        )[:-1]

        def replay_lookup(
            table: ShardedHashTable, parts: np.ndarray | int, hashes: np.ndarray
        ) -> np.ndarray:
            shards = table.shard_of(hashes)
            sizes = np.bincount(shards, minlength=len(cursors))
            positions = np.empty(len(hashes), np.int64)
            positions[argsort_by_bucket(shards)] = concat_ranges(cursors, sizes)
            cursors[:] += sizes
            return counts[: table.n_fields].take(positions, axis=1)

        return pa.table(
            dict(self.work(_sort_documents(docs), replay_lookup)), self.result_schema
        )

    @property
    def _n_fields(self) -> int:
        return max(table.n_fields for table in self.tables)


def _overflow_positions(clipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the field and request index of each overflowed count, in request order."""
    fields, positions = np.unravel_index(
        np.flatnonzero(clipped == _OVERFLOW_SENTINEL), clipped.shape
    )
    order = np.argsort(positions, kind="stable")
    return fields[order], positions[order]


def _sort_documents(docs: pa.Table) -> pa.RecordBatch:
    sorted_docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_docs.combine_chunks().to_batches()[0]
