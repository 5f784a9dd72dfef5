"""Approximate maximum inner product search using shifted space-filling curves.

Each curve (see ``curves``) assigns a sort key to every vector and query, which Spark uses to range
partition and sort them. On each curve, a query is scored against a window of nearby keys (see
``key_windows``). The top candidates from all windows are merged and reranked by exact inner
product. The required window size depends on the data, so it is calibrated: a sample of queries is
answered by brute force, and the smallest window that achieves the target recall is used.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.arrays import list_lengths, mix, hash_to_slots
from tideline.llm.batches import Columns, map_partitions, map_slices, slice_batches
from tideline.llm.curves import HilbertCurve, fit_curves, lift_to_unit_sphere
from tideline.llm.key_windows import KeyWindows, Places, slide
from tideline.llm.products import TopKDenseProducts
from tideline.llm.steps import store
from tideline.llm.training import hash_sample

logger = logging.getLogger(__name__)

# Target number of vectors per task.
ROWS_PER_TASK = 100_000

# Limit how many curves are searched at once, since each writes a copy of the vectors to disk.
CURVES_PER_ROUND = 3

# Flipping this bit converts unsigned keys to signed keys while preserving sort order.
_SIGN_BIT = np.uint64(1 << 63)

_CELL_ASSIGNMENT_SCHEMA = (
    "cell bigint, key bigint, vec_id bigint, packed binary, floor double"
)
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_curves: int = 12,
    target_recall: float = 0.95,
    max_sample_rows: int = 20_000,
    max_sample_queries: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, scores
    are exact in double precision, and ties go to the smaller id. Every vector is indexed;
    ``max_sample_rows`` limits the sample used to fit the curves, and ``max_sample_queries`` limits
    the sample used to estimate recall.

    Each curve costs one shuffle of the vectors. More curves allow smaller windows and fewer inner
    products overall, which helps when the vectors are not clustered. A task holds one window of
    one lane in memory at a time, along with the queries whose keys fall in it.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Shorter vectors are zero-padded. Duplicate rows count once.
    """
    if min(k, n_curves) < 1 or not 0 < target_recall <= 1:
        raise ValueError("k and n_curves must be positive, and target_recall in (0, 1]")
    vectors = filter_valid_vectors(vectors)
    queries = filter_valid_vectors(queries)
    # Deduplicate queries by embedding. Fetch k + 1 neighbours, as self-matches are dropped later.
    unique_queries = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    probes, n_probes = store(unique_queries, "probes")
    space = _VectorSpace.measure(vectors, probes)
    if space.n_rows and n_probes:
        ids, sample = space.read(
            hash_sample(vectors, max_sample_rows, "vec_id").toArrow()
        )
        curves = fit_curves(lift_to_unit_sphere(sample, space.longest), ids, n_curves)
        sample_queries = hash_sample(probes, max_sample_queries, "vec_id").toArrow()
        windows = KeyWindows(space.n_rows, len(ids), range_rows=k + 1)
        if pairs := _ground_truth_ranks(space, curves, vectors, sample_queries, k):
            windows = windows.reaching(target_recall, *pairs)
        logger.info(
            "a query meets %d rows on each of %d curves", windows.window_rows, n_curves
        )
        candidates = _search_in_rounds(space, curves, windows, vectors, probes, k + 1)
    else:
        candidates = vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA)
    query_to_probe = queries.toDF("query_id", "asked").join(
        probes.toDF("asked", "probe"), "asked"
    )
    matches = query_to_probe.join(
        candidates.withColumnRenamed("query_id", "probe"), "probe"
    )
    return _best(matches.filter("query_id <> vec_id"), k)


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact top ``k`` for a small table of queries in one scan of ``vectors``."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        width = max(
            list_lengths(_get_column_array(rows, "embedding")).max()
            for rows in (queries, batch)
        )
        space = _VectorSpace(len(batch), width, 0.0)
        top_k = TopKDenseProducts(*space.read(queries), k + 1)
        top_k.meet(np.arange(len(queries)), *space.read(batch))
        return top_k.columns()

    return _best(
        map_slices(
            filter_valid_vectors(vectors), score_batch, _CANDIDATE_SCHEMA
        ).filter("query_id <> vec_id"),
        k,
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


@dataclass(frozen=True)
class _VectorSpace:
    n_rows: int
    width: int
    longest: float
    packing: type = np.float64

    @classmethod
    def measure(cls, vectors: DataFrame, probes: DataFrame) -> _VectorSpace:
        sq_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        dim = F.max(F.size("embedding"))
        n_rows, vec_dim, max_norm = vectors.agg(
            F.count("*"), dim, F.sqrt(F.max(sq_norm))
        ).first()
        dim = max(vec_dim or 0, probes.agg(dim).first()[0] or 0)
        is_float32 = all(
            dict(df.dtypes)["embedding"] == "array<float>" for df in (vectors, probes)
        )
        return cls(n_rows, dim, max_norm, np.float32 if is_float32 else np.float64)

    def read(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row ids and a zero-padded float64 matrix of their embeddings."""
        lists = _get_column_array(rows, "embedding")
        matrix = np.zeros((len(lists), self.width))
        matrix[np.arange(self.width) < list_lengths(lists)[:, None]] = (
            lists.flatten().to_numpy()
        )
        return _get_column_array(rows, "vec_id").to_numpy(), matrix

    def pack(self, matrix: np.ndarray) -> pa.Array:
        """Serialize each row losslessly to binary, which Spark moves much faster than arrays."""
        values = matrix.astype(self.packing)
        binary_type = pa.binary(self.width * values.itemsize)
        rows = pa.Array.from_buffers(
            binary_type, len(values), [None, pa.py_buffer(values)]
        )
        return rows.cast(pa.binary())

    def unpack(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`read`, but deserialize the vectors from the ``packed`` column."""
        values = np.frombuffer(b"".join(rows["packed"].to_numpy()), self.packing)
        return rows["vec_id"].to_numpy(), values.reshape(-1, self.width).astype(
            np.float64
        )


def _ground_truth_ranks(
    space: _VectorSpace,
    curves: Sequence[HilbertCurve],
    vectors: DataFrame,
    queries: pa.Table,
    k: int,
) -> tuple[Places, Places] | None:
    """Return aligned curve ranks for each (query, exact neighbour) pair, or None if none exist."""
    exact = exact_neighbours(vectors, queries, k).select("query_id", "vec_id")
    exact = vectors.join(F.broadcast(store(exact, "true-neighbours").rows), "vec_id")
    exact = exact.dropDuplicates(["query_id", "vec_id"]).toArrow()
    if not len(exact):
        return None
    (query_ids, query_vecs), (ids, vecs) = space.read(
        queries.sort_by("vec_id")
    ), space.read(exact)
    points = np.vstack(
        (
            lift_to_unit_sphere(query_vecs, None),
            lift_to_unit_sphere(vecs, space.longest),
        )
    )
    keys = np.array([curve.keys(points, np.append(query_ids, ids)) for curve in curves])
    positions = np.array(
        [curve.positions(curve_keys) for curve, curve_keys in zip(curves, keys)]
    )
    ranks = _compute_key_ranks(space, curves, vectors, keys)
    indexers = np.searchsorted(query_ids, exact["query_id"].to_numpy()), slice(
        len(query_ids), None
    )
    return tuple(
        Places(positions[:, indexer], ranks[:, indexer]) for indexer in indexers
    )


def _compute_key_ranks(
    space: _VectorSpace,
    curves: Sequence[HilbertCurve],
    vectors: DataFrame,
    keys: np.ndarray,
) -> np.ndarray:
    """Count the vectors that sort before each key, given a small set of keys per curve.

    Scans all vectors, since a window can be much narrower than the gaps between sampled keys.
    """
    sorted_keys = np.sort(keys)
    shape = len(curves), keys.shape[1] + 1

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape, np.int64)
        for ids, matrix in map(space.read, slice_batches(batches)):
            points = lift_to_unit_sphere(matrix, space.longest)
            for curve, edges, histogram in zip(curves, sorted_keys, counts):
                np.add.at(
                    histogram,
                    np.searchsorted(edges, curve.keys(points, ids), "right"),
                    1,
                )
        yield {"gap": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        map_partitions(vectors, count_bins, "gap bigint, n bigint")
        .groupBy("gap")
        .sum("n")
    )
    bins, sizes = (column.to_numpy() for column in totals.toArrow().columns)
    ranks = (
        np.bincount(bins, sizes, math.prod(shape))
        .astype(np.int64)
        .reshape(shape)
        .cumsum(1)
    )
    return np.take_along_axis(
        ranks, np.array(list(map(np.searchsorted, sorted_keys, keys))), axis=1
    )


def _search_in_rounds(
    space: _VectorSpace,
    curves: Sequence[HilbertCurve],
    windows: KeyWindows,
    vectors: DataFrame,
    probes: DataFrame,
    k: int,
) -> DataFrame:
    """Return each probe's top ``k`` candidates across all curves.

    Each probe's current ``k``-th best score is passed to the next round as its ``floor``, so tasks
    only return candidates that could still enter the top ``k``.
    """
    results = vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA).limit(0)
    probes_with_floor = probes.withColumn("floor", F.lit(None).cast("double"))
    for start in range(0, len(curves), CURVES_PER_ROUND):
        round_curves = curves[start : start + CURVES_PER_ROUND]
        candidates = _search(
            space, round_curves, windows, vectors, probes_with_floor, k
        )
        top_k = store(_best(results.union(candidates), k), "found").rows
        floors = (
            top_k.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        results = top_k.drop("rank")
        probes_with_floor = probes.join(floors, "vec_id", "left")
    return results


def _search(
    space: _VectorSpace,
    curves: Sequence[HilbertCurve],
    windows: KeyWindows,
    vectors: DataFrame,
    probes: DataFrame,
    k: int,
) -> DataFrame:
    """Return each probe's top ``k`` candidates per window that score at least its ``floor``.

    A cell identifies one lane (hash bucket) within one stretch (key range) of one curve.
    """
    n_stretches = windows.n_stretches
    n_lanes = windows.n_lanes

    def assign_cells(
        is_query: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            ids, matrix = space.read(batch)
            points = lift_to_unit_sphere(matrix, None if is_query else space.longest)
            floors = batch["floor"] if is_query else pa.nulls(len(ids))
            columns = {"vec_id": ids, "packed": space.pack(matrix), "floor": floors}
            lanes = range(n_lanes) if is_query else [hash_to_slots(mix(ids), n_lanes)]
            for curve_idx, curve in enumerate(curves):
                keys = curve.keys(points, ids)
                stretches = curve_idx * n_stretches + windows.stretches(
                    curve.positions(keys)
                )
                for lane in lanes:
                    yield {
                        "cell": stretches * n_lanes + lane,
                        "key": keys ^ _SIGN_BIT,
                        **columns,
                    }

    def score_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for queries, window in slide(slice_batches(batches), windows.range_rows):
            floors = queries["floor"].fill_null(-math.inf).to_numpy()
            top_k = TopKDenseProducts(*space.unpack(queries), k, floors)
            top_k.meet(np.arange(len(queries)), *space.unpack(window))
            yield top_k.columns()

    def build_cell_rows(df: DataFrame, is_query: bool) -> DataFrame:
        assigned = map_partitions(
            df, partial(assign_cells, is_query), _CELL_ASSIGNMENT_SCHEMA
        )
        return assigned.withColumn("is_query", F.lit(is_query))

    # Consecutive cells go to the same task, so this range partitions by curve and key.
    n_cells = len(curves) * n_stretches * n_lanes
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cells, max(cores, len(curves) * space.n_rows // ROWS_PER_TASK))
    cell_rows = build_cell_rows(vectors, False).union(build_cell_rows(probes, True))
    cell_rows = cell_rows.repartitionById(
        n_tasks, (F.col("cell") * n_tasks / n_cells).cast("int")
    )
    sorted_rows = cell_rows.sortWithinPartitions(
        "cell", "key", "vec_id", "is_query"
    ).drop("key")
    return map_partitions(sorted_rows, score_windows, _CANDIDATE_SCHEMA)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    deduped = (
        candidates.select("query_id", "vec_id", "score")
        .repartition("query_id")
        .distinct()
    )
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _get_column_array(rows: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    return rows[name].combine_chunks() if isinstance(rows, pa.Table) else rows[name]
