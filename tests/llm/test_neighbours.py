from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tideline.llm import jobs, key_windows, neighbours, products
from tideline.llm.curves import hilbert_keys, lift_to_unit_sphere
from tideline.llm.key_windows import KeyWindows, Places, slide
from tideline.llm.neighbours import nearest_neighbours
from tideline.llm.products import TopKDenseProducts


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)
    return vectors_df.withColumns(
        dict.fromkeys(("score", "rank", "cell", "query_id"), F.lit("clash"))
    )


def recall(result_df, rows, k=20):
    """Return the mean recall@k, and assert that result counts, scores and order are correct."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    results_by_query, recalls = {}, []
    for row in sorted(result_df.collect()):
        results_by_query.setdefault(row.query_id, []).append(row)
    assert results_by_query.keys() == set(ids[ids % 20 == 0])
    for query_id, results in results_by_query.items():
        scores = dict(
            zip(ids, np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1])
        )
        del scores[query_id]
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        returned_ids = {row.vec_id for row in results}
        expected = [
            (vec_id, scores[vec_id]) for vec_id in ranked_ids if vec_id in returned_ids
        ]
        assert [(row.vec_id, row.score) for row in results] == expected
        assert [row.rank for row in results] == list(range(1, k + 1))
        recalls.append(len(returned_ids.intersection(ranked_ids[:k])) / k)
    return np.mean(recalls)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_embeddings_table(spark, data_dir, corpus):
    rows = corpus.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    assert recall(jobs.embedding_neighbours(spark, data_dir), rows) >= 0.9


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_window_covers_query_range_and_adjacent_ranges(batch_rows):
    rng = np.random.default_rng(0)
    cells = np.sort(rng.integers(4, size=300))
    is_query = rng.random(300) < 0.3
    table = pa.table({"cell": cells, "vec_id": np.arange(300), "is_query": is_query})
    with_duplicates = table.take(np.repeat(np.arange(300), rng.choice([1, 1, 9], 300)))
    actual = [
        (query_id, window["vec_id"].to_pylist())
        for queries, window in slide(with_duplicates.to_batches(batch_rows), 5)
        for query_id in queries["vec_id"].to_pylist()
    ]
    expected = []
    for query_id in np.flatnonzero(is_query):
        indexed_ids = np.flatnonzero(~is_query & (cells == cells[query_id]))
        range_index = (indexed_ids < query_id).sum() // 5
        expected.append(
            (
                query_id,
                indexed_ids[
                    max(range_index - 1, 0) * 5 : (range_index + 2) * 5
                ].tolist(),
            )
        )
    assert actual == expected


def test_windows_widen_only_until_target_recall_is_met(monkeypatch):
    windows = KeyWindows(n_rows=600, n_sampled=50, range_rows=10)
    origin = np.zeros((3, 4), int)
    ranks = np.array([[19, 20, 500, 500], [500, 5, 500, 39], [500, 500, 0, 500]])
    pairs = Places(origin, origin), Places(origin, ranks)
    assert windows.recall(*pairs) == 0.75
    assert windows.reaching(0.75, *pairs) == windows
    assert windows.reaching(1.0, *pairs) == KeyWindows(600, 50, 20)
    monkeypatch.setattr(key_windows, "MAX_RANGE_ROWS", 10)
    assert windows.reaching(1.0, *pairs) == KeyWindows(600, 50, 10, n_lanes=2)


def test_ties_prefer_smaller_id_across_blocks(monkeypatch):
    monkeypatch.setattr(products, "MAX_PRODUCTS", 50)
    rng = np.random.default_rng(0)
    matrix = rng.integers(-1, 2, (200, 3)).astype(float)
    query_ids = np.arange(10)
    top_k = TopKDenseProducts(query_ids, matrix[query_ids], 7)
    for ids in np.array_split(rng.permutation(200), 40):
        top_k.meet(query_ids, np.tile(ids, 2), matrix[np.tile(ids, 2)])
    expected = np.argsort(-matrix[query_ids] @ matrix.T, axis=1, kind="stable")[:, :7]
    assert top_k.columns()["vec_id"].tolist() == expected.ravel().tolist()


def test_score_threshold_keeps_ties_and_drops_lower_scores():
    ids = np.arange(5)
    candidates = np.array([[1.0], [2.0], [3.0], [3.0], [4.0]])
    top_k = TopKDenseProducts(ids[:2], np.ones((2, 1)), 4, np.array([3.0, 9.0]))
    top_k.meet(ids[:2], ids, candidates)
    assert top_k.columns()["query_id"].tolist() == [0, 0, 0]
    assert top_k.columns()["vec_id"].tolist() == [4, 2, 3]


def measure_search(spark, caplog, rows, **settings):
    """Run a search and return its recall, window size and number of curves."""
    caplog.set_level("INFO", neighbours.__name__)
    vectors_df = create_vectors_df(spark, rows)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), **settings
    )
    (plan,) = (
        record.args for record in caplog.records if record.name == neighbours.__name__
    )
    return recall(result_df, rows), *plan


def test_uniform_vectors_need_fewer_dot_products_than_full_scan(spark, caplog):
    rows = list(
        enumerate(
            lift_to_unit_sphere(
                np.random.default_rng(0).normal(size=(8000, 31)), None
            ).tolist()
        )
    )
    mean_recall, window_rows, n_curves = measure_search(
        spark, caplog, rows, n_curves=33
    )
    assert mean_recall >= 0.9
    assert n_curves * window_rows / len(rows) < 0.6


def test_oversized_windows_are_split_across_tasks(spark, caplog, monkeypatch):
    monkeypatch.setattr(key_windows, "MAX_RANGE_ROWS", 25)
    rows = list(enumerate(np.random.default_rng(0).normal(size=(2000, 31)).tolist()))
    mean_recall, window_rows, _ = measure_search(spark, caplog, rows, n_curves=3)
    assert mean_recall >= 0.9 and window_rows > 75


@pytest.mark.parametrize("range_rows", [20, 40])
def test_recall_with_clusters_varying_norms_and_duplicates(
    spark, caplog, monkeypatch, range_rows
):
    monkeypatch.setattr(key_windows, "MAX_RANGE_ROWS", range_rows)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 24))[rng.integers(30, size=4000)]
    matrix = (matrix + rng.normal(0, 0.3, matrix.shape)) * rng.uniform(
        0.8, 1, (4000, 1)
    )
    matrix[::3] = 1.3 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    mean_recall, window_rows, _ = measure_search(spark, caplog, rows)
    assert mean_recall >= 0.9 and window_rows < 200


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [-1.0, 0.0, 5.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_embeddings, 10)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), n_curves=2
    )
    assert_rows(result_df, [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)])
    for small_df in create_vectors_df(spark, rows[:1]), create_vectors_df(spark, []):
        assert nearest_neighbours(small_df, small_df, n_curves=2).collect() == []


@pytest.mark.parametrize("setting", [{"k": 0}, {"n_curves": 0}, {"target_recall": 1.1}])
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        nearest_neighbours(
            create_vectors_df(spark, []), create_vectors_df(spark, []), **setting
        )
