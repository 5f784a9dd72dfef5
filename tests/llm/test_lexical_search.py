import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    split_words,
)
from tideline.llm import jobs, lexical_search
from tideline.llm.lexical_search import Bm25, search
from tideline.llm.norm_buckets import SparseVectors, TopKSparseProducts


def extract_terms(text):
    return split_words(
        text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    )


def brute_force_top_k(rows, queries, k=20, k1=12, b=25):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_docs = len(docs)
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)

    def bm25_score(terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms
            if term in counts
        )

    for item_id, text in set(queries):
        terms = extract_terms(text)
        scores = sorted(
            (-bm25_score(terms, counts), i) for i, counts in docs if i is not None
        )
        yield from (
            (item_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1) if s
        )


def create_queries_df(spark, queries, id_type="bigint"):
    queries_df = spark.createDataFrame(
        queries, f"item_id {id_type}, text string"
    ).coalesce(2)
    return queries_df.withColumns(
        dict.fromkeys(("doc_id", "rank", "block"), F.lit("clash"))
    )


def generate_skewed_text(rng, n_words):
    return " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(n_words))


def to_sparse_vectors(matrix):
    rows, coordinates = np.nonzero(matrix)
    return SparseVectors(
        np.count_nonzero(matrix, axis=1), coordinates, matrix[rows, coordinates]
    )


def search_top_k(queries, vectors, k):
    top_k = TopKSparseProducts(
        to_sparse_vectors(queries), queries.shape[1], k, np.ones(len(queries), np.int64)
    )
    ids = np.flatnonzero(vectors.any(axis=1))
    for batch_ids in np.array_split(
        ids[np.argsort(-to_sparse_vectors(vectors[ids]).norms)], 3
    ):
        top_k.search(batch_ids, to_sparse_vectors(vectors[batch_ids]))
    expected = [
        [query_index, i, products[i]]
        for query_index, products in enumerate(queries @ vectors.T)
        for i in np.argsort(-products, kind="stable")[:k]
        if products[i]
    ]
    assert top_k.best.T.tolist() == expected
    return top_k


def test_bucket_and_coordinate_pruning_preserves_results():
    rng = np.random.default_rng(0)
    queries = rng.integers(1, 4, (50, 60)) * (rng.random((50, 60)) < 0.2)
    vectors = rng.integers(1, 100, (3000, 60)) * (rng.random((3000, 60)) < 0.3)
    top_k = search_top_k(queries, vectors * 2 ** rng.integers(0, 8, (3000, 1)), k=5)
    assert top_k.n_bounded < 50 * 3000 / 2 and top_k.n_scored < top_k.n_bounded / 10


def test_ranks_products_exactly_beyond_double_precision():
    vectors = 2**58 + np.random.default_rng(1).integers(0, 4, (200, 3))
    search_top_k(np.array([[1, 1, 1], [3, 0, 1], [0, 0, 0]]), vectors, k=7)


def test_tie_at_cauchy_schwarz_bound_prefers_smaller_id():
    vectors = np.array([[7, 7, 7, 0], [21, 0, 0, 90], [0, 21, 0, 50]])
    search_top_k(np.array([[1, 1, 1, 0]]), vectors, k=1)


@pytest.mark.parametrize("k, k1, b", [(20, 12, 25), (1, 0, 100), (500, 20, 0)])
def test_search_matches_brute_force(spark, k, k1, b):
    rng = Random(k)
    texts = [generate_skewed_text(rng, rng.choice([1, 3, 30, 300])) for _ in range(400)]
    rows = list(zip(rng.sample(range(-999, 999), 600), texts + [texts[0]] * 200))
    queries = [
        (n, generate_skewed_text(rng, rng.randint(1, 25))) for n in range(25)
    ] + [(25, texts[0])]
    result_df = search(
        create_documents_df(spark, rows),
        create_queries_df(spark, queries),
        k,
        Bm25(k1, b),
    )
    assert_rows(result_df, brute_force_top_k(rows, queries, k, k1, b))


def test_handles_edge_case_rows_across_query_blocks(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 2000)
    texts = [None, "", "?!", "unheard", "ONE, one", "größe_漢字", "an id", LONG_TEXT]
    queries = [
        *zip("abcdefgh", texts),
        *[("twice", "row")] * 2,
        ("twice", "tail"),
        (None, "zero"),
    ]
    result_df = search(odd_docs, create_queries_df(spark, queries, "string"))
    assert_rows(result_df, brute_force_top_k(EDGE_CASE_ROWS, queries))


def test_empty_inputs_return_no_rows(spark, odd_docs, no_docs):
    for docs_df, queries in (
        (no_docs, [(1, "one")]),
        (odd_docs, []),
        (odd_docs, [(1, "...")]),
    ):
        result_df = search(docs_df, create_queries_df(spark, queries))
        assert (
            result_df.columns == ["item_id", "rank", "doc_id", "score"]
            and result_df.count() == 0
        )
    with pytest.raises(ValueError):
        search(no_docs, create_queries_df(spark, []), k=0)


def test_job_matches_brute_force(spark, data_dir, corpus):
    rows = corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    queries = corpus.sql("SELECT item_id, text FROM benchmark").fetchall()
    result_df = jobs.benchmark_search(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(result_df, brute_force_top_k(rows, queries))
