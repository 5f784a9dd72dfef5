from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    random_words,
    split_words,
)
from tideline.llm import bitmaps, jaccard_join, steps, tiles
from tideline.llm.arrays import mix
from tideline.llm.components import connected_components
from tideline.llm.jaccard_join import JaccardJoin
from tideline.llm.prefixes import SimilarityConfig


def shingles(text, size=5):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, size=5, percent=75):
    """Compare all document pairs and return the similarity links and their connected components."""
    shingles_by_doc = {
        doc_id: shingles(text, size) for doc_id, text in rows if doc_id is not None
    }
    links = [
        (left, right, len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(sorted(shingles_by_doc.items()), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    component_by_doc = {doc_id: doc_id for doc_id in shingles_by_doc}
    for left, right, _ in links:
        low, high = sorted((component_by_doc[left], component_by_doc[right]))
        component_by_doc = {
            doc_id: low if component == high else component
            for doc_id, component in component_by_doc.items()
        }
    return links, [
        (doc_id, len(shingles(text, size)), component_by_doc.get(doc_id))
        for doc_id, text in rows
    ]


def link_counts(rows, links):
    degrees = Counter(doc_id for link in links for doc_id in link[:2])
    return [(doc_id, degrees[doc_id]) for doc_id, _ in rows]


def generate_near_duplicates(seed):
    """Generate chains of edited texts near the similarity threshold, many with shared boilerplate."""
    rng, texts = Random(seed), []
    boilerplate = random_words(rng, 30)
    for _ in range(25):
        words = random_words(rng, rng.choice((2, 6, 12, 40, 150)))
        words += boilerplate * rng.randint(0, 1)
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            words = apply_random_edits(rng, words, rng.randint(0, 4))
    rng.shuffle(texts)
    return list(enumerate(texts))


def generate_templated_documents(n_docs):
    """Generate documents from a 200-word template with ten slots of eight possible values each.

    Two documents are linked when at least five of their slots match.
    """
    rng = Random(0)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for doc_id in range(n_docs):
        words[10::20] = (f"choice{rng.randrange(8)}" for _ in range(10))
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture
def n_verified(monkeypatch):
    """Record the number of distinct candidate pairs in each call to ``JaccardJoin._verify``."""
    original_verify = JaccardJoin._verify
    pair_counts = []

    def verify_spy(self, pairs):
        pair_counts.append(pairs.select("doc_id", "other_doc_id").distinct().count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return pair_counts


@pytest.mark.parametrize(
    "size, percent, combine_from", [(5, 75, (4, 20)), (2, 50, (6,))]
)
def test_links_and_clusters_match_brute_force(spark, size, percent, combine_from):
    rows = generate_near_duplicates(size)
    links, clusters = brute_force_jaccard_join(rows, size, percent)
    join = JaccardJoin(
        create_documents_df(spark, rows), SimilarityConfig(size, percent, combine_from)
    )
    duplicate_ids = {row.doc_id for row in join.copies.collect()}
    assert_rows(
        join.links(), [link for link in links if duplicate_ids.isdisjoint(link[:2])]
    )
    assert_rows(join.classes(), clusters)
    assert_rows(join.link_counts(), link_counts(rows, links))


def test_large_input_plan_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(jaccard_join, "MAX_KNOWN_FREQUENCIES", 40)
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 1000)
    rows = generate_near_duplicates(1)
    assert_rows(
        JaccardJoin(create_documents_df(spark, rows)).classes(),
        brute_force_jaccard_join(rows)[1],
    )


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_sets_at_threshold_share_signature_after_positional_filter(percent):
    config = SimilarityConfig(1, percent, (2, 4, 6))
    rng = np.random.default_rng(percent)

    def get_filtered_signatures(tokens):
        hashes = np.sort(mix(tokens))
        signatures = config.signatures(
            hashes, (hashes % np.uint64(frequency_range)).astype(int) + min_frequency
        )
        keys, n_missing = map(np.concatenate, zip(*signatures))
        return keys[len(tokens) - n_missing >= overlap]

    for _ in range(1500):
        union_size, frequency_range, min_frequency = rng.integers(1, (120, 8, 7))
        overlap, tokens = (
            -(-union_size * percent // 100),
            rng.permutation(10_000)[:union_size],
        )
        split = rng.integers(union_size - overlap + 1)
        assert np.isin(
            get_filtered_signatures(tokens[: split + overlap]),
            get_filtered_signatures(tokens[split:]),
        ).any()


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:79]).upper()),
        (3, " ".join(words[26:])),
    ]
    join = JaccardJoin(create_documents_df(spark, rows))
    assert_rows(join.classes(), [(1, 100, 1), (2, 75, 1), (3, 74, 3)])
    assert_rows(join.links(), [(1, 2, 0.75)])


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, n_verified):
    rng = Random(0)
    words = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, words, 2))) for doc_id in range(1500)
    ]
    clusters_df = JaccardJoin(create_documents_df(spark, rows)).classes()
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(n_verified) < 3 * len(rows)


def test_many_verification_rounds_and_small_tiles_match_brute_force(
    spark, monkeypatch, n_verified
):
    monkeypatch.setattr(jaccard_join, "FIRST_WAVE_PAIRS", 2)
    monkeypatch.setattr(tiles, "TILE_POSTINGS", 8)
    rows = generate_templated_documents(300)
    clusters = brute_force_jaccard_join(rows)[1]
    assert 20 < len({component for _, _, component in clusters}) < 200
    assert_rows(JaccardJoin(create_documents_df(spark, rows)).classes(), clusters)
    assert len(n_verified) > 3


def test_verified_pairs_grow_subquadratically_for_templated_documents(
    spark, monkeypatch
):
    original_with_task = jaccard_join._with_task
    pair_counts = []

    def with_task_spy(pairs, side):
        pair_counts[-1] += pairs.count()
        return original_with_task(pairs, side)

    monkeypatch.setattr(jaccard_join, "_with_task", with_task_spy)
    for n_docs in 1000, 4000:
        pair_counts.append(0)
        JaccardJoin(
            create_documents_df(spark, generate_templated_documents(n_docs))
        ).classes()
    assert pair_counts[1] < 4**2 / 2 * pair_counts[0] and pair_counts[1] < 30 * 4000


def test_skewed_bucket_is_joined_in_small_tiles_without_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_POSTINGS", 50)
    postings_df = spark.range(900).selectExpr("id AS doc_id", "least(id, 600) AS key")
    stored_postings = steps.store(postings_df, "postings")
    details_df = stored_postings.rows.select("doc_id")
    pairs_df = tiles.tiled_bucket_join(
        stored_postings.rows,
        stored_postings,
        tiles.bucket_sizes(stored_postings.rows),
        details_df,
    )
    tile_sizes = [
        row["count"]
        for row in pairs_df.groupBy("key", "row", "column").count().collect()
    ]
    assert (
        sum(tile_sizes)
        == pairs_df.select("doc_id", "other_doc_id").distinct().count()
        == 600 + 300**2
    )
    assert max(tile_sizes) < 2 * 50**2


def test_bitmap_distance_is_lower_bound_and_tight_for_small_differences():
    for n_shared, n_unique in (
        (0, 0),
        (500, 0),
        (500, 1),
        (500, 20),
        (0, 20),
        (9000, 3000),
    ):
        hashes = mix(np.arange(n_shared + 2 * n_unique))
        bitmap_pair = bitmaps.build_bitmaps(
            [hashes[n_unique:], hashes[: n_shared + n_unique]]
        ).to_pylist()
        hamming_distance = sum(
            ((left ^ right) % 2**64).bit_count() for left, right in zip(*bitmap_pair)
        )
        assert min(1.5 * n_unique, 200) <= hamming_distance <= 2 * n_unique


def test_star_and_dense_graph_pairs_are_balanced_across_tasks(spark):
    star_df = spark.range(1, 4001).selectExpr("0L AS left_id", "id AS right_id")
    dense_df = spark.range(40_000).selectExpr(
        "id div 200 AS left_id", "id % 200 + 200 AS right_id"
    )
    for pairs_df in star_df, dense_df:
        task_sizes = dict(
            jaccard_join._with_task(pairs_df, 4).groupBy("task").count().collect()
        ).values()
        assert len(task_sizes) == 16 and max(task_sizes) < 2 * sum(task_sizes) / 16


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    edge_case_join = JaccardJoin(odd_docs)
    empty_join = JaccardJoin(no_docs)
    links, clusters = brute_force_jaccard_join(EDGE_CASE_ROWS)
    assert_rows(edge_case_join.classes(), clusters)
    assert_rows(edge_case_join.link_counts(), link_counts(EDGE_CASE_ROWS, links))
    assert empty_join.classes().collect() == empty_join.link_counts().collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 140)), (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "left_id long, right_id long")
    )
    expected_star_rows = [(node, 100) for node in [*range(101, 140), 999]]
    assert_rows(
        components_df, [(node, 0) for node in range(1, 40)] + expected_star_rows
    )
