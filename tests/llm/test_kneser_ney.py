import json
import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, split_words
from tideline.llm import hash_arrays, kneser_ney, routed_lookups
from tideline.llm.arrays import mix, sort_hashes
from tideline.llm.hash_arrays import ShardedHashTable
from tideline.llm.kneser_ney import fit_language_model, load_language_model
from tideline.llm.steps import store

START, END = 0, 1


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text, lower=True) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney (Chen and Goodman)."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.totals = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            n, estimates = Counter(counts.values()), [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        for context, word_counts in self.followers.items():
            discounts = [
                self.discounts[len(context) + 1][min(count, 3)]
                for count in word_counts.values()
            ]
            self.totals[context] = sum(word_counts.values()), sum(discounts)

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:])
            if ngram[1:]
            else 1 / (len(self.followers[()]) + 1)
        )
        if ngram[:-1] not in self.totals:
            return backoff_prob
        (total, discount_mass), count = self.totals[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(ngram))
            for ngram in extract_ngrams(text, self.order)
        )


def generate_zipf_texts(n_texts):
    rng = Random(0)
    lengths = (rng.randint(0, 60) for _ in range(n_texts))
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(n)) for n in lengths
    ]


@pytest.mark.parametrize("order, pass_bytes", [(2, 10**9), (3, 12_000), (4, 10**9)])
def test_scores_match_reference_model(spark, monkeypatch, order, pass_bytes):
    monkeypatch.setattr(kneser_ney, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 8000)
    rows = list(enumerate(generate_zipf_texts(400)))
    model = fit_language_model(create_documents_df(spark, rows[:300]), order)
    reference = ReferenceKneserNey([text for _, text in rows[:300]], order)
    result_df = model.score(create_documents_df(spark, rows)).select("doc_id", "score")
    assert_rows(result_df, [(doc_id, reference.score(text)) for doc_id, text in rows])


def test_model_too_large_for_worker_is_scored_per_shard(spark, monkeypatch, no_docs):
    for name, value in {
        "PASS_BYTES": 12_000,
        "SHARD_BYTES": 2000,
        "MAX_MAPPED_FILES": 9,
    }.items():
        monkeypatch.setattr(kneser_ney, name, value)
    rows = [*enumerate(generate_zipf_texts(400)), *EDGE_CASE_ROWS]
    model = fit_language_model(create_documents_df(spark, rows[:300]))
    reference = ReferenceKneserNey([text for _, text in rows[:300]], 3)
    docs_df = create_documents_df(spark, rows)
    assert not model.layout.fits_every_worker() and model.score(no_docs).collect() == []
    routed_rows = model.score(docs_df).collect()
    scores = [(row.doc_id, row.score) for row in routed_rows]
    assert_rows(scores, [(doc_id, reference.score(text)) for doc_id, text in rows])
    monkeypatch.undo()
    assert_rows(routed_rows, model.score(docs_df).collect())


def test_large_model_shuffles_documents_in_small_batches(spark, monkeypatch):
    batches = []

    def store_spy(df, label):
        batches.append(store(df, label))
        return batches[-1]

    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 12_000)
    monkeypatch.setattr(kneser_ney, "MAX_MAPPED_FILES", 1)
    monkeypatch.setattr(routed_lookups, "WAVE_BYTES", 12_000)
    monkeypatch.setattr(routed_lookups, "store", store_spy)
    # These texts produce n-gram counts on both sides of the one-byte limit.
    repetitive_texts = [f"loop{n} " * n for n in (255, 256, 257, 258)]
    rows = list(enumerate([*generate_zipf_texts(300), *repetitive_texts]))
    docs_df = create_documents_df(spark, rows)
    reference = ReferenceKneserNey([text for _, text in rows], 3)
    result_df = fit_language_model(docs_df).score(docs_df).select("doc_id", "score")
    assert_rows(result_df, [(doc_id, reference.score(text)) for doc_id, text in rows])
    batch_sizes = [batch.n_rows for batch in batches]
    assert sum(batch_sizes) == len(rows) and max(batch_sizes) < 0.4 * len(rows)


def test_scores_are_unchanged_when_metadata_lacks_shrinkage(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(kneser_ney, "PASS_BYTES", 4000)
    monkeypatch.setattr(kneser_ney, "PASS_SHRINKAGE", 0.75)
    texts = generate_zipf_texts(50)
    model_dir = tmp_path / "model"
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    original_dumps = json.dumps

    def dumps_without_shrinkage(value, **kwargs):
        return original_dumps(value, **kwargs).replace(', "shrinkage": 0.75', "")

    monkeypatch.setattr(json, "dumps", dumps_without_shrinkage)
    fit_language_model(docs_df, folder=str(model_dir))
    monkeypatch.undo()
    assert "shrinkage" not in (model_dir / "model.json").read_text()
    model = load_language_model(spark, str(model_dir))
    assert (model.layout.n_passes, model.layout.shrinkage) == (2, 0.75)
    result_df = model.score(docs_df).select("doc_id", "score")
    assert_rows(
        result_df, list(enumerate(map(ReferenceKneserNey(texts, 3).score, texts)))
    )


def test_full_hashes_avoid_truncated_hash_collisions(folder):
    stored_hash = mix(np.arange(1))
    table = ShardedHashTable(folder, n_shards=1, n_fields=1, whole_hashes=True)
    table.write(0, 0, stored_hash, np.array([[7]]))
    assert table.lookup(
        0, np.append(stored_hash, stored_hash ^ np.uint64(1 << 40))
    ).tolist() == [[7, 0]]
    assert hash_arrays._fetch_shard(f"{folder}/000000.arrow").tails == stored_hash


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(generate_zipf_texts(100), 3)
    vocabulary = [*model.followers[()], "unknown"]
    for context in (
        (START, START),
        ("w1", "w2"),
        ("unknown", "w1"),
        ("unknown", "unknown"),
    ):
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_handles_edge_case_rows(odd_docs, no_docs):
    model = fit_language_model(odd_docs)
    reference = ReferenceKneserNey([row[1] for row in EDGE_CASE_ROWS], 3)
    expected = [
        (doc_id, len(split_words(text)) + 1, reference.score(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(model.score(odd_docs).select("doc_id", "n_tokens", "score"), expected)
    assert model.score(no_docs).collect() == []
    untrained_scores_df = fit_language_model(no_docs).score(odd_docs)
    assert_rows(
        untrained_scores_df.select("n_known", "score", "base_score").distinct(),
        [(0, 0.0, 0.0)],
    )


def test_saved_model_is_relocatable_and_never_overwritten(spark, tmp_path):
    texts = generate_zipf_texts(50)
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    reference = ReferenceKneserNey(texts, 3)
    fit_language_model(docs_df, folder=str(tmp_path / "fitted"))
    moved_dir = str((tmp_path / "fitted").rename(tmp_path / "moved model"))
    with pytest.raises(FileExistsError):
        fit_language_model(docs_df.limit(1), folder=moved_dir)
    with pytest.raises(FileNotFoundError):
        load_language_model(spark, str(tmp_path))
    result_df = (
        load_language_model(spark, moved_dir).score(docs_df).select("doc_id", "score")
    )
    assert_rows(result_df, list(enumerate(map(reference.score, texts))))


@pytest.mark.parametrize("size", [0, 1, 4096, 5000])
def test_sort_hashes_is_stable_with_duplicates_and_low_bit_differences(size):
    rng = np.random.default_rng(0)
    hashes = mix(rng.integers(0, 50, size)) ^ rng.integers(0, 8, size, np.uint64)
    sorted_hashes, order = sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(hashes.tolist())
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()


def test_hash_table_write_is_idempotent_and_missing_keys_return_zero(folder):
    hashes = np.sort(mix(np.arange(20_000)))
    values = np.vstack((np.arange(20_000) % 700, np.full(20_000, 2**40))) * (
        np.arange(20_000) % 2
    )
    table = ShardedHashTable(folder, n_shards=1, n_fields=2)
    for _ in range(2):
        table.write(0, 0, hashes[1::2], values[:, 1::2])
    assert (table.lookup(0, hashes) == values).all()
