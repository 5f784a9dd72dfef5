"""A toxicity classifier trained to be invariant to identity terms.

Abusive text often mentions a group, so a naive classifier learns to flag the mention itself. To
counter this, each labelled sentence with an identity term is paired with copies that mention other
groups, and the squared logit difference is added to the loss (counterfactual logit pairing).

The model is a logistic regression on a text's words, word prefixes and length. It uses log counts
rather than relative frequencies, so a single insult is not diluted in a very long text and
repeated insults still carry more weight.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrays import (
    HashIndex,
    to_list_array,
    distinct,
    list_lengths,
    mix,
    owners,
    runs,
)
from tideline.llm.batches import (
    Columns,
    make_column_function,
    select_id_and_text,
    map_slices,
)
from tideline.llm.steps import store
from tideline.llm.training import minimize_with_adam, labelled_sample, sigmoid
from tideline.llm.words import ALPHANUMERIC, Words

# Terms for groups of people. Terms in the same row are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "turkish",
        "german",
        "french",
        "nigerian",
    ),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)

# Prefix lengths in bytes. Prefixes approximate stems, so inflected forms share features.
STEM_BYTES = (5, 7)

# Minimum G statistic to select a term as a feature; reached by chance about once in 10,000.
MIN_G_STATISTIC = 15.0

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_FEATURE_COLUMNS = ("terms", "amounts", "n_words")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression with one weight per vocabulary term, then a length weight and bias."""

    terms: HashIndex
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _DesignMatrix(*_extract_features(texts, self.terms)).times(self.weights)
        )

    def column(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        return make_column_function(spark, self.probabilities, "double")(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each input row, including duplicates and null ids.

        Scoring a text takes tens of times its size in memory.
        """
        score = self.column(docs.sparkSession, "text")
        return select_id_and_text(docs).select("doc_id", score.alias("score"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 30_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``); ``pairing`` is the swap penalty weight.

    Training uses at most ``max_rows`` documents and all their counterfactual pairs. Each is reduced
    to the terms associated with toxicity, with no cap on the number of terms. Duplicate texts add
    no information, so they count once per label. Null labels are ignored. If there are no toxic
    examples, every text scores below 0.5.
    """
    by_text_and_label = labelled_sample(docs, labels, max_rows).groupBy("text", "label")
    sample = store(
        by_text_and_label.agg(F.min("doc_id").alias("doc_id")), "toxicity-sample"
    ).rows
    terms = _select_toxic_terms(sample)

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features = zip(_FEATURE_COLUMNS, _extract_features(batch["text"], terms))
        return {"doc_id": batch["doc_id"], "label": batch["label"], **dict(features)}

    schema = "doc_id bigint, label int, terms array<int>, amounts array<double>, n_words bigint"
    examples = (
        map_slices(sample, featurize_batch, schema)
        .distinct()
        .toArrow()
        .sort_by("doc_id")
    )
    design = _DesignMatrix(
        *(examples[name].combine_chunks() for name in _FEATURE_COLUMNS)
    )
    targets = examples["label"].to_numpy()

    penalty_rows, penalty_cols, penalty_values = build_swap_penalty_matrix(
        sample, terms, identity_terms
    )

    # The prior shrinks weights toward zero, and its negative bias makes non-toxic the default.
    prior = np.append(np.zeros(len(terms.hashes) + 1), -2.0)
    weights = prior.copy()

    def compute_gradients() -> list[np.ndarray]:
        n_weights = len(weights)
        log_loss_grad = design.transposed_times(
            sigmoid(design.times(weights)) - targets, n_weights
        )
        penalty_grad = (
            2
            * pairing
            * np.bincount(
                penalty_rows, penalty_values * weights[penalty_cols], n_weights
            )
        )
        return [log_loss_grad + penalty_grad + 0.1 * (weights - prior)]

    minimize_with_adam([weights], compute_gradients, steps=600, rate=0.2)
    return ToxicityModel(terms, weights)


class IdentitySwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self._peers = {
            term: [other for other in category if other != term] or [term]
            for category in identity_terms
            for term in category
        }
        self.pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, self._peers))})\b"
        self._term = re.compile(self.pattern, re.ASCII)

    def pairs(self, text: str, n_swaps: int = 3) -> Iterator[tuple[str, str]]:
        """Yield ``n_swaps`` (original, counterfactual) pairs per sentence with an identity term."""
        for sentence in _SENTENCE_PATTERN.findall(text):
            if self._peers and self._term.search(sentence):
                base_seed = zlib.crc32(sentence.encode())
                for seed in range(base_seed, base_seed + n_swaps):
                    yield sentence, self._swap(sentence, seed)

    def _swap(self, sentence: str, seed: int) -> str:
        def replace_term(match: re.Match) -> str:
            replacements = self._peers[match[0].lower()]
            return replacements[seed % len(replacements)]

        return self._term.sub(replace_term, sentence)


class _DesignMatrix:
    """A sparse design matrix with columns for term log counts, log length and the intercept."""

    def __init__(
        self, terms: pa.ListArray, log_counts: pa.ListArray, n_words: ArrayLike
    ):
        self._rows = owners(list_lengths(terms))
        self._terms = terms.flatten().to_numpy().astype(np.int64)
        self._amounts = log_counts.flatten().to_numpy()
        self._dense = np.column_stack(
            (np.log1p(np.asarray(n_words) / 500), np.ones(len(terms)))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(
            self._rows, weights[self._terms] * self._amounts, len(self._dense)
        )
        return term_logits + (self._dense * weights[-2:]).sum(axis=1)

    def transposed_times(self, values: np.ndarray, n_weights: int) -> np.ndarray:
        term_sums = np.bincount(
            self._terms, values[self._rows] * self._amounts, n_weights - 2
        )
        return np.append(term_sums, values @ self._dense)


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix."""
    rows, hashes = [words.rows], [words.hashes]
    for prefix_bytes in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts >= prefix_bytes)
        rows.append(words.rows[long_words])
        hashes.append(
            mix(
                words.leading_bytes(words.starts[long_words], prefix_bytes),
                salt=prefix_bytes,
            )
        )
    return np.concatenate(rows), np.concatenate(hashes)


def _extract_features(
    texts: pa.Array, terms: HashIndex
) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
    """Return each text's in-vocabulary term ids, their log counts, and its word count."""
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    rows, hashes = _terms(words)
    matches, term_ids = terms.find(hashes)
    pairs, counts = np.unique(rows[matches] << 32 | term_ids, return_counts=True)
    rows, term_ids = np.divmod(pairs, 1 << 32)
    lengths = np.bincount(rows, minlength=len(texts))
    return (
        to_list_array(term_ids, lengths),
        to_list_array(np.log2(1 + counts), lengths),
        words.counts,
    )


def _select_toxic_terms(sample: DataFrame) -> HashIndex:
    """Select the terms that are significantly overrepresented in toxic documents, by a G-test."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        rows, hashes = _terms(Words.split(batch["text"], ALPHANUMERIC, lower=True))
        encoded = pa.array(hashes).dictionary_encode()
        pairs = distinct(encoded.indices.to_numpy().astype(np.int64) << 32 | rows)
        term_ids, rows = np.divmod(pairs, 1 << 32)
        toxic_counts = np.bincount(term_ids, batch["label"].to_numpy()[rows])
        return {
            "term": encoded.dictionary.to_numpy(),
            "n": runs(term_ids)[1],
            "toxic": toxic_counts,
        }

    # Long documents contain more terms, so weight the baseline toxic rate by text size.
    text_bytes = F.octet_length("text")
    (toxic_rate,) = sample.agg(
        F.try_divide(F.sum(text_bytes * F.col("label")), F.sum(text_bytes))
    ).first()
    n_docs, n_toxic = F.col("n"), F.col("toxic")
    expected = n_docs * (toxic_rate or 0.0)
    g_statistic = 2 * (
        _g_test_term(n_toxic, expected)
        + _g_test_term(n_docs - n_toxic, n_docs - expected)
    )
    selected_terms = (
        map_slices(sample, count_doc_frequencies, "term bigint, n bigint, toxic double")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter(
            (n_toxic > expected + (n_docs - expected) / 10)
            & (g_statistic >= MIN_G_STATISTIC)
        )
        .select("term")
        .toArrow()
    )
    return HashIndex(np.sort(selected_terms["term"].to_numpy().view(np.uint64)))


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0.0))


def build_swap_penalty_matrix(
    sample: DataFrame, terms: HashIndex, identity_terms: Sequence[Sequence[str]]
) -> tuple[np.ndarray, ...]:
    """Return the COO matrix (rows, columns, values) whose quadratic form is the swap penalty.

    The matrix sums the outer product of each counterfactual pair's difference in term log counts.
    Swaps only affect terms containing an identity term, so it stays small for any number of pairs.
    """
    swapper = IdentitySwapper(identity_terms)

    def sum_outer_products(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].filter(
            pc.match_substring_regex(batch["text"], swapper.pattern)
        )
        sentences = [
            sentence
            for text in texts.to_pylist()
            for pair in swapper.pairs(text)
            for sentence in pair
        ]
        term_ids, log_counts, _ = _extract_features(
            pa.array(sentences, pa.string()), terms
        )
        features = list(
            map(dict, map(zip, term_ids.to_pylist(), log_counts.to_pylist()))
        )
        sums = Counter()
        for delta in map(_feature_difference, features[::2], features[1::2]):
            sums.update(
                {(i, j): delta[i] * delta[j] for i, j in product(delta, repeat=2)}
            )
        row_indices, col_indices = np.array(list(sums), np.int64).reshape(-1, 2).T
        return {
            "one": row_indices,
            "other": col_indices,
            "product": list(sums.values()),
        }

    partial_sums = map_slices(
        sample, sum_outer_products, "one bigint, other bigint, product double"
    )
    matrix = partial_sums.groupBy("one", "other").sum("product").toArrow()
    sorted_entries = matrix.sort_by([("one", "ascending"), ("other", "ascending")])
    return tuple(column.to_numpy() for column in sorted_entries.columns)


def _feature_difference(
    one: dict[int, float], other: dict[int, float]
) -> dict[int, float]:
    changed_terms = sorted({term for term, _ in one.items() ^ other.items()})
    return {term: one.get(term, 0.0) - other.get(term, 0.0) for term in changed_terms}
