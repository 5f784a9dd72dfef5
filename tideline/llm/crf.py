"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) token tagging."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tideline.llm.arrays import lengths_to_offsets, owners, concat_ranges
from tideline.llm.training import minimize_with_adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Emission scores of the padding token around each sequence, which force its tag to OUTSIDE.
_BOUNDARY_SCORES = np.array([0.0, -1e4, -1e4])

# Fraction of features dropped during training, so that no tag depends on a single feature.
DROPOUT = 0.3


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission weights per (feature, tag) and transition scores per tag pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        n_features: int,
        steps: int = 300,
        batch_size: int = 96,
    ) -> ChainCrf:
        """Fit the model by maximizing the conditional likelihood of concatenated tagged sequences.

        ``features`` has one row of feature indices per token.
        """
        weights = np.zeros((n_features, len(TAGS)), np.float32)
        transitions = np.zeros((len(TAGS), len(TAGS)))
        if not len(tags):
            return cls(weights, transitions)
        seen_features, features = np.unique(features, return_inverse=True)
        features = features.reshape(len(tags), -1)
        seen_weights = np.zeros((len(seen_features), len(TAGS)))
        starts = lengths_to_offsets(lengths)
        rng = np.random.default_rng(0)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(lengths), size=batch_size)
            token_indices = concat_ranges(starts[batch], lengths[batch])
            positions = concat_ranges(1, lengths[batch]), owners(lengths[batch])
            scores = np.tile(
                _BOUNDARY_SCORES, (lengths[batch].max() + 2, batch_size, 1)
            )
            batch_features = features[token_indices]
            dropout_mask = (rng.random((*batch_features.shape, 1)) >= DROPOUT) / (
                1 - DROPOUT
            )
            scores[positions] = np.einsum(
                "tfs,tfx->ts", seen_weights.take(batch_features, axis=0), dropout_mask
            )
            true_tags = np.full(scores.shape[:2], OUTSIDE)
            true_tags[positions] = tags[token_indices]
            tag_probs, transition_grad = compute_marginals(scores, transitions)
            np.subtract.at(transition_grad, (true_tags[:-1], true_tags[1:]), 1)
            residuals = tag_probs[positions] - np.eye(len(TAGS))[tags[token_indices]]
            feature_grads = residuals.T[..., None] * dropout_mask[..., 0]
            tag_grads = [
                np.bincount(batch_features.ravel(), grad.ravel(), len(seen_features))
                for grad in feature_grads
            ]
            return [
                np.column_stack(tag_grads) + 0.02 * seen_weights,
                transition_grad + 0.02 * transitions,
            ]

        minimize_with_adam(
            [seen_weights, transitions], compute_gradients, steps, rate=0.1
        )
        weights[seen_features] = seen_weights
        return cls(weights, transitions)

    def tag(self, features: Iterable[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Predict the most likely tags of concatenated sequences from one array per feature type."""
        scores = np.tile(_BOUNDARY_SCORES, (lengths.sum() + len(lengths), 1))
        positions = concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)
        scores[positions] = sum(
            self.weights.take(indices, axis=0) for indices in features
        )
        return viterbi(scores, self.transitions)[positions]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward-backward tag marginals by (position, sequence) and expected transition counts."""
    emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = emissions.copy()
    for step in range(1, len(scores)):
        forward[step] *= _normalize_rows(forward[step - 1]) @ exp_transitions
        backward[-step - 1] *= _normalize_rows(backward[-step]) @ exp_transitions.T
    beta = np.concatenate((backward[1:] @ exp_transitions.T, np.ones_like(scores[:1])))
    normalizers = (forward * beta).sum(axis=2, keepdims=True)
    transition_counts = exp_transitions * np.einsum(
        "tsa,tsb->ab", (forward / normalizers)[:-1], backward[1:]
    )
    return forward * beta / normalizers, transition_counts


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag sequence, given an OUTSIDE start state and an OUTSIDE last token."""
    path_scores = _best_path_scores(scores, transitions)
    tags = np.full(len(scores), OUTSIDE, np.int8)
    # When backtracking, the path can only leave the OUTSIDE tag at these few positions.
    candidate_ends = np.flatnonzero(
        (path_scores[:-1] + transitions[:, OUTSIDE]).argmax(axis=1) != OUTSIDE
    )
    decoded_from = len(scores)
    for position in candidate_ends[::-1].tolist():
        tag = OUTSIDE
        while 0 <= position < decoded_from:
            tag = tags[position] = (
                path_scores[position] + transitions[:, tag]
            ).argmax()
            decoded_from = position
            position = position - (tag != OUTSIDE)
    return tags


def _best_path_scores(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the score of the best path to each token and tag.

    The sequence is split into about sqrt(n) blocks, which are scored together for every possible
    entry tag and then combined. Even a very long text therefore needs few NumPy calls.
    """
    block_size = math.isqrt(len(scores)) + 1
    n_tags = len(TAGS)
    padded = np.pad(scores, ((0, block_size * block_size - len(scores)), (0, 0)))
    emissions = padded.reshape(block_size, block_size, n_tags).transpose(1, 2, 0)
    transition_scores = transitions[:, :, None]
    block_scores = np.empty((block_size, n_tags, n_tags, block_size))
    block_scores[0] = transition_scores + emissions[0]
    for step in range(1, block_size):
        block_scores[step] = (
            block_scores[step - 1, :, :, None] + transition_scores
        ).max(axis=1) + emissions[step]
    entry_scores = np.tile(_BOUNDARY_SCORES[:, None], block_size)
    for block in range(1, block_size):
        exit_scores = (
            entry_scores[:, None, block - 1] + block_scores[-1, :, :, block - 1]
        ).max(axis=0)
        entry_scores[:, block] = exit_scores - exit_scores.max()
    path_scores = (block_scores + entry_scores[:, None]).max(axis=1)
    return path_scores.transpose(2, 0, 1).reshape(-1, n_tags)[: len(scores)]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
