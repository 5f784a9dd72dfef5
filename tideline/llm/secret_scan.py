"""Credential detection with regex rules and a conditional random field (CRF).

The rules cover the simple cases. The CRF assigns each token a BIO (begin, inside, outside) tag
based on its shape, the surrounding words and the file type, which also catches bearer tokens,
passwords in URLs and keys in unknown formats. It is trained on corpus snippets, labelled by the
rules and augmented with synthetic credentials and hard negatives, and on synthetic source code,
whose operators and long identifiers must not be flagged.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tideline.llm.arrays import span_coverage_mask, mix, runs, hash_to_slots
from tideline.llm.batches import (
    Columns,
    make_column_function,
    select_id_and_text,
    map_slices,
)
from tideline.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from tideline.llm.secret_examples import (
    generate_code,
    generate_benign_text,
    generate_secret,
)
from tideline.llm.training import hash_sample
from tideline.llm.words import NON_ASCII, Words, build_byte_class_table


class SecretRule(NamedTuple):
    """A regex whose last group captures a credential of at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int
    hint: str


# ``hint`` is a cheap prefilter that matches every text the full pattern matches.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        "(?i)passw|secret|token|api_?key",
    ),
    SecretRule("access", "(AKIA[A-Z0-9]+)", 18, "AKIA"),
    SecretRule("hex", "([0-9a-f]{16,})", 16, "[0-9a-f]{16}"),
)
TAGGER_KIND = "tagged"
KINDS = (*(rule.kind for rule in RULES), TAGGER_KIND)

REDACTED = "[REDACTED]"

# Each feature type is hashed into its own range of ``FEATURE_SLOTS`` slots.
N_FEATURE_KINDS = 12
FEATURE_SLOTS = 1 << 15

# Shorter spans are guessable, so they are not treated as secrets even if tagged.
MIN_TAGGED_CHARS = 8

# Lines per synthetic program, and per training example split from it.
_PROGRAM_LINES = 12
_EXAMPLE_LINES = 3

_WORD_BYTES = (string.ascii_letters + string.digits + "+/_-").encode() + NON_ASCII
_TOKEN_BYTE_CLASSES = build_byte_class_table(
    string.whitespace.encode(), _WORD_BYTES, b"=", b".", b"\"'"
)
_CHARACTER_KINDS = build_byte_class_table(
    string.digits.encode(),
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    b"_-",
    b"+/",
    NON_ASCII,
)
_KIND_BITS = bytes(1 << kind for kind in _CHARACTER_KINDS)
_DIGIT_BIT = _KIND_BITS[ord("0")]
_SYMBOL_BIT = _KIND_BITS[ord("=")]
_LENGTH_CLASSES = np.searchsorted(
    [2, 3, 5, 8, 10, 12, 16, 20, 24, 32], np.arange(33), "right"
)


class Span(NamedTuple):
    """A half-open range of code points."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    tagger: ChainCrf

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) for each input row.

        Spans are sorted by start, then in ``KINDS`` order. They include every full regex match
        and every tagged span not contained in one. A null or empty text has no spans. Memory
        usage is about 100 times the size of the text.
        """
        return_type = "array<struct<kind: string, start: int, end: int>>"
        spans = make_column_function(docs.sparkSession, self.find, return_type)("text")
        return select_id_and_text(docs).select("doc_id", spans.alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each run of overlapping or adjacent spans in ``text`` with a placeholder.

        A null text stays null. A numeric ``n_chars`` column is adjusted by the change in text
        length; other columns are unchanged.
        """

        def redact_texts(texts: pa.Array) -> pa.Array:
            spans_by_row = self.find(texts)
            redacted = [
                _redact_spans(texts[row].as_py(), spans)
                for row, spans in enumerate(spans_by_row)
                if spans
            ]
            mask = pa.array(list(map(bool, spans_by_row)))
            return pc.replace_with_mask(texts, mask, pa.array(redacted, texts.type))

        text = F.col("text").cast("string")
        updates = {
            "text": make_column_function(docs.sparkSession, redact_texts, "string")(
                text
            )
        }
        if "n_chars" in docs.columns and isinstance(
            docs.schema["n_chars"].dataType, NumericType
        ):
            length_delta = F.zeroifnull(F.length(updates["text"]) - F.length(text))
            updates["n_chars"] = F.col("n_chars") + length_delta
        return docs.withColumns(updates)

    def find(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule in RULES:
            has_hint = pc.match_substring_regex(texts, rule.hint)
            for row in pc.indices_nonzero(has_hint).to_pylist():
                matches = _find_matches(rule, texts[row].as_py())
                spans_by_row[row] += (
                    Span(rule.kind, *match.span()) for match in matches
                )
        for row, tagged_spans in self._tagged_spans(texts):
            spans_by_row[row] += _filter_tagged_spans(tagged_spans, spans_by_row[row])
        for spans in spans_by_row:
            spans.sort(key=lambda span: span.start)
        return spans_by_row

    def _tagged_spans(self, texts: pa.Array) -> Iterator[tuple[int, list[Span]]]:
        tokens = _Tokens(texts)
        words = tokens.words
        tags = self.tagger.tag(tokens.features(tokens.file_kinds()), words.counts)
        secret_idx = np.flatnonzero(tags != OUTSIDE)
        if not len(secret_idx):
            return
        gaps = secret_idx - np.arange(len(secret_idx))
        begins = np.cumsum(tags[secret_idx] == BEGIN)
        run_starts, lengths = runs(gaps, begins, words.rows[secret_idx])
        rows = words.rows[secret_idx[run_starts]]
        starts = words.code_points(words.starts[secret_idx[run_starts]], rows).tolist()
        ends = words.code_points(
            words.ends[secret_idx[run_starts] + lengths - 1], rows
        ).tolist()
        spans = [Span(TAGGER_KIND, *bounds) for bounds in zip(starts, ends)]
        for offset, size in zip(*runs(rows)):
            yield rows[offset], spans[offset : offset + size]


def fit_secret_scanner(
    docs: DataFrame,
    max_documents: int = 1500,
    context_chars: int = 60,
    n_backgrounds: int = 1,
) -> SecretScanner:
    """Train the tagger on at most ``max_documents`` documents, sampled by id hash.

    Every regex match becomes an example, with ``context_chars`` of context on each side. Each
    document also supplies background snippets at ``n_backgrounds`` evenly spaced positions and
    around as many of its numbers. Synthetic examples are generated regardless of corpus size, so
    training also works on a tiny or empty corpus.
    """
    docs = select_id_and_text(docs)
    sampled_ids = hash_sample(docs.select("doc_id").dropna(), max_documents)
    sample = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    extract = partial(
        _extract_snippets, reach=context_chars, n_backgrounds=n_backgrounds
    )
    snippets = map_slices(
        sample, extract, "snippet string, file_kind bigint"
    ).distinct()
    backgrounds = sorted(
        snippets.collect(), key=lambda row: (zlib.crc32(row[0].encode()), row)
    )
    return SecretScanner(_fit_tagger(backgrounds, 2 * max_documents, Random(0)))


def _fit_tagger(
    backgrounds: list[tuple[str, int]], n_synthetic: int, rng: Random
) -> ChainCrf:
    """Train the CRF on (snippet, file kind) pairs and about ``n_synthetic`` code examples."""
    examples = []
    for i in range(max(len(backgrounds), n_synthetic)):
        snippet, file_kind = (
            backgrounds[i % len(backgrounds)] if backgrounds else ("", 0)
        )
        examples.append((*_build_training_example(snippet, rng), file_kind))
    for _ in range(n_synthetic * _EXAMPLE_LINES // _PROGRAM_LINES):
        examples += _generate_program_examples(rng)
    texts, secret_spans, file_kinds = zip(*examples)

    tokens = _Tokens(pa.array(texts))
    features = np.column_stack(list(tokens.features(np.array(file_kinds))))
    tags = _tag_tokens(tokens.words, secret_spans)
    n_features = N_FEATURE_KINDS * FEATURE_SLOTS
    return ChainCrf.fit(features, tags, tokens.words.counts, n_features)


class _Tokens:
    """Word and symbol-run tokens, each with a bitmask of its character classes."""

    def __init__(self, texts: pa.Array):
        cased = Words.split(texts, _TOKEN_BYTE_CLASSES)
        self.words = Words(
            cased.data.lower(), cased.text_offsets, cased.starts, cased.ends
        )
        bits = np.frombuffer(cased.data.translate(_KIND_BITS) + b"\0", np.uint8)
        bounds = np.append(np.column_stack((cased.starts, cased.ends)), 0)
        self._bits = bits
        self._kinds = np.bitwise_or.reduceat(bits, bounds)[:-1:2].astype(np.int64)

    def file_kinds(self) -> np.ndarray:
        """Bucket each text by its symbol and digit token ratios to separate prose, code, data."""
        kinds = 0
        for bit in _SYMBOL_BIT, _DIGIT_BIT:
            n_matching = np.bincount(
                self.words.rows, self._kinds & bit > 0, len(self.words.counts)
            )
            ratios = n_matching / np.maximum(self.words.counts, 1)
            kinds = 4 * kinds + np.searchsorted([0.05, 0.25, 0.4], ratios)
        return kinds

    def features(self, file_kinds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array of per-token feature indices for each feature type."""
        words = self.words
        lengths = words.ends - words.starts
        shapes = 16 * self._kinds + _LENGTH_CLASSES[np.minimum(lengths, 32)]
        word_slots = hash_to_slots(words.hashes, FEATURE_SLOTS)
        no_space_before = self._shifted(words.ends + 1, -1) == words.starts + 1
        long = np.flatnonzero(lengths >= 8)
        prefixes, transition_rates = np.zeros((2, len(words)), np.int64)
        prefixes[long] = hash_to_slots(
            mix(words.leading_bytes(words.starts[long], 3)), FEATURE_SLOTS
        )
        # In eighths, capped at 1/2: random text exceeds that rate, and higher rates add no signal.
        transition_rates[long] = 1 + np.minimum(
            8 * self._kind_changes(long) // lengths[long], 4
        )
        features = (
            shapes,
            16 * shapes + transition_rates,
            transition_rates,
            prefixes,
            2 * self._shifted(shapes, -1) + no_space_before,
            self._shifted(2 * shapes + no_space_before, 1),
            128 * file_kinds[words.rows] + self._kinds,
            *(self._shifted(word_slots, offset) for offset in (-3, -2, -1, 0, 1)),
        )
        return (slots + kind * FEATURE_SLOTS for kind, slots in enumerate(features))

    def _kind_changes(self, token_idx: np.ndarray) -> np.ndarray:
        """Count the character class transitions within each of the given tokens."""
        transitions = np.flatnonzero(self._bits[1:] != self._bits[:-1])
        starts = self.words.starts[token_idx]
        inclusive_ends = self.words.ends[token_idx] - 1
        return np.searchsorted(transitions, inclusive_ends) - np.searchsorted(
            transitions, starts
        )

    def _shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead in the same text, or 0 if out of bounds."""
        shifted = np.roll(values, -offset)
        bounds = self.words.first
        for step in range(abs(offset)):
            edge = bounds[:-1] + step if offset < 0 else bounds[1:] - 1 - step
            shifted[edge[self.words.counts > step]] = 0
        return shifted


def _find_matches(rule: SecretRule, text: str) -> Iterator[re.Match]:
    matches = re.finditer(rule.pattern, text, re.ASCII)
    return (match for match in matches if len(match[match.lastindex]) >= rule.shortest)


def _filter_tagged_spans(
    tagged_spans: list[Span], rule_spans: list[Span]
) -> list[Span]:
    """Return the tagged spans that meet the minimum length and are not inside a rule match."""
    filtered, max_end = [], 0
    for span in sorted(rule_spans + tagged_spans, key=lambda span: span.start):
        if span.kind != TAGGER_KIND:
            max_end = max(max_end, span.end)
        elif span.end > max_end and span.end - span.start >= MIN_TAGGED_CHARS:
            filtered.append(span)
    return filtered


def _redact_spans(text: str, spans: list[Span]) -> str:
    segments, max_end = [], 0
    for span in spans:
        if span.start > max_end or not segments:
            segments.append(text[max_end : span.start])
        max_end = max(max_end, span.end)
    return REDACTED.join([*segments, text[max_end:]])


def _extract_snippets(batch: pa.RecordBatch, reach: int, n_backgrounds: int) -> Columns:
    """Extract context windows around every match and evenly spaced positions and numbers."""
    snippets, rows = [], []
    fractions = (np.arange(n_backgrounds) + 0.5) / n_backgrounds
    for row, text in enumerate(batch["text"].fill_null("").to_pylist()):
        numbers = [match.span() for match in re.finditer("[0-9]+", text)]
        anchors = [
            match.span() for rule in RULES for match in _find_matches(rule, text)
        ]
        anchors += [(int(fraction * len(text)),) * 2 for fraction in fractions]
        anchors += [
            numbers[int(fraction * len(numbers))] for fraction in fractions if numbers
        ]
        snippets += [
            text[max(start - reach, 0) : end + reach] for start, end in anchors
        ]
        rows += [row] * len(anchors)
    return {"snippet": snippets, "file_kind": _Tokens(batch["text"]).file_kinds()[rows]}


def _generate_program_examples(
    rng: Random,
) -> Iterator[tuple[str, list[tuple[int, int]], int]]:
    """Yield chunks of a synthetic program with its file kind, injecting credentials into some."""
    lines = [generate_code(rng) for _ in range(_PROGRAM_LINES)]
    (file_kind,) = _Tokens(pa.array(["\n".join(lines)])).file_kinds()
    for start in range(0, _PROGRAM_LINES, _EXAMPLE_LINES):
        first, *rest = lines[start : start + _EXAMPLE_LINES]
        before, secret, after = (
            generate_secret(rng) if rng.random() < 0.25 else ("", "", "")
        )
        yield *_build_labelled_example(
            f"{first}\n{before}", secret, "\n".join([after, *rest])
        ), file_kind


def _build_training_example(
    snippet: str, rng: Random
) -> tuple[str, list[tuple[int, int]]]:
    """Label a snippet's credentials. If it has none, inject a synthetic one or a hard negative."""
    words = snippet.split(" ")[1:-1]
    text = " ".join(words)
    spans = [
        match.span(match.lastindex)
        for rule in RULES
        for match in _find_matches(rule, text)
    ]
    if spans:
        return text, spans
    if rng.random() < 0.5:
        before, secret, after = generate_secret(rng)
    else:
        vocabulary = re.findall("[A-Za-z]+", text) or ["example"]
        before = generate_benign_text(rng, vocabulary)
        secret = ""
        after = ""
    position = rng.randint(0, len(words))
    return _build_labelled_example(
        " ".join([*words[:position], before]),
        secret,
        " ".join([after, *words[position:]]),
    )


def _build_labelled_example(
    prefix: str, secret: str, suffix: str
) -> tuple[str, list[tuple[int, int]]]:
    return prefix + secret + suffix, (
        [(len(prefix), len(prefix + secret))] if secret else []
    )


def _tag_tokens(
    words: Words, secret_spans: tuple[list[tuple[int, int]], ...]
) -> np.ndarray:
    """Assign BIO tags to tokens by their overlap with each text's code point ranges."""
    ranges = [
        (row << 32 | a, row << 32 | b)
        for row, spans in enumerate(secret_spans)
        for a, b in spans
    ]
    starts, ends = np.array(ranges, np.int64).reshape(-1, 2).T
    token_starts = words.rows << 32 | words.code_points(words.starts, words.rows)
    token_ends = words.rows << 32 | words.code_points(words.ends, words.rows)
    begin_idx = np.searchsorted(token_ends, starts, "right")
    tags = np.where(
        span_coverage_mask(len(words), begin_idx, np.searchsorted(token_starts, ends)),
        INSIDE,
        OUTSIDE,
    )
    tags[begin_idx] = BEGIN
    return tags
