"""Tests for secret scanning and redaction. All credentials are synthetic."""

import re
import sysconfig
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tideline.llm import jobs, secret_scan
from tideline.llm.crf import OUTSIDE, compute_marginals, viterbi
from tideline.llm.secret_scan import REDACTED, TAGGER_KIND, fit_secret_scanner

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 12]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark, data_dir):
    return fit_secret_scanner(jobs.read_corpus_table(spark, data_dir, "documents"))


def test_pattern_matches_at_length_boundaries(scanner):
    texts = [
        "🙂é API_KEY' : 'abcdefghijkl' apikey=abcdefghijk",
        "token=token=abc secret=short password:\nabcdefghijklm toKen=abcdefghijklm",
        "AKIA" + "A" * 13 + " xAKIA" + "0" * 14 + " AKIA" + "1" * 16,
        "0123456789abcde 0123456789abcdefg 0123456789ABCDEF",
    ]
    for text, spans in zip(texts, scanner.find(pa.array(texts))):
        assert [
            span for span in spans if span.kind != TAGGER_KIND
        ] == find_pattern_spans(text)


@pytest.mark.parametrize(
    "before, secret, after",
    [
        ("Größe: send Authorization: Bearer ", "q7Zt2LmX9vRb4KdW8sYc1NhE", " with it"),
        ("we pushed ", "ghp_x4Tq9ZbL2mVc7RkD1sYw8NhE5uJa3FgP6oBi", " by mistake"),
        ("use db://user:", "Xk29fjQp7Lm3", "@host/db today"),
        ('{"private_key": "', "Zm9vQmFyMTIz/aXc4UXJ0+WnA3TGs5RHMyVg==", '", "n": 1}'),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(scanner, before, secret, after):
    (spans,) = scanner.find(pa.array([before + secret + after]))
    assert spans == [(TAGGER_KIND, len(before), len(before + secret))]


def test_benign_text_has_no_false_positives(scanner):
    texts = [
        "The secret of a good password is length. Internationalization matters, too.",
        "Mail anna.82@mail3.example.com or call +1 (555) 010-9999 before 2031-04-05.",
        "See https://www.example.org/docs/2020?page=12 and /usr/share/dict_files/words2.py",
    ]
    assert scanner.find(pa.array(texts)) == [[], [], []]


def test_tagger_has_low_false_positive_rate_on_stdlib_source(scanner):
    files = sorted(Path(sysconfig.get_path("stdlib")).glob("*.py"))
    sources = [file.read_text("utf-8", "replace") for file in files]
    spans = (span for text in sources for span in scanner.find(pa.array([text]))[0])
    assert sum(map(len, sources)) > 10**6
    assert (
        sum(span.kind == TAGGER_KIND for span in spans)
        <= sum(map(len, sources)) / 10**6
    )


def test_detects_only_the_credential_in_config_file(scanner):
    secret = "T7xq2Lw9ZkP4mVb8RdN3"
    text = (
        "[database]\nhost = db-01.example.org\nmax_connections_per_pool=128\nsslMode: verify-full\n"
        f'# ==========\nexport CACHE_DIR="${{HOME}}/cache"\npassphrase: {secret}\n'
        '{"passwordMinLength": 12, "tokenEndpointAuthMethod": "client_secret_basic"}\n'
    )
    assert [text[start:end] for _, start, end in scanner.find(pa.array([text]))[0]] == [
        secret
    ]


def test_detects_secrets_in_very_long_text(scanner):
    pattern_secret = "token=" + "Zy" * 7
    tagger_secret = "q7Zt2LmX9vRb4KdW8sYc1NhE"
    filler = "Größe is nothing but a word. " * 40_000
    text = f"{filler}{pattern_secret} {filler}Authorization: Bearer {tagger_secret} {filler}"
    (spans,) = scanner.find(pa.array([text]))
    assert [text[start:end] for _, start, end in spans] == [
        pattern_secret,
        tagger_secret,
    ]


def test_training_snippets_cover_every_match_in_sampled_document():
    secrets = [f"{digit:x}" * 300 for digit in range(1, 6)]
    batch = pa.record_batch({"text": [(" word" * 99 + " ").join(secrets)]})
    snippets = secret_scan._extract_snippets(batch, reach=10, n_backgrounds=1)[
        "snippet"
    ]
    assert all(any(secret in snippet for snippet in snippets) for secret in secrets)


def test_redaction_updates_n_chars_only_if_numeric(spark, scanner):
    docs_df = create_documents_df(spark, [(1, f"é {'0f' * 9}"), (2, None)])
    numeric_df = scanner.redact(docs_df.withColumn("n_chars", F.length("text")))
    assert_rows(
        numeric_df.select("doc_id", "n_chars"), [(1, 2 + len(REDACTED)), (2, None)]
    )
    non_numeric_df = scanner.redact(docs_df.withColumn("n_chars", F.lit("many")))
    assert_rows(non_numeric_df.select("n_chars"), [("many",)] * 2)


def test_redaction_merges_overlaps_and_keeps_other_columns(spark, scanner):
    rows = [(1, f"é token={'ab12' * 6} and {'0f' * 9}"), (2, None), (3, "plain")]
    docs_df = create_documents_df(spark, rows)
    redacted_df = scanner.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(1, f"é {REDACTED} and {REDACTED}"), *rows[1:]],
    )


def test_job_reports_every_pattern_match(spark, data_dir, corpus):
    def build_expected_row(doc_id, text):
        spans = find_pattern_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        return doc_id, *counts, sha256(serialized.encode()).hexdigest()

    rows = corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_rows(
        jobs.secret_spans(spark, data_dir).drop("spans"),
        [build_expected_row(*row) for row in rows],
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = fit_secret_scanner(odd_docs).scan(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and dict(rows)[1] == dict(rows)[2] == []
    untrained_scanner = fit_secret_scanner(no_docs)
    assert untrained_scanner.scan(no_docs).collect() == []
    assert untrained_scanner.find(pa.array([None, ""], pa.string())) == [[], []]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in [*range(1, 8)] * 12:
        emissions = rng.normal(0, 2, (length, 3))
        transitions = rng.normal(0, 2, (3, 3))
        emissions[-1] = 0, -1e4, -1e4
        paths = np.array(list(product(range(3), repeat=length)))
        path_scores = emissions[np.arange(length), paths].sum(axis=1)
        path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        scores_with_start = path_scores + transitions[OUTSIDE, paths[:, 0]]
        assert (
            viterbi(emissions, transitions).tolist()
            == paths[scores_with_start.argmax()].tolist()
        )

        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        one_hot = np.eye(3)[paths]
        unary_marginals, pairwise_marginals = compute_marginals(
            emissions[:, None], transitions
        )
        assert np.allclose(
            unary_marginals[:, 0], np.einsum("p,pta->ta", path_probs, one_hot)
        )
        adjacent_labels = one_hot[:, :-1], one_hot[:, 1:]
        assert np.allclose(
            pairwise_marginals, np.einsum("p,pta,ptb->ab", path_probs, *adjacent_labels)
        )
