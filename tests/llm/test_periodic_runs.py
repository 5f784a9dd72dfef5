from fractions import Fraction
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    split_words,
)
from tideline.llm import jobs
from tideline.llm.periodic_runs import RunLimits, collapse_runs, find_runs
from tideline.llm.words import Words


def brute_force_runs(words, limits=RunLimits()):
    """Find periodic runs by checking every period at every position."""
    symbols = np.unique([word + "." for word in words], return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // limits.min_repeats + 1):
        matches = np.concatenate(([0], symbols[period:] == symbols[:-period], [0]))
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            length = end - start + period
            if length >= max(limits.min_words, limits.min_repeats * period):
                period_by_span.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: (r[0], r[2]),
    )


def collapse_repeats(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def report(doc_id, words):
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        collapse_repeats(words, runs)
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def detect_runs(texts, limits=RunLimits()):
    runs = find_runs(Words.split(pa.array(map(" ".join, texts), pa.string())), limits)
    return list(zip(*(column.tolist() for column in runs)))


def repeated(parts):
    phrases = st.lists(parts, max_size=3).map("".join)
    return st.builds(
        lambda phrase, n_repeats: phrase * n_repeats, phrases, st.integers(1, 6)
    )


NESTED_REPEATS = st.recursive(st.text("abc", max_size=4), repeated, max_leaves=6)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=3),
    st.integers(0, 12),
    st.integers(2, 5),
)
def test_runs_from_maximal_pairs_match_brute_force(texts, min_words, min_repeats):
    limits = RunLimits(min_words, min_repeats)
    expected = [
        (i, *run)
        for i, text in enumerate(texts)
        for run in brute_force_runs(text, limits)
    ]
    assert detect_runs(texts, limits) == expected


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(2, 2), RunLimits(9, 3)])
def test_highly_repetitive_texts_match_brute_force(limits):
    fibonacci, previous = "a", "b"
    while len(fibonacci) < 1500:
        fibonacci, previous = fibonacci + previous, fibonacci
    texts = [
        fibonacci,
        random_words(Random(1), 2000, vocabulary=2),
        ("a" * 7 + "b") * 50,
    ]
    expected = [
        (i, *run)
        for i, text in enumerate(texts)
        for run in brute_force_runs(text, limits)
    ]
    assert detect_runs(texts, limits) == expected


def test_min_length_and_min_repeats_boundaries():
    texts = ["aaaaa", "aaaaaa", "abababa", "xababababay", "aaa", "aaa"]
    assert detect_runs(texts) == [(1, 0, 6, 1), (3, 1, 9, 2)]


def test_very_long_texts_avoid_quadratic_runtime():
    log_words = [
        word
        for n in range(20_000)
        for word in (f"u{n}", *"has just logged in from".split())
    ]
    texts = [["ha"] * 200_000, log_words * 2, log_words[:30_000] * 4]
    assert detect_runs(texts) == [(0, 0, 200_000, 1), (2, 0, 120_000, 30_000)]


def test_collapses_nested_runs_and_reports_first_top_run_on_tie(spark):
    nested = "Go " + "la la la la la la\tstop\n" * 4 + "La"
    tied = " ".join("ab" * 6 + "c" * 6)
    nearly_tied = " ".join(
        [*map(str, range(2000))] * 4 + ["0"] + [*map(hex, range(1500))] * 4 + ["0x0"]
    )
    rows = [(1, nested), (2, tied), (3, nearly_tied)]
    docs_df = create_documents_df(spark, rows)
    collapsed = collapse_runs(docs_df).filter("doc_id = 1").first()
    assert (collapsed.n_words, collapsed.n_dropped, collapsed.text) == (
        30,
        26,
        "Go la stop La",
    )
    assert collapsed.runs == [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    summaries = jobs.summarize_periodic_runs(docs_df).orderBy("doc_id").collect()
    assert [row[2:6] for row in summaries[1:]] == [
        (0, 12, 2, 6000),
        (8001, 6001, 1500, 4000),
    ]
    assert_rows(summaries, [report(doc_id, split_words(text)) for doc_id, text in rows])


def test_handles_edge_case_rows(odd_docs, no_docs):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(
        collapse_runs(odd_docs), [(i, len(w), 0, [], " ".join(w)) for i, w in tokenized]
    )
    assert_rows(
        jobs.summarize_periodic_runs(odd_docs.filter("doc_id = 1")), [report(1, [])]
    )
    assert jobs.summarize_periodic_runs(no_docs).count() == 0
    with pytest.raises(ValueError):
        RunLimits(min_repeats=1)


def test_job_matches_brute_force(spark, data_dir, corpus):
    rows = corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_rows(
        jobs.looping_text(spark, data_dir), [report(i, split_words(t)) for i, t in rows]
    )
