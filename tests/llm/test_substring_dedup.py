from random import Random

import pytest

from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    random_words,
    split_words,
)
from tideline.llm import substring_dedup
from tideline.llm.substring_dedup import remove_duplicate_substrings


def brute_force_dedup(rows, window_size):
    seen, removed_by_doc = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words, removed_by_doc[doc_id] = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_by_doc[doc_id].update(range(start, start + window_size))
            seen.add(window)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), removed_by_doc.get(doc_id, ())
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


@pytest.mark.parametrize(
    "size, minimiser, crowded", [(20, 6, 256), (20, 6, 3), (4, 4, 5)]
)
def test_matches_brute_force(spark, monkeypatch, size, minimiser, crowded):
    monkeypatch.setattr(substring_dedup, "MAX_BUCKET_RUNS", crowded)
    random = Random(size)
    passages = [random_words(random, length) for length in (8, 19, 20, 21, 60)]
    passages += [
        ["again"] * 45,
        ["a", "b"] * 30,
        random_words(random, 90, vocabulary=2),
    ]

    def generate_text():
        parts = [
            apply_random_edits(random, random.choice(passages), random.randint(0, 2))
            for _ in range(3)
        ]
        return "\n".join(" ".join(part + random_words(random, 3)) for part in parts)

    rows = [(doc_id, generate_text()) for doc_id in random.sample(range(1000), 120)]
    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), size, minimiser
    )
    assert_rows(deduplicated_df.drop("removed"), brute_force_dedup(rows, size))


def test_keeps_first_occurrence_and_is_case_sensitive(spark):
    rows = [(2, "x a b c y a b c"), (1, "a b c"), (3, "A b c")]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(
            create_documents_df(spark, rows), 3, 2
        ).collect()
    }
    assert list(map(tuple, rows_by_id[2].removed)) == [(1, 4), (5, 8)]
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3)] == [
        "a b c",
        "x y",
        "A b c",
    ]


def test_edge_cases(odd_docs, no_docs):
    assert_rows(
        remove_duplicate_substrings(odd_docs).drop("removed"),
        brute_force_dedup(EDGE_CASE_ROWS, 20),
    )
    assert remove_duplicate_substrings(no_docs).collect() == []
