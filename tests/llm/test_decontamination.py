from random import Random

from tests.comparing import assert_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    random_words,
    split_words,
)
from tideline.llm import decontamination
from tideline.llm.decontamination import find_contamination

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text, True, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text, True, WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)) if doc_id is not None else ():
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        )


def test_matches_brute_force_across_item_lengths(spark):
    rng = Random(0)
    passages = [random_words(rng, length, 40) for length in [*range(1, 14), 30, 60]]
    passages += [
        ["same"] * 14,
        passages[-1][20:45],
        random_words(rng, 40, vocabulary=2),
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]

    def generate_text():
        edited_passage = apply_random_edits(
            rng, rng.choice(passages), rng.randint(0, 2)
        )
        words = (
            random_words(rng, rng.randint(0, 12), 400)
            + edited_passage[rng.randint(0, 2) :]
        )
        return rng.choice((" ", ", ", "-")).join(words * rng.randint(1, 2)).upper()

    rows = [(doc_id, generate_text()) for doc_id in range(400)]
    actual_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows(actual_df, brute_force_contamination(rows, items))


def test_deduplicates_seed_contexts_shared_by_all_items(spark):
    instruction = " ".join(random_words(Random(1), 40))
    items = [(item_id, f"{instruction} question{item_id}") for item_id in range(300)]
    seeds_df = decontamination._extract_item_seeds(
        create_benchmark_df(spark, items), 10, 5
    )
    shared_contexts_df = decontamination._group_seed_contexts(seeds_df).filter(
        "size(item_ids) = 300"
    )
    assert (
        300 * shared_contexts_df.count()
        == seeds_df.filter("position + 10 <= 40").count()
        > 0
    )
    rows = [
        (1, f"so {instruction}"),
        (2, items[7][1]),
        (3, items[7][1].split(maxsplit=31)[-1]),
    ]
    actual_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows(actual_df, brute_force_contamination(rows, items))


def test_ngrams_do_not_cross_document_boundaries(spark):
    benchmark_df = create_benchmark_df(spark, [(1, "a b c d e f g h i j")])
    docs = create_documents_df(spark, [(1, "a b c d e f g"), (2, "h i j")]).coalesce(1)
    assert_rows(
        find_contamination(docs, benchmark_df), [(1, 7, [], []), (2, 3, [], [])]
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = [
        (1, None),
        (2, "!?"),
        (3, "ONE"),
        (3, "ONE"),
        (None, "row"),
        (4, LONG_TEXT[-200:]),
    ]
    actual_df = find_contamination(odd_docs, create_benchmark_df(spark, items))
    assert_rows(actual_df, brute_force_contamination(EDGE_CASE_ROWS, items))
    assert_rows(
        find_contamination(odd_docs, create_benchmark_df(spark, [])),
        brute_force_contamination(EDGE_CASE_ROWS, []),
    )
    assert (
        find_contamination(no_docs, create_benchmark_df(spark, items)).collect() == []
    )
