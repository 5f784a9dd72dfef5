from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    random_words,
    split_words,
)
from tideline.llm import jobs, simhash, steps
from tideline.llm.bit_planes import (
    to_bit_planes,
    find_close_pairs,
    find_lanes_within_radius,
)
from tideline.llm.simhash import SimHash, fingerprints


def reference_fingerprint(text, size=3):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in starts
    ]
    values = np.array(hashes, np.uint64)
    bits = [
        2 * np.count_nonzero(values >> np.uint64(bit) & 1) > len(hashes)
        for bit in range(64)
    ]
    return sum(2**bit for bit in range(63) if bits[bit]) - (2**63 if bits[63] else 0)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_links(values, radius=3):
    pairs = combinations(sorted(set(values)), 2)
    return [(a, b, distance(a, b)) for a, b in pairs if distance(a, b) <= radius]


def brute_force_classes(rows, radius=3):
    components = {value: {value} for _, value in rows}
    for left, right, _ in brute_force_links(components, radius):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    def min_doc_id(value):
        return min(
            (i for i, v in rows if v in components[value] and i is not None),
            default=None,
        )

    return [(doc_id, value, min_doc_id(value)) for doc_id, value in rows]


def fingerprint_rows(rows, size=3):
    return [(doc_id, reference_fingerprint(text, size)) for doc_id, text in rows]


def generate_nearby_fingerprints(random, n_values, n_bits=64):
    """Generate fingerprints that are each within Hamming distance 5 of an earlier one."""
    values = [random.getrandbits(64)]
    while len(values) < n_values:
        flipped_bits = random.sample(range(64 - n_bits, 64), random.randint(0, 5))
        values.append(random.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return np.array(values, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", range(8))
def test_bit_sliced_counters_match_hamming_distance(radius):
    values = generate_nearby_fingerprints(Random(radius), 400)
    bucket_ends = np.repeat([1, 64, 65, 130, 400], [1, 63, 1, 65, 270])
    actual = [
        pair
        for chunk in find_close_pairs(values, bucket_ends, radius)
        for pair in zip(*chunk)
    ]
    int_values = values.tolist()
    candidate_pairs = ((i, j) for i in range(400) for j in range(i + 1, bucket_ends[i]))
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if distance(int_values[i], int_values[j]) <= radius
    ]


def test_block_is_pruned_once_all_lanes_exceed_radius():
    planes = dict(enumerate(to_bit_planes(np.arange(64))))
    high_bit_planes = {bit: planes[bit] for bit in range(56, 64)}
    all_ones = np.array([-1])
    first_block = np.array([0])
    remaining, _ = find_lanes_within_radius(
        high_bit_planes, all_ones, first_block, all_ones, radius=3
    )
    assert not len(remaining)


def test_single_shingle_matches_spark_xxhash64_and_tied_bits_are_zero(spark):
    texts = ["Größe", "Two\twords", " three whole  words\n", "x" * 100, "a b c d"]
    shingles = ["größe", "two words", "three whole words", "x" * 100, "a b c", "b c d"]
    *single_hashes, abc_hash, bcd_hash = (
        spark.range(1).select(*(F.xxhash64(F.lit(s)) for s in shingles)).first()
    )
    actual_df = fingerprints(create_documents_df(spark, list(enumerate(texts))))
    assert_rows(actual_df, enumerate([*single_hashes, abc_hash & bcd_hash]))


@pytest.mark.parametrize("radius, size", [(3, 3), (0, 1), (6, 2)])
def test_links_and_classes_match_brute_force(spark, radius, size):
    random = Random(radius)
    originals = [random_words(random, 300) for _ in range(8)]
    texts = [
        apply_random_edits(random, random.choice(originals), random.randint(0, 6))
        for _ in range(300)
    ]
    rows = list(zip(random.sample(range(-500, 500), 300), map(" ".join, texts)))
    actual = SimHash(create_documents_df(spark, rows), radius, size)
    expected = fingerprint_rows(rows, size)
    assert_rows(
        actual.links(), brute_force_links((value for _, value in expected), radius)
    )
    assert_rows(actual.classes(), brute_force_classes(expected, radius))


def test_oversized_buckets_are_split_without_losing_links(spark, monkeypatch):
    random = Random(5)
    values = [
        *generate_nearby_fingerprints(random, 500, n_bits=14).tolist(),
        *generate_nearby_fingerprints(random, 300).tolist(),
    ]
    rows = list(enumerate(values + values[:1] * 400))
    fingerprints_df = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, size: docs)
    monkeypatch.setattr(simhash, "MAX_BUCKET_SIZE", 40)
    monkeypatch.setattr(steps, "MAX_HOT_KEYS", 20)
    actual = SimHash(fingerprints_df)
    levels = list(actual._small_buckets())
    bucket_sizes = [
        row["count"]
        for level in levels
        for row in level.groupBy("bucket").count().collect()
    ]
    assert len(levels) > 1 and max(bucket_sizes) <= 40
    assert_rows(actual.links(), brute_force_links(values))
    assert_rows(actual.classes(), brute_force_classes(rows))


def test_edge_cases(spark, no_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (4, "another text under an id that is taken"),
        (None, "ONE"),
    ]
    assert_rows(
        SimHash(create_documents_df(spark, rows)).classes(),
        brute_force_classes(fingerprint_rows(rows)),
    )
    assert SimHash(no_docs).classes().count() == 0
    with pytest.raises(ValueError):
        SimHash(no_docs, radius=-1)


def test_fingerprint_classes_job_matches_brute_force(spark, data_dir, corpus):
    classes = brute_force_classes(
        fingerprint_rows(corpus.sql("SELECT doc_id, text FROM documents").fetchall())
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", class_id)
        for doc_id, value, class_id in classes
    ]
    assert_rows(jobs.fingerprint_classes(spark, data_dir), expected)
