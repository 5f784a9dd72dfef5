import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from tideline.llm.arrays import HashIndex, mix, sliding_argmin
from tideline.llm.batches import slice_batches
from tideline.llm.words import Words

text_lists = st.lists(
    st.none() | st.text(" \n\x00aAbé漢", max_size=40), min_size=1, max_size=6
)
property_test_settings = settings(deadline=None, database=None, max_examples=200)


@property_test_settings
@given(text_lists)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [split_words(text, lower=True) for text in texts]
    flattened = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words))).to_pylist() == flattened
    assert (
        len(set(zip(flattened, words.hashes)))
        == len(set(flattened))
        == len(set(words.hashes))
    )


@property_test_settings
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 9))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    hashes = mix(np.array(values, np.int64))
    expected = [
        start + hashes[start : start + width].argmin()
        for start in range(len(values) - width + 1)
    ]
    assert sliding_argmin(hashes, width)[: len(expected)].tolist() == expected


def test_hash_index_finds_exactly_the_indexed_hashes():
    hashes = mix(np.arange(100_000))
    index = HashIndex(np.sort(hashes[::7]))
    query_positions, index_positions = index.find(hashes)
    assert query_positions.tolist() == list(range(0, 100_000, 7))
    assert (index.hashes[index_positions] == hashes[query_positions]).all()
    assert not len(HashIndex(hashes[:0]).find(hashes)[0])


def test_slice_batches_limits_byte_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 100] * 50 + [None, "y" * 5000, ""]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], 1000))
    assert pa.concat_batches(slices) == batch
    assert max(map(len, slices)) <= 10
