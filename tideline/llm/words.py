"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tideline.llm.arrays import (
    to_list_array,
    combine,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
)

NON_ASCII = bytes(range(128, 256))


def build_byte_class_table(*groups: bytes) -> bytes:
    """Map each byte to the index of the first group containing it, or ``len(groups)`` if none."""
    groups += (bytes(range(256)),)
    return bytes([byte in group for group in groups].index(True) for byte in range(256))


# A tokenization rule maps bytes to classes. A word is a run of one class; class 0 is the delimiter.
_WHITESPACE_BYTES = string.whitespace.encode()
_ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode() + NON_ASCII
NON_SPACE = build_byte_class_table(_WHITESPACE_BYTES)
ALPHANUMERIC = bytes(byte in _ALPHANUMERIC_BYTES for byte in range(256))
WORDS_AND_SYMBOLS = build_byte_class_table(_WHITESPACE_BYTES, _ALPHANUMERIC_BYTES)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def cut(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the strings between consecutive byte offsets, which must not split a character."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


@dataclass
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, rule: bytes = NON_SPACE, lower: bool = False
    ) -> Words:
        """Tokenize by ``rule``, optionally lowercasing A-Z. A null text has no words."""
        data, offsets = to_utf8_buffer(texts)
        byte_classes = np.frombuffer(data.translate(rule), np.uint8)
        is_boundary = np.empty(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[bounds[:-1]] != 0)
        return cls(
            data.lower() if lower else data,
            offsets,
            bounds[word_runs],
            bounds[word_runs + 1],
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def first(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return owners(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix(self.leading_bytes(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_chunks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_extra_chunks)
            offsets = 8 * concat_ranges(1, n_extra_chunks)
            chunks = self.leading_bytes(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
            hashes[long_words] += np.add.reduceat(
                mix(chunks ^ mix(offsets)), lengths_to_offsets(n_extra_chunks)[:-1]
            )
        return mix(hashes)

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight leading bytes of each slice of the data into one integer."""
        return self._octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram starting at each word; see ``window_starts`` for the complete n-grams."""
        padded = np.concatenate((self.hashes, np.zeros(size, np.uint64)))
        return combine(padded[shift : shift + len(self)] for shift in range(size))

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start indices of the ``size``-word n-grams that fit within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))

    def code_points(self, byte_offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the data to code point offsets within the given texts."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.text_offsets - np.searchsorted(
            continuations, self.text_offsets
        )
        return (
            byte_offsets
            - np.searchsorted(continuations, byte_offsets)
            - text_starts[rows]
        )

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at ``word_indices`` as strings."""
        bounds = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        return cut(self.data, bounds).take(2 * word_indices)

    def phrases(self, word_indices: np.ndarray, word_counts: np.ndarray) -> pa.Array:
        """Join the selected words into space-separated phrases with the given word counts."""
        return pc.binary_join(
            to_list_array(self.strings(word_indices), word_counts), " "
        )

    @cached_property
    def _octets(self) -> np.ndarray:
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))
