"""Byte-level BPE: encoding with the tokenizers library and decoding with a byte lookup table."""

from __future__ import annotations

import base64
import os
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tideline.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from tideline.llm.batches import (
    Columns,
    make_column_function,
    select_id_and_text,
    map_slices,
)
from tideline.llm.words import NON_ASCII, build_byte_class_table, cut, to_utf8_buffer

# Pre-tokenization pattern: splits into contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A worker clears its cache of encoded chunks once the cache exceeds this many tokens.
MAX_CACHED_TOKENS = 4_000_000

_ENCODE_BATCH_SIZE = 2048

# Byte classes. _UNSURE covers control bytes and the possible lead bytes of UTF-8 whitespace.
_SPACE, _BREAK, _UNSURE, _VISIBLE, _SYMBOL, _ALPHANUMERIC = range(6)
_BYTE_CLASSES = build_byte_class_table(
    b" ",
    string.whitespace.encode(),
    bytes([*range(0x20), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]),
    NON_ASCII,
    string.punctuation.encode(),
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"


def resolve_rank_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each text using a ``.tiktoken`` rank file, without special tokens.

    Returns one row per input row: ``doc_id``, ``ids`` and each token's ``starts`` and ``ends`` in
    code points. When a character is split across tokens, each token's span includes it. Null or
    empty text produces no tokens.
    """
    return map_slices(
        select_id_and_text(docs),
        _make_encode_fn(docs.sparkSession, ranks_path),
        _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the ``ids`` column, adding or replacing ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored.
    An incomplete character becomes U+FFFD in the text. Null lists, null ids and out-of-vocabulary
    ids produce no bytes.
    """
    spark = encoded_df.sparkSession
    decode_udf = make_column_function(
        spark, _make_decode_fn(spark, ranks_path), "binary"
    )
    text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return encoded_df.withColumn("decoded_bytes", decode_udf("ids")).withColumn(
        "decoded_text", text
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return the ``encode`` output plus ``decoded_bytes``, using one Python worker per task."""
    spark = docs.sparkSession
    encode_fn = _make_encode_fn(spark, ranks_path)
    decode_fn = _make_decode_fn(spark, ranks_path)

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        encoded = encode_fn(batch)
        return {**encoded, "decoded_bytes": decode_fn(encoded["ids"])}

    return map_slices(
        select_id_and_text(docs),
        round_trip_batch,
        f"{_ENCODED_SCHEMA}, decoded_bytes binary",
    )


def byte_to_unicode_table() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


def _make_encode_fn(
    spark: SparkSession, ranks_path: str
) -> Callable[[pa.RecordBatch], Columns]:
    definition_broadcast = spark.sparkContext.broadcast(
        _build_tokenizer_json(ranks_path)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            **_get_encoder(definition_broadcast.value).encode(batch["text"]),
        }

    return encode_batch


def _make_decode_fn(
    spark: SparkSession, ranks_path: str
) -> Callable[[pa.ListArray], pa.Array]:
    token_bytes_broadcast = spark.sparkContext.broadcast(_build_token_bytes(ranks_path))

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        token_bytes = token_bytes_broadcast.value
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes) - 1)
        return pc.binary_join(
            to_list_array(token_bytes.take(ids), list_lengths(id_lists)), b""
        )

    return decode_batch


@lru_cache(maxsize=2)
def _build_tokenizer_json(ranks_path: str) -> str:
    """Build the tokenizer JSON for a rank file. Merges are ordered by the merged token's rank."""
    byte_to_char = byte_to_unicode_table()
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    vocabulary = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in filter(None, lines)
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split in range(1, len(token))
        if token[:split] in vocabulary and token[split:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


@lru_cache(maxsize=2)
def _build_token_bytes(ranks_path: str) -> pa.Array:
    """Build the lookup table from token id to bytes, with an empty last entry for invalid ids."""
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_unicode_table())}
    vocabulary = Tokenizer.from_str(_build_tokenizer_json(ranks_path)).get_vocab()
    bytes_by_rank = {
        rank: bytes(map(char_to_byte.get, token)) for token, rank in vocabulary.items()
    }
    return pa.array(
        [bytes_by_rank.get(rank, b"") for rank in range(max(bytes_by_rank) + 2)],
        pa.binary(),
    )


class _CachingEncoder:
    """Encoder that tokenizes each distinct text chunk once and caches the result."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def encode(self, texts: pa.Array) -> Columns:
        data, text_offsets = to_utf8_buffer(texts)
        bounds = _chunk_bounds(data, text_offsets)
        first_chunks = np.searchsorted(bounds, text_offsets)

        chunks = cut(data, bounds).dictionary_encode()
        cache_indices = self._remember(chunks.dictionary)
        offsets = np.asarray(self._offsets)
        dict_indices = chunks.indices.to_numpy().astype(np.int64)
        lengths = (offsets[cache_indices + 1] - offsets[cache_indices])[dict_indices]
        token_indices = concat_ranges(offsets[cache_indices][dict_indices], lengths)
        starts, ends = (
            np.asarray(self._spans).reshape(-1, 2).take(token_indices, axis=0).T
        )

        char_offsets = lengths_to_offsets(
            pc.utf8_length(chunks.dictionary).to_numpy()[dict_indices]
        )
        char_offsets = char_offsets[:-1] - np.repeat(
            char_offsets[first_chunks[:-1]], np.diff(first_chunks)
        )
        shifts = np.repeat(char_offsets.astype(np.int32), lengths)
        n_tokens = np.diff(lengths_to_offsets(lengths)[first_chunks])
        return {
            "ids": to_list_array(np.asarray(self._ids)[token_indices], n_tokens),
            "starts": to_list_array(starts + shifts, n_tokens),
            "ends": to_list_array(ends + shifts, n_tokens),
        }

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, tokenizing and caching any misses."""
        if len(self._ids) > MAX_CACHED_TOKENS:
            self._forget()
        matches = pc.index_in(self._chunks, value_set=chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )
        for start in range(0, len(new_chunks), _ENCODE_BATCH_SIZE):
            batch = (
                new_chunks.slice(start, _ENCODE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch(
                batch, add_special_tokens=False
            ):
                self._ids.fromlist(encoding.ids)
                self._spans.extend(chain.from_iterable(encoding.offsets))
                self._offsets.append(len(self._ids))
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return cache_indices

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.string())
        self._offsets, self._ids, self._spans = array("q", [0]), array("i"), array("i")


def _chunk_bounds(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where ``SPLIT_PATTERN`` always starts a match, so splitting is safe.

    Boundaries fall where an ASCII letter or digit is followed by ASCII punctuation or whitespace,
    before the last whitespace preceding a visible character, and also after that whitespace unless
    it is a space. Splitting there changes no token, and most chunks are single words.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_last_whitespace = (prev_class <= _BREAK) & (next_class >= _VISIBLE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (prev_class == _ALPHANUMERIC) & (
        (next_class == _SYMBOL) | (next_class <= _BREAK)
    )
    is_boundary[1:-1] |= is_last_whitespace & (prev_class == _BREAK)
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this worker's encoder, which is reused across tasks."""
    return _CachingEncoder(definition)
