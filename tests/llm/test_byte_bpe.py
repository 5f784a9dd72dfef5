import base64
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken

from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tideline.llm import byte_bpe, jobs

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　​\x00'",
    *"'s 'll 'S the The naïve 漢字 🙂 привет ١٢٣ 2024 ... é́ <|endoftext|> — « aaaaaaaaa".split(),
    *["  ", " ", " ", "\n\n"],
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.resolve_rank_file(jobs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected(ranks):
    lines = map(bytes.split, Path(ranks).read_bytes().splitlines())
    rank_by_token = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=rank_by_token, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, expected):
    rng = Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id % 30)))
        for doc_id in range(3000)
    ] + EDGE_CASE_ROWS
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(create_documents_df(spark, rows), ranks), ranks
    )
    expected_rows = [
        (doc_id, expected.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert_rows(decoded_df.select("doc_id", "ids", "decoded_text"), expected_rows)


def test_offsets_match_token_character_spans(spark, ranks, expected):
    texts = ["Größe  über 🙂௵ 漢字\nend", "end Größe"]
    docs = create_documents_df(spark, list(enumerate(texts))).coalesce(1)
    for row in byte_bpe.encode(docs, ranks).collect():
        byte_to_char = [
            i for i, char in enumerate(texts[row.doc_id]) for _ in char.encode()
        ]
        for token, start, end in zip(
            expected.decode_tokens_bytes(row.ids), row.starts, row.ends
        ):
            assert (start, end) == (byte_to_char[0], byte_to_char[len(token) - 1] + 1)
            del byte_to_char[: len(token)]


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, ranks, expected):
    first_id, second_id = (
        expected.encode_single_token(bytes([byte])) for byte in "é".encode()
    )
    id_lists = [
        [first_id, second_id],
        [first_id],
        None,
        [first_id, None, -1, 10**6, second_id],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<int>"
    )
    decoded_df = byte_bpe.decode(encoded_df, ranks).select("doc_id", "decoded_text")
    assert_rows(decoded_df, enumerate(["é", "�", "", "é"]))


def test_handles_empty_input(no_docs, ranks):
    assert byte_bpe.decode(byte_bpe.encode(no_docs, ranks), ranks).collect() == []


def test_round_trip_job_reports_digests_of_ids_and_bytes(
    spark, data_dir, corpus, expected
):
    def build_expected_row(doc_id, text):
        ids = expected.encode_ordinary(text or "")
        serialized_ids = ",".join(map(str, ids))
        digests = (
            sha256(value.encode()).hexdigest() for value in (serialized_ids, text or "")
        )
        return doc_id, len(ids), *digests

    rows = corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    assert_rows(
        jobs.token_round_trip(spark, data_dir),
        [build_expected_row(*row) for row in rows],
    )
