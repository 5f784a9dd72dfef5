"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import functions as F

# Extra columns whose names collide with the operators' internal column names.
CONFLICTING_COLUMNS = (
    "key score label size count ids spans component_id n_words start task host".split()
)

LONG_TEXT = " ".join(f"w{i * i % 7919}x{i % 53}" for i in range(150_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "one"),
    (6, "Größe   naïve 漢字 🙂 \x00 zero"),
    (7, "the same row twice over, with enough words"),
    (7, "the same row twice over, with enough words"),
    (None, "a row without an id"),
    (-(2**62), LONG_TEXT),
    (2**62, LONG_TEXT + " and a tail"),
]


def create_documents_df(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(2)


def split_words(text, lower=False, pattern=r"[^\x20\x09-\x0D]+"):
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def random_words(rng: Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words
