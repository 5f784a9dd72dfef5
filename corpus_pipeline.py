"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last stage preserve the input
columns, whatever their names. Null text is treated as empty and stays null, and empty input
produces empty output. Rows with a duplicate ``doc_id`` are scored for toxicity independently, and
the next stage keeps at most the one with the smallest text. A very long text can use up to 100
times its size in worker memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import byte_bpe
from tideline.llm.decontamination import find_contamination
from tideline.llm.jaccard_join import JaccardJoin
from tideline.llm.jobs import (
    TOXICITY_THRESHOLD,
    VOCABULARY_FILE,
    read_corpus_table,
    read_training_labels,
)
from tideline.llm.secret_scan import fit_secret_scanner
from tideline.llm.steps import deduplicate_by_id, store, exclude_doc_ids
from tideline.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return docs.filter(
        model.column(spark, F.col("text").cast("string")) < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of near duplicates.

    Rows with no words or a null ``doc_id`` never match another document, so they are kept.
    """
    clusters_df = JaccardJoin(docs).classes()
    return deduplicate_by_id(
        exclude_doc_ids(docs, clusters_df.filter("doc_id <> component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Rows with a null ``doc_id`` are kept."""
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_doc_ids(docs, contamination_df.filter(F.size("hit_words") > 0))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``."""
    return fit_secret_scanner(docs).redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the token ``ids`` and the SHA-256 of the decoded text."""
    return byte_bpe.round_trip(
        docs, byte_bpe.resolve_rank_file(VOCABULARY_FILE)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name).rows
    return docs
