"""Tests for the corpus pipeline. The toxic texts and the credential are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, random_words
from tideline.llm import byte_bpe, jobs
from tideline.llm.secret_scan import REDACTED
from tideline.llm.steps import store

BENCHMARK_QUESTION = "which of these ten words was also asked in the exam last year"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write input tables with one test case per stage and return their directory and the expected texts."""
    rng = Random(0)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    clean = {doc_id: " ".join(random_words(rng, 80)) for doc_id in range(100, 200)}
    toxic = {
        doc_id: " ".join(random_words(rng, 80)) + " idiot" for doc_id in range(200, 230)
    }
    stage_cases = {
        300: clean[100],
        301: clean[101] + " and more",
        302: "Look: " + BENCHMARK_QUESTION.upper(),
        303: f"use token={'9f' * 12} now",
    }
    docs_df = create_documents_df(spark, list((clean | toxic | stage_cases).items()))
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir, clean | {303: f"use {REDACTED} now"}


def test_applies_every_stage_and_keeps_clean_documents(spark, planted):
    corpus_dir, expected = planted
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_df = byte_bpe.decode(
        tokens_df, byte_bpe.resolve_rank_file(jobs.VOCABULARY_FILE)
    )
    assert dict(decoded_df.select("doc_id", "decoded_text").collect()) == expected


def test_edge_case_rows_pass_through_with_columns_preserved(spark, planted, odd_docs):
    docs_df = odd_docs
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == odd_docs.columns
        docs_df = store(stage(spark, docs_df, planted[0]), name).rows
    output_ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
    assert len(output_ids) == len(set(output_ids))
    assert set(output_ids) == {doc_id for doc_id, _ in EDGE_CASE_ROWS} - {5, 2**62}


def test_texts_with_same_id_are_filtered_independently_then_deduplicated(
    spark, planted
):
    docs_df = create_documents_df(
        spark, [(900, "z last"), (900, "b first"), (900, "a total idiot")]
    )
    docs_df = docs_df.unionByName(
        jobs.read_corpus_table(spark, planted[0], "documents").drop("n_chars")
    )
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, (["b first", "z last"], ["b first"])
    ):
        docs_df = store(stage(spark, docs_df, planted[0]), name).rows
        assert (
            sorted(row.text for row in docs_df.filter("doc_id = 900").collect())
            == expected
        )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, planted, no_docs, name, stage):
    assert stage(spark, no_docs, planted[0]).collect() == []
