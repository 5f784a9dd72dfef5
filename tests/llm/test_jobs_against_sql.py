import pytest

from tests.comparing import assert_rows
from tideline.llm import jobs, specifications
from tideline.llm.__main__ import main


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_classes, specifications.NEAR_DUPLICATE_CLASSES),
        (jobs.repeated_passages, specifications.REPEATED_PASSAGES),
        (jobs.benchmark_contamination, specifications.BENCHMARK_CONTAMINATION),
    ],
    ids=["classes", "passages", "contamination"],
)
def test_job_matches_reference_sql(spark, data_dir, corpus, job, statement):
    actual_df = job(spark, data_dir)
    expected = corpus.sql(statement)
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())


def test_language_model_reports_and_outperforms_unigram_baseline(
    spark, data_dir, corpus
):
    scores_df = jobs.language_model_scores(spark, data_dir)
    corpus.register("folds", scores_df.select("doc_id", "held_out").toArrow())
    expected = corpus.sql(specifications.UNIGRAM_BASELINE)
    assert_rows(scores_df.select(*expected.columns), expected.fetchall())
    score, base_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert score > base_score


def test_cli_writes_job_output_to_parquet(spark, data_dir, corpus, folder):
    main(["benchmark_contamination", data_dir, "--output", folder])
    expected = corpus.sql(specifications.BENCHMARK_CONTAMINATION)
    assert_rows(spark.read.parquet(folder), expected.fetchall())
