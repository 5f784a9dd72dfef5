from __future__ import annotations

import duckdb
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return a DuckDB connection with the corpus tables registered as views."""
    connection = duckdb.connect()
    for table_name in "documents", "labels", "benchmark", "pages", "embeddings":
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection
