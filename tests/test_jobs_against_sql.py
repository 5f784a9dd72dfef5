"""Check that every job with a DuckDB reference query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_table
from tideline import jobs


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Submit the selected jobs concurrently, since a single job leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    catalog = jobs.get_job_catalog()

    def run_job(name):
        return catalog[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        job_names = (item.callspec.params["name"] for item in selected_tests)
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", jobs.get_sql_specifications())
def test_job_matches_reference_sql(duck, results, name):
    expected = duck.sql(jobs.get_sql_specifications()[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
