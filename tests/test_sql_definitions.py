"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake.catalog import discover_jobs
from matchlake.sql_definitions import list_sql_definitions, load_sql_definition
from tests.comparing import assert_matches_sql

# Maps each dataset fixture to the Spark session fixture used to read it.
SPARK_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "odd_dir": "big_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected test case. Small jobs leave cores idle, so run them concurrently."""

    def run_job(name, session, data_dir):
        return discover_jobs()[name](session, data_dir).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for item in selected_items:
        name, tables = item.callspec.params["name"], item.callspec.params["tables"]
        job_args = map(
            request.getfixturevalue, [SPARK_FIXTURE_BY_DATASET[tables], tables]
        )
        futures[name, tables] = pool.submit(run_job, name, *job_args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name in list_sql_definitions()]
)
@pytest.mark.parametrize("tables", SPARK_FIXTURE_BY_DATASET)
def test_job_matches_sql_definition(request, results, name, tables):
    actual = results[name, tables].result()
    assert (
        actual.num_rows or tables == "empty_dir"
    ), "the tables do not exercise this job"
    assert_matches_sql(
        actual, load_sql_definition(name), request.getfixturevalue(tables)
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name not in list_sql_definitions()]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0
