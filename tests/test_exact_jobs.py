"""Compare every job that has a SQL definition with the result of running that SQL in DuckDB."""

import pytest

from buzzloom.catalog import get_all_jobs
from buzzloom.definitions import has_definition
from tests.comparing import assert_results_equal, run_reference_sql


@pytest.mark.parametrize(
    "job", [name for name in get_all_jobs() if has_definition(name)]
)
def test_job_matches_reference_sql(collection, job):
    assert_results_equal(
        collection.result(job), run_reference_sql(job, collection.path)
    )
