"""Test that each job with a SQL definition returns exactly the same result as that query."""

import pytest

from tests.compare import assert_matches_sql
from tests.parallel import cases_in_parallel
from topicweave.plans.catalog import find_jobs
from topicweave.plans.definitions import definition_sql, has_definition

DEFINED_JOBS = {name: job for name, job in find_jobs().items() if has_definition(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, empty_dir):
    data_dirs = {"small": small_dir, "odd": odd_dir, "empty": empty_dir}

    def check_job(session, name, tables):
        job = DEFINED_JOBS[name]
        data_dir = data_dirs[tables]
        assert_matches_sql(job(session, data_dir), definition_sql(job), data_dir)

    with cases_in_parallel(
        request, spark, test_job_matches_its_sql, check_job
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_its_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()
