"""Test the corpus jobs on sample, edge-case and empty tables."""

import pytest

from tests.llm.corpus import assert_matches_corpus_sql
from tests.parallel import cases_in_parallel
from topicweave import cli, llm
from topicweave.plans.catalog import find_jobs
from topicweave.plans.definitions import definition_sql, has_definition

JOBS = find_jobs(llm)


@pytest.fixture(scope="module")
def runs(request, spark, small_dir, odd_corpus_dir, empty_corpus_dir):
    data_dirs = {"small": small_dir, "odd": odd_corpus_dir, "empty": empty_corpus_dir}

    def check_job(session, name, tables):
        job, data_dir = JOBS[name], data_dirs[tables]
        result_df = job(session, data_dir)
        if has_definition(job):
            assert_matches_corpus_sql(result_df, definition_sql(job), data_dir)
        else:
            expected_df = session.read.parquet(f"{data_dir}/documents.parquet").select(
                "doc_id"
            )
            assert sorted(row[:1] for row in result_df.collect()) == sorted(
                expected_df.collect()
            )

    with cases_in_parallel(
        request, spark, test_job_answers_for_every_row, check_job
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_answers_for_every_row(request, runs, name, tables):
    runs[request.node.nodeid].result()


def test_cli_exposes_all_jobs():
    parser = cli.build_parser(llm)
    assert len(JOBS) == 10
    for name, job in JOBS.items():
        assert name in parser.format_help()
        assert parser.parse_args([name, "--data-dir", "tables"]).job is job
