"""Test that streaming job results are independent of micro-batch boundaries."""

import inspect

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_row_counts
from tests.parallel import cases_in_parallel
from tests.restarts import get_committed_batch_ids
from tests.tables import message, generate_edge_case_tables, write_tables
from topicweave.plans.catalog import find_jobs
from topicweave.plans.definitions import definition_sql, has_definition
from topicweave.plans.replay.reads import offset_capture_replay
from topicweave.sources.tables import MAX_FILES_SETTING

# Batch jobs that also write to a work directory.
BATCH_WRITERS = {
    "export_schema_evolution",
    "owner_vehicle_entries",
    "owner_vehicle_lookup",
    "paid_persons_parquet_export",
    "persons_avro_export",
    "record_text_dump",
}
STREAMING_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if "work_dir" in (inspect.getfullargspec(job).kwonlydefaults or {})
    and name not in BATCH_WRITERS
}


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory):
    """Write four files per table, splitting the log by partition so each spans the full time range."""
    data_dir = tmp_path_factory.mktemp("split")
    tables = generate_edge_case_tables(seed=2)
    partitions = sorted({row[:2] for row in tables["topic_log"]})
    for file_index in range(4):
        log_rows = [
            row for row in tables["topic_log"] if row[:2] in partitions[file_index::4]
        ]
        table_slices = {name: rows[file_index::4] for name, rows in tables.items()}
        write_tables(data_dir, table_slices | {"topic_log": log_rows})
    return str(data_dir)


@pytest.fixture(scope="module")
def limited_runs(request, spark, split_dir):
    def check_job(session, name):
        job = STREAMING_JOBS[name]
        baseline_df = None if has_definition(job) else job(session, split_dir)
        session.conf.set(MAX_FILES_SETTING, "1")
        batched_df = job(session, split_dir)
        if baseline_df is None:
            assert_matches_sql(batched_df, definition_sql(job), split_dir)
        else:
            # Only the first vehicle seen for each key may depend on micro-batch boundaries.
            row_counts = (
                collect_row_counts(df.drop("vehicle_name"))
                for df in (batched_df, baseline_df)
            )
            assert_same_rows(*row_counts)

    with cases_in_parallel(
        request, spark, test_job_may_take_one_file_per_batch, check_job
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_job_may_take_one_file_per_batch(request, limited_runs, name):
    limited_runs[request.node.nodeid].result()


def test_offset_capture_commits_one_batch_and_reports_all_ranges(
    spark, configure, data_dir, work_dir
):
    configure({MAX_FILES_SETTING: "1"})
    for first_partition_id in (0, 600):
        log_rows = [
            message("test", 0, "ann", partition_id=first_partition_id + i)
            for i in range(600)
        ]
        write_tables(data_dir, {"topic_log": log_rows})
    for _ in range(2):
        assert offset_capture_replay(spark, data_dir, work_dir=work_dir).count() == 1200
        write_tables(data_dir, {"topic_log": [message("test", 1, "later")]})
    assert spark.read.text(f"{work_dir}/report").count() == 1200
    assert get_committed_batch_ids(work_dir) == [0]
