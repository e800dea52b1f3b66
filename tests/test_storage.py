"""Tests for work directories, versioned outputs and streaming sink tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_row_counts,
    query_row_counts,
)
from tests.tables import NOON, message, generate_edge_case_tables, write_tables
from topicweave.plans.definitions import definition_sql
from topicweave.plans.people.versions import person_upsert
from topicweave.plans.replay.consumers import consumer_resume_read
from topicweave.plans.replay.reads import archive_repair
from topicweave.plans.topics.ingest import (
    payload_quarantine,
    topic_archive_ingest,
    topic_state_upsert,
)
from topicweave.plans.topics.typed_records import record_text_dump
from topicweave.sinks.tables import BatchTable, MergeTable, last_part_length
from topicweave.sources.tables import SCHEMAS, read_table, records_to_dataframe
from topicweave.storage import folders
from topicweave.storage.publishing import publish_batch, publish_table
from topicweave.storage.versions import current_version, new_version, write_version

TOTALS_SCHEMA = "name STRING, total BIGINT"


def local_path(uri):
    return Path(urlparse(uri).path)


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("total").alias("total"))


def make_mock_session(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_new_folder_path_is_under_cluster_checkpoint_dir():
    session = make_mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert folders.new_folder_path(session, "pairs").startswith("hdfs:///shared/pairs-")


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        folders.new_folder_path(make_mock_session("local[2]"), "pairs")
    ).parent.is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.new_folder_path(make_mock_session("yarn"), "pairs")


def test_failed_write_keeps_previous_version_current(spark, work_dir):
    write_version(spark.range(1), work_dir)
    with pytest.raises(OSError), new_version(spark, work_dir) as path:
        spark.range(2).write.parquet(path)
        raise OSError("cut short")
    assert spark.read.parquet(current_version(spark, work_dir)).count() == 1
    write_version(spark.range(3), work_dir)
    assert spark.read.parquet(current_version(spark, work_dir)).count() == 3


def test_merge_table_retries_are_idempotent_across_compactions(spark, work_dir):
    table = MergeTable(spark, work_dir, TOTALS_SCHEMA, add_up, max_parts=2)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5, 6):
        table.merge(
            records_to_dataframe(
                spark, [("ann", 10**batch_id), (None, 1)], TOTALS_SCHEMA
            ),
            batch_id,
        )

    assert collect_row_counts(table.read()) == {("ann", 1111111): 1, (None, 7): 1}
    assert collect_row_counts(table.read(before=3)) == {("ann", 111): 1, (None, 3): 1}
    null_key_df = records_to_dataframe(spark, [(None,)], "name STRING")
    assert collect_row_counts(table.read(keys=null_key_df)) == {(None, 7): 1}
    active_dirs = {local_path(file).parent for file in table.read().inputFiles()}
    superseded_dirs = set(map(local_path, table.superseded_paths()))
    assert (
        len(active_dirs),
        len(superseded_dirs),
        len(active_dirs | superseded_dirs),
    ) == (2, 8, 10)


def test_superseded_dirs_can_be_deleted_while_batch_retry_is_pending(spark, work_dir):
    table = MergeTable(spark, work_dir, TOTALS_SCHEMA, add_up, max_parts=1)
    batch_df = records_to_dataframe(spark, [("ann", 1)], TOTALS_SCHEMA)
    for batch_id in (0, 1):
        table.merge(batch_df, batch_id)
    with pytest.raises(PySparkException):
        table.merge(batch_df.drop("total"), 2)

    for path in table.superseded_paths():
        shutil.rmtree(local_path(path))
    assert collect_row_counts(table.read()) == {("ann", 2): 1}
    table.merge(batch_df, 2)
    assert collect_row_counts(table.read()) == {("ann", 3): 1}


def test_directory_listings_per_batch_stay_bounded(spark, work_dir, monkeypatch):
    # Mock the DataFrame so writes launch no Spark jobs and 200 batches run quickly.
    mock_df = SimpleNamespace(
        schema=None, write=SimpleNamespace(parquet=lambda path: None)
    )
    listing_counts = []
    original_matching = folders.matching

    def count_listing(session, pattern):
        matches = original_matching(session, pattern)
        listing_counts[-1] += max(len(matches), 1)
        return matches

    def count_scan(session, schema, paths):
        listing_counts[-1] += len(paths)
        return mock_df

    monkeypatch.setattr(folders, "matching", count_listing)
    monkeypatch.setattr("topicweave.sinks.tables._read", count_scan)
    table = MergeTable(spark, work_dir, TOTALS_SCHEMA, lambda df: df)
    for batch_id in range(200):
        listing_counts.append(0)
        table.read(before=batch_id)
        table.merge(mock_df, batch_id)
    assert max(listing_counts) == max(listing_counts[:20])


def test_compaction_write_amplification_is_bounded():
    lengths = [last_part_length(n_batches, 16) for n_batches in range(1000)]
    assert sum(length for length in lengths if length > 1) < 3 * 1000


def test_publish_batch_is_idempotent_after_partial_move(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    write = spark.range(0, 9, 1, 3).write.parquet
    original_move = folders.move

    def move_one_and_fail(*args):
        original_move(*args)
        raise OSError("cut short")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(folders, "move", move_one_and_fail)
        publish_batch(spark, path, str(tmp_path), 0, write)
    for _ in range(2):
        publish_batch(spark, path, str(tmp_path), 0, write)
        assert collect_row_counts(spark.read.parquet(path)) == {
            (number,): 1 for number in range(9)
        }


def test_publish_table_supersedes_only_its_own_files_without_deleting(spark, tmp_path):
    for n_rows in (5, 2):
        publish_table(spark, str(tmp_path), spark.range(0, n_rows, 1, 1).write.parquet)
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len(list(tmp_path.rglob("*.superseded")))
        == 1
    )

    (tmp_path / "theirs.parquet").touch()
    with pytest.raises(FileExistsError, match="theirs"):
        publish_table(spark, str(tmp_path), spark.range(1).write.parquet)


def test_archive_is_partitioned_by_topic_and_utc_date(spark, data_dir, work_dir):
    log = [message("test", 0, "ann", NOON.replace(hour=23)), message("", 0, None)]
    write_tables(data_dir, {"topic_log": log})
    archive_df = topic_archive_ingest(spark, data_dir, work_dir=work_dir)
    assert set(collect_row_counts(archive_df.drop("msg_date"))) == set(log)
    assert Path(
        work_dir, "topic_log.parquet", "topic=test", "msg_date=2024-03-04"
    ).is_dir()


def test_downstream_jobs_can_read_archive_as_topic_log(spark, small_dir, work_dir):
    topic_archive_ingest(spark, small_dir, work_dir=work_dir)
    archive_df = read_table(spark, work_dir, "topic_log")
    assert_same_rows(
        collect_row_counts(archive_df), query_row_counts("FROM topic_log", small_dir)
    )
    state_df = topic_state_upsert(spark, work_dir)
    assert_matches_sql(state_df, definition_sql(topic_state_upsert), small_dir)


def test_text_dump_is_partitioned_by_kind(spark, odd_dir, work_dir):
    record_text_dump(spark, odd_dir, work_dir=work_dir)
    partition_dirs = {path.name for path in Path(work_dir).glob("*/kind=*")}
    assert partition_dirs == {"kind=person", "kind=owner", "kind=vehicle"}


def test_quarantine_keeps_raw_bytes(spark, data_dir, work_dir):
    # Synthetic payloads: one valid, one corrupt, one blank and one missing.
    payloads = [b"ann", b"ann\xff", b" \t", None]
    write_tables(
        data_dir,
        {"topic_log": [message("test", *entry) for entry in enumerate(payloads)]},
    )
    payload_quarantine(spark, data_dir, work_dir=work_dir)
    table = BatchTable(
        spark, f"{work_dir}/quarantined", "msg_value BINARY, verdict STRING"
    )
    assert set(collect_row_counts(table.read())) == set(
        zip(payloads[1:], ["malformed", "blank", "missing"])
    )


def test_persons_without_an_id_are_quarantined(spark, odd_dir, work_dir):
    person_upsert(spark, odd_dir, work_dir=work_dir)
    quarantined_df = BatchTable(
        spark, f"{work_dir}/quarantined", SCHEMAS["persons"]
    ).read()
    assert_same_rows(
        collect_row_counts(quarantined_df),
        query_row_counts("FROM persons WHERE id IS NULL", odd_dir),
    )


def test_repair_backfills_only_missing_messages_and_is_idempotent(
    spark, data_dir, work_dir
):
    schema = "topic STRING, partition_id LONG, msg_offset LONG, value_text STRING, origin STRING"
    records_to_dataframe(
        spark, [("test", 0, 1, "kept", "archive")], schema
    ).write.parquet(work_dir)
    log = [message("test", offset, "ann") for offset in range(4)]
    write_tables(data_dir, {"topic_log": log, "offset_ranges": [("test", 0, 1, 3)] * 2})
    for _ in range(2):
        archive_df = archive_repair(spark, data_dir, archive_path=work_dir)
        expected = {
            ("test", 0, 1, "kept", "archive"): 1,
            ("test", 0, 2, "ann", "replay"): 1,
        }
        assert collect_row_counts(archive_df) == expected


def test_resuming_from_newly_saved_offsets_returns_no_rows(spark, data_dir, work_dir):
    write_tables(data_dir, generate_edge_case_tables())
    assert not consumer_resume_read(spark, data_dir, work_dir=work_dir).isEmpty()
    saved_offsets_df = spark.read.parquet(current_version(spark, f"{work_dir}/offsets"))
    write_tables(
        data_dir, {"consumer_batches": list(collect_row_counts(saved_offsets_df))}
    )
    assert consumer_resume_read(spark, data_dir).isEmpty()
