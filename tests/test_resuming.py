"""Tests that streaming jobs neither lose nor duplicate rows across incremental runs and batch retries."""

import pytest

from tests.compare import assert_matches_sql, collect_row_counts
from tests.restarts import get_committed_batch_ids, delete_last_commit
from tests.tables import message, generate_edge_case_tables, write_tables
from topicweave.plans.definitions import definition_sql
from topicweave.plans.orders.streams import (
    owner_vehicle_lookup_upsert,
    stream_owner_lookup,
    stream_vehicle_dedup,
)
from topicweave.plans.people.salaries import stream_salary_totals
from topicweave.plans.replay.ledger import open_ledger, stream_offset_ledger
from topicweave.plans.replay.reads import offset_capture_replay

# Streaming source tables for each job whose result does not depend on arrival order.
STREAMED_TABLES = {
    "consumer_resume_read": ["topic_log"],
    "interval_head": ["topic_log"],
    "join_then_filter": ["topic_log", "persons"],
    "mapped_warehouse_export": ["owners"],
    "owner_vehicle_lookup_upsert": ["owners", "vehicles"],
    "payload_quarantine": ["topic_log"],
    "person_upsert": ["persons"],
    "sql_view_stream_join": ["salaries", "persons"],
    "stream_offset_ledger": ["topic_log"],
    "stream_owner_lookup": ["owners"],
    "stream_partition_sink": ["topic_log"],
    "stream_resend_dedup": ["topic_log"],
    "stream_salary_totals": ["salaries"],
    "topic_archive_ingest": ["topic_log"],
    "topic_interval_traffic": ["topic_log"],
    "topic_state_upsert": ["topic_log"],
    "topic_tail": ["topic_log"],
    "two_topic_tail": ["topic_log"],
}


def test_single_file_table_is_split_into_multiple_batches(spark, small_dir, work_dir):
    initial_rows = collect_row_counts(
        stream_salary_totals(spark, small_dir, work_dir=work_dir)
    )
    assert (
        collect_row_counts(stream_salary_totals(spark, small_dir, work_dir=work_dir))
        == initial_rows
    )
    assert get_committed_batch_ids(work_dir) == [0, 1, 2]


def test_single_file_directory_is_split_into_batches_and_picks_up_new_files(
    spark, tmp_path, work_dir
):
    for n_batches in (3, 4):
        data_dir = write_tables(
            tmp_path, {"salaries": generate_edge_case_tables()["salaries"]}
        )
        totals_df = stream_salary_totals(spark, data_dir, work_dir=work_dir)
        assert_matches_sql(totals_df, definition_sql(stream_salary_totals), data_dir)
        assert len(get_committed_batch_ids(work_dir)) == n_batches


def test_ledger_has_one_entry_per_batch_and_partition(spark, tmp_path, work_dir):
    for offsets in ([0, 1, 5], [6, 9]):
        log = [message("test", offset, None) for offset in offsets]
        data_dir = write_tables(tmp_path, {"topic_log": log})
        stream_offset_ledger(spark, data_dir, work_dir=work_dir)
        delete_last_commit(work_dir)
    entries = collect_row_counts(open_ledger(spark, work_dir).read())
    assert entries == {("test", 0, 0, 6, 3, 0): 1, ("test", 0, 6, 10, 2, 1): 1}


def test_deduplication_keeps_first_vehicle_per_key(spark, data_dir, work_dir):
    vehicles = generate_edge_case_tables()["vehicles"]
    write_tables(data_dir, {"vehicles": vehicles[:50]})
    initial_rows = collect_row_counts(
        stream_vehicle_dedup(spark, data_dir, work_dir=work_dir)
    )

    delete_last_commit(work_dir)
    for _ in range(2):
        write_tables(data_dir, {"vehicles": vehicles})
    final_rows = collect_row_counts(
        stream_vehicle_dedup(spark, data_dir, work_dir=work_dir)
    )

    input_rows = {(order_id, version, name) for name, version, order_id in vehicles}
    assert set(initial_rows) <= set(final_rows) <= input_rows
    assert {row[:2] for row in final_rows} == {row[:2] for row in input_rows}
    assert final_rows.total() == len({row[:2] for row in input_rows})


def test_owner_lookup_returns_same_vehicle_after_restart(spark, data_dir, work_dir):
    for owner, vehicle in [("early", "van"), ("late", "bus")]:
        write_tables(
            data_dir, {"owners": [(owner, 30, 1, "7")], "vehicles": [(vehicle, 1, "7")]}
        )
        result_df = stream_owner_lookup(spark, data_dir, work_dir=work_dir)
    assert collect_row_counts(result_df.select("vehicle_name")) == {("van",): 2}


def test_stored_owners_are_updated_when_their_vehicles_arrive(
    spark, tmp_path, work_dir
):
    owner = ("ann", 30, None, "7")
    steps = [
        ({"owners": [owner, owner]}, (2, False, None)),
        ({"vehicles": [(None, None, "7")]}, (2, True, None)),
        ({"vehicles": [("bus", None, "7")]}, (2, True, "bus")),
        ({"vehicles": [("van", None, "7")], "owners": [owner]}, (3, True, "bus")),
    ]
    for tables, expected_state in steps:
        data_dir = write_tables(tmp_path, tables)
        stored_df = owner_vehicle_lookup_upsert(spark, data_dir, work_dir=work_dir)
        assert collect_row_counts(stored_df) == {(*owner, *expected_state): 1}


def test_replay_excludes_messages_arriving_after_offset_capture(
    spark, data_dir, work_dir
):
    for offsets in ([3, 4, 9], [10, 11]):
        write_tables(
            data_dir, {"topic_log": [message("test", n, "ann") for n in offsets]}
        )
        replayed_df = offset_capture_replay(spark, data_dir, work_dir=work_dir)
        line = "FINAL RESULT:: test :: ann"
        assert collect_row_counts(replayed_df) == {
            ("test", 0, n, 3, 10, line): 1 for n in (3, 4, 9)
        }
