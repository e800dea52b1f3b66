"""Tests for starting, triggering and stopping streaming queries."""

import math
import time
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from tests.restarts import get_committed_batch_ids
from tests.tables import message, write_tables
from topicweave.plans.topics.tails import topic_tail, two_topic_tail
from topicweave.sources.tables import MAX_BYTES_SETTING, MAX_FILES_SETTING, stream_table
from topicweave.streaming.outputs import append_to_table, for_each_batch
from topicweave.streaming.runner import TriggerSchedule, run_streams

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_stream_conf_is_applied_without_changing_session_conf(spark, odd_dir, work_dir):
    original_conf, batch_confs = spark.conf.getAll, []
    salaries_df = stream_table(spark, odd_dir, "salaries")
    for_each_batch(
        salaries_df,
        work_dir,
        lambda df, _: batch_confs.append(df.sparkSession.conf.getAll),
    )
    assert "RocksDB" in batch_confs[0][STATE_STORE_PROVIDER_KEY]
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_explicit_state_store_provider_is_not_overridden(
    spark, configure, odd_dir, work_dir
):
    provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    batch_confs = []
    configure({STATE_STORE_PROVIDER_KEY: provider})
    salaries_df = stream_table(spark, odd_dir, "salaries")
    for_each_batch(
        salaries_df,
        work_dir,
        lambda df, _: batch_confs.append(df.sparkSession.conf.getAll),
    )
    assert (
        batch_confs[0][STATE_STORE_PROVIDER_KEY] == provider
        and "RocksDB" not in provider
    )


def test_follow_mode_processes_new_input_until_any_stream_fails(
    spark, data_dir, work_dir
):
    def add_input_then_fail(batch_df, batch_id):
        if batch_id == 2:
            raise OSError("output is gone")
        write_tables(data_dir, {"salaries": [("ann", batch_id)]})

    salaries_df, owners_df = (
        stream_table(spark, data_dir, name) for name in ("salaries", "owners")
    )
    writers = {
        f"{work_dir}/healthy": owners_df.writeStream.format("noop"),
        f"{work_dir}/failing": salaries_df.writeStream.foreachBatch(
            add_input_then_fail
        ),
    }
    with pytest.raises(StreamingQueryException, match="output is gone"):
        run_streams(
            spark, writers, TriggerSchedule("50 milliseconds", follow_seconds=math.inf)
        )
    assert get_committed_batch_ids(f"{work_dir}/failing") == [0, 1]
    assert not spark.streams.active


def test_scheduled_run_drains_backlog_without_waiting_for_trigger(
    spark, configure, data_dir, work_dir
):
    configure({MAX_FILES_SETTING: "1"})
    for amount in range(3):
        write_tables(data_dir, {"salaries": [("ann", amount)]})
    salaries_df = stream_table(spark, data_dir, "salaries")
    assert (
        append_to_table(salaries_df, work_dir, pace=TriggerSchedule("1 day")).count()
        == 3
    )
    assert len(get_committed_batch_ids(work_dir)) == 4


def test_each_tail_has_its_own_checkpoint_and_prints_ten_lines(
    spark, data_dir, work_dir, capsys
):
    log = [
        message(topic, n, f"line {n:0200d}")
        for topic in ("notes", "test")
        for n in range(15)
    ]
    write_tables(data_dir, {"topic_log": log[::-1]})
    assert two_topic_tail(spark, data_dir, work_dir=work_dir).count() == 30
    stdout = capsys.readouterr().out
    for topic in ("notes", "test"):
        assert get_committed_batch_ids(f"{work_dir}/{topic}") == [0]
        assert [n for n in range(15) if f"{topic}--line {n:0200d}" in stdout] == list(
            range(10)
        )


def test_batches_are_limited_by_bytes(spark, configure, tmp_path, work_dir):
    for amount in range(4):
        data_dir = write_tables(tmp_path, {"salaries": [("ann", amount)]})
    max_file_size = max(
        file.stat().st_size for file in (tmp_path / "salaries.parquet").iterdir()
    )
    configure({MAX_BYTES_SETTING: str(2 * max_file_size)})
    assert (
        append_to_table(stream_table(spark, data_dir, "salaries"), work_dir).count()
        == 4
    )
    assert get_committed_batch_ids(work_dir) == [0, 1]


def test_scheduled_run_delivers_each_record_to_slow_sink_once(
    spark, configure, data_dir, tmp_path
):
    def write_slowly(record):
        (tmp_path / f"{record['msg_offset']}-{uuid.uuid4().hex}.seen").touch()
        time.sleep(0.3)

    configure({MAX_FILES_SETTING: "1"})
    for start in range(0, 12, 3):
        write_tables(
            data_dir, {"topic_log": [message("test", start + n, "a") for n in range(3)]}
        )
    assert (
        topic_tail(spark, data_dir, follow_seconds=2.5, output=write_slowly).count()
        == 12
    )
    delivered_offsets = sorted(
        int(path.name.partition("-")[0]) for path in tmp_path.glob("*.seen")
    )
    assert delivered_offsets == list(range(12))
