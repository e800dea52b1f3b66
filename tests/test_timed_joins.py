"""Tests for event-time joins."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, collect_row_counts
from tests.restarts import get_committed_batch_ids, delete_last_commit
from tests.tables import NOON, message, generate_edge_case_tables, write_tables
from topicweave.functions.times import HOUR
from topicweave.plans.definitions import definition_sql
from topicweave.plans.pairing import timed
from topicweave.plans.pairing.sides import JOIN_KEYS, EVENT_TIME_COLUMNS, split_by_topic
from topicweave.sinks.tables import BatchTable
from topicweave.sources.tables import MAX_FILES_SETTING
from topicweave.sources.topics import ArchivedTopics
from topicweave.streaming.lateness import LateMessageClassifier
from topicweave.streaming.timed_joins import (
    InputEndedError,
    LateRowsError,
    IntervalJoin,
)


def salary(offset, name, hours):
    return message("example", offset, name, NOON + hours * HOUR)


def person(offset, name, hours):
    return message("test", offset, name, NOON + hours * HOUR)


def append_messages(data_dir, *messages):
    write_tables(data_dir, {"topic_log": messages})


def offsets(df, *extra_columns):
    return set(
        collect_row_counts(df.select("salary_offset", "person_offset", *extra_columns))
    )


def test_evicts_expired_state_and_enforces_exact_lateness_threshold(
    spark, data_dir, work_dir
):
    def run_join():
        return timed.time_bounded_stream_join(
            spark, data_dir, work_dir=work_dir, lateness=2 * HOUR
        )

    append_messages(
        data_dir, salary(0, "old", 0), salary(1, "ann", 7), salary(2, "cy", 10)
    )
    append_messages(data_dir, person(0, "old", 1), person(1, "bob", 10))
    assert offsets(run_join()) == {(0, 0)}
    join_inputs = split_by_topic(ArchivedTopics(spark, data_dir).read())
    join = IntervalJoin(
        *join_inputs,
        work_dir,
        keys=JOIN_KEYS,
        times=EVENT_TIME_COLUMNS,
        bound=HOUR,
        lateness=2 * HOUR
    )
    left_state_df = join.history.read().select("left_row.name").dropna()
    assert collect_row_counts(left_state_df) == {("ann",): 1, ("cy",): 1}

    append_messages(data_dir, person(2, "ann", 8))
    assert offsets(run_join()) == {(0, 0), (1, 2)}

    append_messages(data_dir, person(3, "old", 0))
    for _ in range(2):
        with pytest.raises(LateRowsError):
            run_join()


def test_emits_unmatched_salaries_on_timeout_or_end_of_input(spark, data_dir, work_dir):
    def run_join(input_ends):
        return timed.stream_join_with_timeouts(
            spark, data_dir, work_dir=work_dir, lateness=HOUR, input_ends=input_ends
        )

    append_messages(
        data_dir, salary(0, "gone", 0), salary(1, "ann", 9), salary(2, "cy", 9)
    )
    append_messages(data_dir, person(0, "bob", 9))
    assert offsets(run_join(input_ends=False)) == {(0, None)}

    delete_last_commit(work_dir)
    append_messages(data_dir, person(1, "ann", 10), salary(3, None, 10))
    final_df = run_join(input_ends=True)
    assert offsets(final_df) == {(0, None), (1, 1), (2, None), (3, None)}
    assert final_df.count() == 4


@pytest.mark.parametrize(
    "job", [timed.time_bounded_stream_join, timed.stream_join_with_timeouts]
)
def test_joins_out_of_order_backlog_across_micro_batches(
    spark, configure, tmp_path, job
):
    rng = random.Random(2)
    topic_log = sorted(
        generate_edge_case_tables()["topic_log"],
        key=lambda row: row[5] + rng.randrange(72) * HOUR,
    )
    for start in range(0, len(topic_log), 650):
        append_messages(tmp_path, *topic_log[start : start + 650])
    configure({MAX_FILES_SETTING: "1"})
    assert_matches_sql(job(spark, str(tmp_path)), definition_sql(job), str(tmp_path))


def test_late_message_is_joined_after_write_failure_and_restart(
    spark, configure, data_dir, work_dir, monkeypatch
):
    def run_join():
        return timed.time_bounded_stream_join(
            spark, data_dir, work_dir=work_dir, lateness=HOUR
        )

    def fail_in_batch_three(table, df, batch_id, original_write=BatchTable.write):
        if batch_id == 3:
            raise OSError("output is gone")
        return original_write(table, df, batch_id)

    configure({MAX_FILES_SETTING: "1"})
    append_messages(
        data_dir, salary(0, "old", 0), salary(1, "ann", 90), person(0, "ann", 90)
    )
    append_messages(data_dir, person(1, "old", 0))
    append_messages(data_dir, person(2, "ann", 91))
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(BatchTable, "write", fail_in_batch_three)
        run_join()
    assert offsets(run_join()) == {(0, 1), (1, 0), (1, 2)}


def test_work_dir_accepts_messages_until_end_of_input(spark, data_dir, work_dir):
    def run_join(**options):
        return timed.stream_join_with_timeouts(
            spark, data_dir, work_dir=work_dir, **options
        )

    append_messages(data_dir, salary(0, "ann", 0), salary(1, "bob", 0))
    assert offsets(run_join()) == set()
    append_messages(data_dir, person(0, "ann", 1))
    assert offsets(run_join()) == {(0, 0)}
    assert (
        offsets(run_join(input_ends=True)) == offsets(run_join()) == {(0, 0), (1, None)}
    )

    append_messages(data_dir, person(1, "bob", 2))
    with pytest.raises(InputEndedError):
        run_join()
    assert get_committed_batch_ids(work_dir) == [0, 1]


def test_lagging_partition_is_not_marked_late_by_faster_partition(
    spark, data_dir, work_dir
):
    def make_lagging_person(offset, hours):
        return message("test", offset, "ann", NOON + hours * HOUR, partition_id=1)

    append_messages(
        data_dir, salary(0, "ann", 1), salary(1, "bob", 90), person(0, "cy", 90)
    )
    for offset, hours in [(5, -2), (6, 1)]:
        append_messages(data_dir, make_lagging_person(offset, hours))
        result_df = timed.late_dropping_stream_join(spark, data_dir, work_dir=work_dir)
    assert offsets(result_df, "outcome") == {(0, 6, "paired")}


def test_late_messages_are_quarantined_and_counted_across_batches(
    spark, data_dir, work_dir
):
    def run_join():
        return timed.late_dropping_stream_join(
            spark, data_dir, work_dir=work_dir, lateness=HOUR
        )

    append_messages(
        data_dir, salary(0, "ann", 8), salary(1, "bob", 10), salary(2, "ann", 8.5)
    )
    append_messages(data_dir, person(-1, "cy", 10))
    run_join()
    delete_last_commit(work_dir)
    append_messages(
        data_dir, person(0, "ann", 8.9), person(1, "ann", 9), person(2, "bob", 11.5)
    )
    result_df = run_join()

    expected = {(0, 1, "paired"), (2, None, "late_salary"), (None, 0, "late_person")}
    assert offsets(result_df, "outcome") == expected
    assert result_df.count() == 3
    classifier = LateMessageClassifier(
        ArchivedTopics(spark, data_dir).read(), work_dir, HOUR
    )
    assert collect_row_counts(classifier.counts()) == {
        ("example", 3, 1): 1,
        ("test", 4, 1): 1,
    }
    assert set(collect_row_counts(classifier.late_messages())) == {
        salary(2, "ann", 8.5),
        person(0, "ann", 8.9),
    }


@pytest.mark.parametrize(
    "job", [timed.salary_person_asof_join, timed.stream_join_with_timeouts]
)
def test_handles_skewed_join_key_on_both_sides(spark, data_dir, job):
    rng = random.Random(3)
    topic_log = [
        message(
            topic,
            offset,
            rng.choice(["hot", "hot", None, "cold"]),
            event_time,
            offset % 3,
        )
        for topic in ("test", "example")
        for offset in range(1000)
        for event_time in [
            NOON + timedelta(hours=rng.choice([0, *rng.sample(range(-900, 900), 9)]))
        ]
    ]
    append_messages(data_dir, *topic_log)
    assert_matches_sql(job(spark, data_dir), definition_sql(job), data_dir)
