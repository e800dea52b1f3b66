"""Event-time interval and as-of joins of salaries and persons."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from topicweave.functions.times import DAY, HOUR
from topicweave.operators.asof import asof_join
from topicweave.plans.pairing.sides import (
    JOIN_KEYS,
    PAIR_ID_COLUMNS,
    EVENT_TIME_COLUMNS,
    select_person_columns,
    select_salary_columns,
    split_by_topic,
)
from topicweave.plans.records import JOINED_TOPICS, PERSON_TOPIC, SALARY_TOPIC
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.streaming.lateness import LateMessageClassifier
from topicweave.streaming.outputs import for_each_batch, show_rows
from topicweave.streaming.tandem import union_join_sides
from topicweave.streaming.timed_joins import IntervalJoin

# Covers messages that arrive two days late, after others timestamped a few hours ahead.
# Use `late_message_audit` to measure the allowed lateness a given log needs.
DEFAULT_ALLOWED_LATENESS = 3 * DAY


def time_bounded_stream_join(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    bound: timedelta = HOUR,
    lateness: timedelta = DEFAULT_ALLOWED_LATENESS,
) -> DataFrame:
    """Join salary and person messages on name within `bound` of each other, evicting old state.

    Messages present when the first run starts are never late, regardless of read order. To avoid
    losing pairs, a later run fails on any message more than `lateness` behind the previous runs.
    """
    folder = resolve_work_folder(spark, work_dir, "timed-pairs")
    pairs = _build_interval_join(
        spark, data_dir, folder, bound=bound, lateness=lateness
    ).run()
    return pairs.select(*PAIR_ID_COLUMNS, "name", *EVENT_TIME_COLUMNS)


def stream_join_with_timeouts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    bound: timedelta = HOUR,
    lateness: timedelta = DEFAULT_ALLOWED_LATENESS,
    input_ends: bool | None = None,
) -> DataFrame:
    """Left join salaries to persons within `bound`, emitting unmatched salaries on timeout.

    A salary times out once no match can still arrive. With a `work_dir`, pending salaries stay in
    state for a later run. Setting `input_ends` flushes them all, after which runs in that folder
    reject new messages. Without a `work_dir`, `input_ends` defaults to true.
    """
    folder = resolve_work_folder(spark, work_dir, "timeouts")
    join = _build_interval_join(
        spark, data_dir, folder, bound=bound, lateness=lateness, timeouts=True
    )
    joined = join.run(not work_dir if input_ends is None else input_ends)
    return joined.select(
        *PAIR_ID_COLUMNS, "name", isnotnull("person_offset").alias("is_matched")
    )


def late_dropping_stream_join(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    bound: timedelta = HOUR,
    lateness: timedelta = 4 * HOUR,
) -> DataFrame:
    """Join messages within `bound` of each other, excluding and counting late messages.

    A message is late if it is more than `lateness` behind an earlier message in its partition, or
    behind the event time the slowest partition reached in previous runs. The result has a row with
    outcome 'paired' for each pair of on-time messages, and a row with 'late_salary' or
    'late_person' for each late message. Per-topic counts are printed.
    """
    folder = resolve_work_folder(spark, work_dir, "timely-pairs")
    messages = open_topics(spark, data_dir).stream(JOINED_TOPICS)
    classifier = LateMessageClassifier(messages, folder, lateness)
    partition_columns = ("salary_partition", "person_partition")
    join = _build_interval_join(
        spark, data_dir, folder, bound=bound, lateness=lateness, lanes=partition_columns
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not join.has_settled(batch_id):
            on_time_messages = classifier.admit(batch, batch_id, join.watermark)
            join.add(union_join_sides(*split_by_topic(on_time_messages)), batch_id)

    for_each_batch(messages, folder, process_batch)
    join.settle()
    show_rows(classifier.counts())
    return _union_pairs_and_late_rows(
        join.result().select(*PAIR_ID_COLUMNS, "name", *EVENT_TIME_COLUMNS),
        classifier.late_messages(),
    )


def salary_person_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each salary to the latest person message for its name as of the salary's event time."""
    source = open_topics(spark, data_dir)
    salaries = select_salary_columns(source.read([SALARY_TOPIC]), "salary_ts")
    persons = select_person_columns(source.read([PERSON_TOPIC]), "person_ts")
    persons = persons.withColumnRenamed("name_person", "name")
    joined = asof_join(
        salaries, persons, "name", EVENT_TIME_COLUMNS, position="salary_offset"
    )
    return joined.select(*PAIR_ID_COLUMNS, "name", *EVENT_TIME_COLUMNS)


def _build_interval_join(
    spark: SparkSession, data_dir: str, folder: str, **options
) -> IntervalJoin:
    source = open_topics(spark, data_dir)
    salaries = select_salary_columns(source.stream([SALARY_TOPIC]), "salary_ts")
    persons = select_person_columns(source.stream([PERSON_TOPIC]), "person_ts")
    return IntervalJoin(
        salaries, persons, folder, keys=JOIN_KEYS, times=EVENT_TIME_COLUMNS, **options
    )


def _union_pairs_and_late_rows(pairs: DataFrame, late_messages: DataFrame) -> DataFrame:
    salaries, persons = split_by_topic(late_messages)
    persons = persons.withColumnRenamed("name_person", "name")
    return (
        pairs.withColumn("outcome", lit("paired"))
        .unionByName(
            salaries.withColumn("outcome", lit("late_salary")), allowMissingColumns=True
        )
        .unionByName(
            persons.withColumn("outcome", lit("late_person")), allowMissingColumns=True
        )
    )
