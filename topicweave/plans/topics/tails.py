"""Tail topics as text streams."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from topicweave.functions.times import interval_start
from topicweave.operators.callbacks import RecordSink, emit_records
from topicweave.operators.dedup import keep_first_n
from topicweave.operators.ranges import MESSAGE_ID
from topicweave.plans.formats import TAGGED_LINE, TAIL_LINE
from topicweave.plans.records import (
    JOINED_TOPICS,
    NOTES_TOPIC,
    PERSON_TOPIC,
    format_message_line,
    text_records,
)
from topicweave.sinks.tables import BatchTable
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.publishing import publish_batch
from topicweave.streaming.outputs import (
    append_to_table,
    for_each_batch,
    merge_into_table,
    show_rows,
    store_and_show,
)
from topicweave.streaming.runner import TriggerSchedule

DEFAULT_TAIL_TOPICS = (NOTES_TOPIC, PERSON_TOPIC)
HEAD_SIZE = 10


def topic_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topic: str = PERSON_TOPIC,
    interval: str = "50 milliseconds",
    follow_seconds: float = 0.0,
    output: RecordSink | None = None,
) -> DataFrame:
    """Tail one topic and emit a line with each message's topic and payload to `output`.

    By default, lines are appended to text files under `lines` in the work folder. The result
    contains each emitted line exactly once.
    """
    messages = open_topics(spark, data_dir).stream([topic])
    lines = messages.select(
        "partition_id", "msg_offset", format_message_line(TAIL_LINE)
    )
    folder = resolve_work_folder(spark, work_dir, "tail")
    emitted = BatchTable(spark, f"{folder}/rows", lines.schema)

    def emit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = emitted.write(
            emit_records(batch_df, output) if output else batch_df, batch_id
        )
        if not output:
            write_text = stored.select("line").write.text
            publish_batch(spark, f"{folder}/lines", folder, batch_id, write_text)

    for_each_batch(
        lines, folder, emit_batch, pace=TriggerSchedule(interval, follow_seconds)
    )
    return emitted.read()


def two_topic_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topics: Sequence[str] = DEFAULT_TAIL_TOPICS,
    interval: str = "10 seconds",
    follow_seconds: float = 0.0,
) -> DataFrame:
    """Tail topics concurrently, tagging each payload with its topic.

    Each topic has its own stream and checkpoint, so a slow topic does not block the others. The
    first ten lines of each micro-batch are shown, and all lines are stored.
    """
    folder = resolve_work_folder(spark, work_dir, "tails")
    source = open_topics(spark, data_dir)
    streams = {
        f"{folder}/{topic}": source.stream([topic]).select(
            *MESSAGE_ID, format_message_line(TAGGED_LINE)
        )
        for topic in topics
    }

    def show_head(lines: DataFrame) -> None:
        show_rows(
            lines.orderBy(*MESSAGE_ID).limit(HEAD_SIZE).select("line"), whole=True
        )

    return store_and_show(streams, show_head, TriggerSchedule(interval, follow_seconds))


def multi_topic_text_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topics: Sequence[str] = JOINED_TOPICS,
    consumer_settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read multiple topics as one stream of text records with their topic, partition and offset."""
    messages = open_topics(spark, data_dir, consumer_settings).stream(topics)
    return append_to_table(
        text_records(messages), resolve_work_folder(spark, work_dir, "text-records")
    )


def interval_head(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topics: Sequence[str] = DEFAULT_TAIL_TOPICS,
    length: timedelta = timedelta(seconds=10),
    size: int = HEAD_SIZE,
) -> DataFrame:
    """Keep the first `size` tagged messages per topic and interval, by partition and offset.

    Intervals are tumbling windows on the message timestamp. A late message can displace a stored
    one, so the result does not depend on arrival order.
    """
    messages = open_topics(spark, data_dir).stream(topics)
    lines = messages.select(
        *MESSAGE_ID,
        interval_start("msg_ts", length).alias("interval_start"),
        format_message_line(TAGGED_LINE),
    )
    key_cols = ["topic", "interval_start"]
    order_cols = ["partition_id", "msg_offset"]
    first_rows = merge_into_table(
        lines,
        resolve_work_folder(spark, work_dir, "interval-heads"),
        lambda df: keep_first_n(df, key_cols, order_cols, size, number_as="row_no"),
    )
    return first_rows.select(*key_cols, "row_no", *order_cols, "line")
