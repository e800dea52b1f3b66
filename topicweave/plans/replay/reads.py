"""Capture and replay offset ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from topicweave.functions.text import render_template
from topicweave.operators.offsets import compute_offset_bounds
from topicweave.operators.ranges import MESSAGE_ID, PARTITION_KEY, OffsetRange
from topicweave.plans.formats import RANGE_LINE, REPLAY_LINE
from topicweave.plans.records import (
    JOINED_TOPICS,
    PERSON_TOPIC,
    SALARY_TOPIC,
    format_message_line,
    text_records,
)
from topicweave.plans.replay.ledger import record_ranges
from topicweave.sinks.archive import add_missing_messages
from topicweave.sinks.tables import BatchTable
from topicweave.sources.tables import SCHEMAS, read_table, records_to_dataframe
from topicweave.sources.topics import TopicSource, open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.publishing import publish_table
from topicweave.storage.versions import materialize
from topicweave.streaming.outputs import for_each_batch, show_rows

# The first hundred offsets of one partition of each joined topic.
DEFAULT_OFFSET_RANGES = (
    OffsetRange(PERSON_TOPIC, 0, 0, 100),
    OffsetRange(SALARY_TOPIC, 1, 0, 100),
)


def stream_offset_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topic: str = PERSON_TOPIC,
) -> DataFrame:
    """Capture the offset ranges of a topic's first micro-batch in a table, and stop the stream.

    That batch contains all available messages, regardless of the session's batch size limit. A
    later run with the same `work_dir` returns the same ranges without starting a stream.
    """
    folder = resolve_work_folder(spark, work_dir, "captured-ranges")
    ranges_table = BatchTable(spark, f"{folder}/rows", SCHEMAS["offset_ranges"])

    def write_batch_offsets(batch: DataFrame, batch_id: int) -> None:
        ranges_table.write(
            compute_offset_bounds(batch).select(*OffsetRange._fields), batch_id
        )

    if not ranges_table.path(0):
        messages = open_topics(spark, data_dir).stream([topic], limit_batches=False)
        for_each_batch(messages.select(*MESSAGE_ID), folder, write_batch_offsets)
    return ranges_table.read(before=1)


def offset_capture_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topic: str = PERSON_TOPIC,
) -> DataFrame:
    """Capture the offset ranges of a topic's first micro-batch, then replay them as a batch read.

    Writes one line of text per range to the work folder's `report` and prints the first lines.
    """
    folder = resolve_work_folder(spark, work_dir, "captured-ranges")
    ranges = stream_offset_snapshot(spark, data_dir, work_dir=folder, topic=topic)
    report = ranges.select(render_template(RANGE_LINE).alias("captured"))
    publish_table(spark, f"{folder}/report", report.write.text)
    show_rows(report, whole=True)
    replayed = (
        open_topics(spark, data_dir)
        .read_ranges(ranges)
        .join(ranges, list(PARTITION_KEY))
    )
    return replayed.select(
        *MESSAGE_ID, "from_offset", "until_offset", format_message_line(REPLAY_LINE)
    )


def live_broker_read(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topics: Sequence[str] = JOINED_TOPICS,
    consumer_settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to topics, then re-fetch the delivered ranges to check what is still retained.

    Per partition, `n_streamed` counts messages read by subscription, `n_fetched` those re-fetched
    by offset range, and `n_expired` the difference. No offsets are committed. Connects to the
    consumer's `bootstrap.servers`, or reads the archived log under `data_dir` if that is not set.
    """
    source = open_topics(spark, data_dir, consumer_settings)
    streamed_ranges = record_ranges(
        source.stream(topics), resolve_work_folder(spark, work_dir, "broker-read")
    )
    fetched_counts = source.read_ranges(streamed_ranges).groupBy(*PARTITION_KEY).count()
    return streamed_ranges.join(fetched_counts, list(PARTITION_KEY), "left").selectExpr(
        *OffsetRange._fields,
        "n_messages AS n_streamed",
        "coalesce(count, 0) AS n_fetched",
        "n_messages - coalesce(count, 0) AS n_expired",
    )


def offset_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages covered by the `offset_ranges` table, without duplicates."""
    ranges = read_table(spark, data_dir, "offset_ranges")
    return text_records(open_topics(spark, data_dir).read_ranges(ranges))


def declared_range_read(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Sequence[OffsetRange] = DEFAULT_OFFSET_RANGES,
) -> DataFrame:
    """Read the given offset ranges. A short list is pushed down into the scan."""
    ranges_df = records_to_dataframe(spark, ranges, SCHEMAS["offset_ranges"])
    return text_records(open_topics(spark, data_dir).read_ranges(ranges_df))


def replay_preview(spark: SparkSession, data_dir: str, *, size: int = 20) -> DataFrame:
    """Preview a replay by returning the `size` requested messages with the lowest offsets.

    Messages are selected by offset first, so payloads are fetched only for the previewed rows.
    """
    source = open_topics(spark, data_dir)
    sort_columns = ["msg_offset", "topic", "partition_id"]
    requested = source.read_ranges(read_table(spark, data_dir, "offset_ranges"))
    lowest_offsets = requested.select(*sort_columns).orderBy(*sort_columns).limit(size)
    preview_ranges = lowest_offsets.selectExpr(
        *PARTITION_KEY, "msg_offset from_offset", "msg_offset + 1 until_offset"
    )
    records = text_records(
        source.read_ranges(materialize(preview_ranges, "preview-ranges"))
    )
    collected = records.agg(
        sort_array(collect_list(struct(*sort_columns, "value_text"))).alias("head")
    )
    numbered = collected.selectExpr("posexplode(head)").selectExpr(
        "pos + 1 AS row_no", "col.*"
    )
    return numbered.select("row_no", *MESSAGE_ID, "value_text")


def archive_repair(
    spark: SparkSession, data_dir: str, *, archive_path: str
) -> DataFrame:
    """Backfill an incomplete archive from the requested ranges. The merge is idempotent."""
    ranges = read_table(spark, data_dir, "offset_ranges")
    return replay_into_archive(
        open_topics(spark, data_dir), ranges, archive_path, "replay"
    )


def replay_into_archive(
    source: TopicSource, ranges: DataFrame, archive_path: str, origin: str
) -> DataFrame:
    """Replay ranges into an archive, inserting only missing messages, tagged with `origin`."""
    replayed = text_records(source.read_ranges(ranges)).drop("key_text")
    return add_missing_messages(
        replayed.withColumn("origin", lit(origin)), archive_path
    )
