"""Audit and resume consumer groups using their recorded offset ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, greatest, unix_micros

from topicweave.functions.text import decode_utf8
from topicweave.functions.times import utc_day
from topicweave.operators.consumers import (
    GROUP_PARTITION_KEY,
    audit_deliveries,
    find_skipped_ranges,
    find_first_deliveries,
    get_subscribed_topics,
    get_min_saved_offsets,
    measure_lag,
    saved_offsets,
    get_unread_messages,
)
from topicweave.operators.joins import lookup_join
from topicweave.operators.offsets import compute_offset_bounds
from topicweave.operators.quantiles import exact_percentiles
from topicweave.operators.ranges import MESSAGE_ID, OffsetRange
from topicweave.sinks.tables import BatchTable
from topicweave.sources.tables import SCHEMAS, read_table
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.storage.versions import materialize, write_once, write_version
from topicweave.streaming.outputs import for_each_batch


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's lag per partition, and whether retention removed unread messages."""
    log = open_topics(spark, data_dir).read()
    return measure_lag(log, read_table(spark, data_dir, "consumer_batches"))


def consumer_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each group skipped or received more than once."""
    log = open_topics(spark, data_dir).read()
    return audit_deliveries(log, read_table(spark, data_dir, "consumer_batches"))


def consumer_skipped_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges each group must replay to recover its skipped messages."""
    log = open_topics(spark, data_dir).read()
    return find_skipped_ranges(log, read_table(spark, data_dir, "consumer_batches"))


def consumer_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure first-delivery latency per consumer group, topic and UTC day.

    The median, 99th percentile and maximum are exact, in microseconds. Use them to tune a group's
    batch interval. Redeliveries are ignored.
    """
    log = open_topics(spark, data_dir).read()
    latencies = find_first_deliveries(
        log, read_table(spark, data_dir, "consumer_batches")
    ).select(
        "consumer_group",
        "topic",
        utc_day("batch_ts").alias("delivery_date"),
        (unix_micros("batch_ts") - unix_micros("msg_ts")).alias("wait_us"),
    )
    return exact_percentiles(
        materialize(latencies, "waits"),
        ["consumer_group", "topic", "delivery_date"],
        "wait_us",
        {"p50_wait_us": 50, "p99_wait_us": 99, "max_wait_us": 100},
        count_as="n_messages",
        block_bits=20,
    )


def consumer_resume_read(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Resume each stopped consumer group from its saved offsets, using one shared stream.

    Each partition starts at the minimum saved offset across groups. Delivered ranges are saved
    after each micro-batch. On completion, the work folder's `offsets` table contains the rows to
    append to `consumer_batches` to advance each group to its new position.
    """
    folder = resolve_work_folder(spark, work_dir, "resumed-consumers")
    start_offsets = write_once(
        spark,
        f"{folder}/starts",
        lambda: saved_offsets(read_table(spark, data_dir, "consumer_batches")),
    )
    source = open_topics(spark, data_dir)
    messages = source.stream(
        get_subscribed_topics(start_offsets),
        starts=get_min_saved_offsets(start_offsets),
    )
    unread = get_unread_messages(messages, start_offsets).select(
        "consumer_group", *MESSAGE_ID, decode_utf8("msg_value").alias("value_text")
    )
    delivered_table = BatchTable(spark, f"{folder}/rows", unread.schema)
    ranges_table = BatchTable(
        spark, f"{folder}/ranges", f"consumer_group STRING, {SCHEMAS['offset_ranges']}"
    )

    def deliver_batch(batch: DataFrame, batch_id: int) -> None:
        ranges_table.write(
            compute_offset_bounds(
                delivered_table.write(batch, batch_id), "consumer_group"
            ),
            batch_id,
        )

    for_each_batch(unread, folder, deliver_batch)
    write_version(
        _aggregate_consumer_positions(ranges_table.read(), start_offsets),
        f"{folder}/offsets",
    )
    return delivered_table.read()


def _aggregate_consumer_positions(
    ranges: DataFrame, start_offsets: DataFrame
) -> DataFrame:
    """Aggregate deliveries into one batch per group and partition, timestamped to be the latest."""
    offset_bounds = ranges.groupBy(*GROUP_PARTITION_KEY).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
    )
    return lookup_join(offset_bounds, start_offsets, GROUP_PARTITION_KEY).select(
        "consumer_group",
        greatest(current_timestamp(), "batch_ts").alias("batch_ts"),
        *OffsetRange._fields,
    )
