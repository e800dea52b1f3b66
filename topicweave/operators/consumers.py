"""Reconcile the offset ranges that consumers requested or recorded against the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, shiftright

from topicweave.operators.dedup import keep_highest
from topicweave.operators.joins import lookup_join
from topicweave.operators.offsets import (
    count_messages_below,
    compute_offset_bounds_from_runs,
)
from topicweave.operators.ranges import (
    MAX_FILTER_TOPICS,
    MESSAGE_ID,
    PARTITION_KEY,
    OffsetRange,
    StartOffsets,
    drop_empty_ranges,
)
from topicweave.operators.running import position_to_block, with_running_aggregates
from topicweave.session import estimate_task_count
from topicweave.storage.versions import materialize

GROUP_PARTITION_KEY = ("consumer_group", *PARTITION_KEY)

_OFFSET_BUCKET_KEY = (*PARTITION_KEY, "stretch")
_OFFSET_BUCKET_BITS = 6


def saved_offsets(batches: DataFrame) -> DataFrame:
    """Return each group's `saved_offset` per partition, and the `batch_ts` at which it was saved.

    This is the end offset of the latest batch, which after a rewind is not the highest offset read.
    """
    end_offsets = batches.selectExpr(
        *GROUP_PARTITION_KEY, "batch_ts", "until_offset AS saved_offset"
    )
    return keep_highest(
        end_offsets, GROUP_PARTITION_KEY, by=["batch_ts", "saved_offset"]
    )


def get_subscribed_topics(group_offsets: DataFrame) -> list[str] | None:
    """Return the groups' subscribed topics for use as a read filter, or None to read all topics."""
    topics = group_offsets.select("topic").distinct().take(MAX_FILTER_TOPICS + 1)
    return (
        [row.topic for row in topics] if 0 < len(topics) <= MAX_FILTER_TOPICS else None
    )


def get_min_saved_offsets(group_offsets: DataFrame) -> StartOffsets:
    """Return a shared stream's start offsets for partitions that every subscribed group has read."""
    subscriber_counts = (
        _subscriptions(group_offsets).groupBy("topic").agg(count("*").alias("n_groups"))
    )
    min_offsets = group_offsets.groupBy(*PARTITION_KEY).agg(
        F.min("saved_offset").alias("start"), count("*").alias("n_groups")
    )
    start_offsets = min_offsets.join(subscriber_counts, ["topic", "n_groups"]).collect()
    return {(row.topic, row.partition_id): row.start for row in start_offsets}


def get_unread_messages(log: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Return the messages in each group's subscribed topics at or after its saved offsets.

    Partitions with no saved offset are returned in full. `log` may be a streaming DataFrame.
    """
    subscribed_messages = log.join(_subscriptions(group_offsets), "topic")
    positions = group_offsets.select(*GROUP_PARTITION_KEY, "saved_offset")
    return (
        lookup_join(subscribed_messages, positions, GROUP_PARTITION_KEY)
        .filter("saved_offset IS NULL OR msg_offset >= saved_offset")
        .select("consumer_group", *log.columns)
    )


def measure_lag(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Report each consumer group's lag in every partition of its subscribed topics."""
    group_offsets = saved_offsets(batches).drop("batch_ts")
    log_bounds = _log_offset_bounds(log)
    group_partitions = (
        _subscriptions(group_offsets)
        .join(log_bounds, "topic")
        .join(group_offsets, list(GROUP_PARTITION_KEY), "full")
    )
    read_counts = count_messages_below(
        log, group_offsets.withColumnRenamed("saved_offset", "offset")
    )
    return _with_count_below(
        group_partitions, read_counts, "saved_offset", "n_read"
    ).selectExpr(
        *GROUP_PARTITION_KEY,
        "saved_offset",
        "log_start",
        "log_end",
        "coalesce(n_held, 0) - coalesce(n_read, 0) AS n_pending",
        "greatest(log_start - saved_offset, 0) AS n_expired",
        "coalesce(saved_offset > log_end, false) AS is_ahead",
    )


def audit_deliveries(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the messages that each group skipped, received once or received more than once."""
    by_partition = _build_delivery_segments(log, batches).groupBy(*GROUP_PARTITION_KEY)
    return by_partition.agg(
        expr("sum(IF(deliveries = 0, n_messages, 0)) AS n_skipped"),
        expr("sum(IF(deliveries = 1, n_messages, 0)) AS n_once"),
        expr("sum(IF(deliveries > 1, n_messages, 0)) AS n_repeated"),
        expr("sum(greatest(deliveries - 1, 0) * n_messages) AS n_extra"),
    )


def find_skipped_ranges(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the ranges between a group's recorded offsets whose messages it never received."""
    skipped = _build_delivery_segments(log, batches).filter(
        "deliveries = 0 AND n_messages > 0"
    )
    return skipped.drop("deliveries")


def find_first_deliveries(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the messages delivered to each group, with `msg_ts` and the earliest `batch_ts`.

    Uses a range join over buckets of 64 offsets. Non-empty buckets are indexed and each range is
    replicated only to those, so a wide but sparse range adds no cost. The task count scales with
    the number of messages and deliveries.
    """
    bucket = shiftright("msg_offset", _OFFSET_BUCKET_BITS).alias("stretch")
    messages = log.select(*MESSAGE_ID, "msg_ts", bucket)
    buckets = materialize(
        messages.groupBy(*_OFFSET_BUCKET_KEY).agg(count("*").alias("n")), "stretches"
    )
    bucket_log = buckets.selectExpr(*PARTITION_KEY, "stretch AS msg_offset")
    ranges = (
        drop_empty_ranges(batches)
        .groupBy("consumer_group", *OffsetRange._fields)
        .agg(F.min("batch_ts").alias("batch_ts"))
        .withColumn("first", shiftright("from_offset", _OFFSET_BUCKET_BITS))
        .withColumn(
            "beyond", shiftright(col("until_offset") - 1, _OFFSET_BUCKET_BITS) + 1
        )
    )
    endpoints = ranges.select(
        *PARTITION_KEY, explode(array("first", "beyond")).alias("offset")
    )
    bucket_indices = materialize(
        count_messages_below(bucket_log, endpoints.union(bucket_log)), "stretch-numbers"
    )

    ranges = _with_count_below(
        _with_count_below(ranges, bucket_indices, "first", "low"),
        bucket_indices,
        "beyond",
        "high",
    )
    bucketed_ranges = ranges.filter("low < high").selectExpr(
        "*", "explode(sequence(low, high - 1)) number"
    )
    indexed_buckets = _with_count_below(buckets, bucket_indices, "stretch", "number")
    bucketed_ranges = materialize(
        bucketed_ranges.join(indexed_buckets, [*PARTITION_KEY, "number"]).select(
            "consumer_group", *OffsetRange._fields, "batch_ts", "stretch", "n"
        ),
        "stretch-ranges",
    )

    # Spark would size the tasks by compressed bytes, but these rows are far larger in memory.
    max_deliveries = bucketed_ranges.selectExpr(
        "least(n, try_subtract(until_offset, from_offset))"
    )
    n_rows = buckets.select("n").union(max_deliveries).agg(F.sum("n")).first()[0]
    n_tasks = estimate_task_count(log.sparkSession, n_rows or 0)
    return (
        messages.repartition(n_tasks, *_OFFSET_BUCKET_KEY)
        .join(
            bucketed_ranges.repartition(n_tasks, *_OFFSET_BUCKET_KEY).hint("merge"),
            list(_OFFSET_BUCKET_KEY),
        )
        .filter("msg_offset >= from_offset AND msg_offset < until_offset")
        .groupBy("consumer_group", *MESSAGE_ID, "stretch", "msg_ts")
        .agg(F.min("batch_ts").alias("batch_ts"))
        .drop("stretch")
    )


def validate_range_requests(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the request count, message count and validation result for each distinct range."""
    requests = ranges.groupBy(*OffsetRange._fields).agg(count("*").alias("n_requests"))
    endpoints = ranges.selectExpr(
        *PARTITION_KEY, "explode(array(from_offset, until_offset)) AS offset"
    )
    counts = count_messages_below(log, endpoints)
    requests = _with_count_below(requests, counts, "from_offset", "n_before_start")
    requests = _with_count_below(requests, counts, "until_offset", "n_before_end")
    return lookup_join(requests, _log_offset_bounds(log), PARTITION_KEY).selectExpr(
        *OffsetRange._fields,
        "n_requests",
        "greatest(n_before_end - n_before_start, 0) AS n_messages",
        """CASE WHEN from_offset > until_offset THEN 'inverted'
                WHEN from_offset = until_offset THEN 'empty'
                WHEN log_start IS NULL THEN 'no_partition'
                WHEN from_offset < log_start THEN 'before_start'
                WHEN until_offset > log_end THEN 'past_end'
                ELSE 'ok' END AS verdict""",
    )


def _build_delivery_segments(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Split each group's partitions into segments at its range boundaries, starting from offset 0.

    All `n_messages` in a segment have the same number of `deliveries`. Both are computed in one
    sweep-line pass over the boundaries, which avoids joining messages to ranges.
    """
    starts = drop_empty_ranges(batches).selectExpr(
        *GROUP_PARTITION_KEY, "from_offset AS offset", "1 AS change"
    )
    # An empty or inverted range delivers nothing, but its end offset still marks the group's progress.
    ends = batches.selectExpr(
        *GROUP_PARTITION_KEY, "until_offset", "-int(from_offset < until_offset)"
    )
    deltas = starts.union(ends)
    boundaries = deltas.groupBy(*GROUP_PARTITION_KEY, "offset").agg(
        F.sum("change").alias("change")
    )
    boundary_counts = _with_count_below(
        boundaries, count_messages_below(log, deltas), "offset", "n_below"
    )
    running_totals = with_running_aggregates(
        materialize(boundary_counts, "delivery-cuts"),
        GROUP_PARTITION_KEY,
        ["offset"],
        position_to_block("offset"),
        sums={"deliveries": "change"},
        maxima={"last_cut": "offset", "n_below_last_cut": "n_below"},
    )
    return running_totals.selectExpr(
        *GROUP_PARTITION_KEY,
        "coalesce(last_cut, 0) AS from_offset",
        "offset AS until_offset",
        "n_below - coalesce(n_below_last_cut, 0) AS n_messages",
        "deliveries",
    )


def _subscriptions(group_offsets: DataFrame) -> DataFrame:
    return group_offsets.select("consumer_group", "topic").distinct()


def _log_offset_bounds(log: DataFrame) -> DataFrame:
    return compute_offset_bounds_from_runs(log).toDF(
        *PARTITION_KEY, "log_start", "log_end", "n_held"
    )


def _with_count_below(
    df: DataFrame, counts: DataFrame, offset_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the number of messages below the offset in `offset_col`."""
    join_keys = {"topic": "topic", "partition_id": "partition_id", offset_col: "offset"}
    return lookup_join(df, counts.withColumnRenamed("n_below", output_col), join_keys)
