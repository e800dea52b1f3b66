"""Audit the log's offset ranges, offset gaps and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, lit, unix_micros

from topicweave.functions.text import render_template
from topicweave.functions.times import HOUR, to_micros
from topicweave.operators.offsets import (
    compute_offset_bounds,
    find_gaps,
    with_max_preceding_timestamp,
)
from topicweave.operators.ranges import MESSAGE_ID, PARTITION_KEY
from topicweave.plans.formats import RANGE_LINE
from topicweave.sources.topics import open_topics


def offset_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset range, message count and number of missing offsets."""
    return compute_offset_bounds(open_topics(spark, data_dir).read()).withColumns(
        {
            "n_missing": expr("until_offset - from_offset - n_messages"),
            "line": render_template(RANGE_LINE),
        }
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps within each partition, which consumers skip silently."""
    gaps = find_gaps(open_topics(spark, data_dir).read())
    return gaps.selectExpr("*", "until_offset - from_offset AS n_missing")


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far event times lag those at earlier offsets, to help tune allowed lateness."""
    log = open_topics(spark, data_dir).read().select(*MESSAGE_ID, "msg_ts")
    lateness_us = greatest(unix_micros("newest_ts") - unix_micros("msg_ts"), lit(0))
    by_partition = with_max_preceding_timestamp(log, "newest_ts").groupBy(
        *PARTITION_KEY
    )
    return by_partition.agg(
        count("*").alias("n_messages"),
        count_if(lateness_us > 0).alias("n_late"),
        count_if(lateness_us > to_micros(HOUR)).alias("n_over_hour"),
        F.max(lateness_us).alias("max_late_us"),
    )
