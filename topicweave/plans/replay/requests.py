"""Validate replay requests and plan the offset ranges to replay."""

from pyspark.sql import DataFrame, SparkSession

from topicweave.operators.consumers import validate_range_requests
from topicweave.operators.offsets import split_into_chunks, build_hourly_index
from topicweave.operators.ranges import PARTITION_KEY, merge_ranges
from topicweave.sources.tables import read_table
from topicweave.sources.topics import open_topics


def replay_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested range against the log and count the messages it would return."""
    log = open_topics(spark, data_dir).read()
    return validate_range_requests(log, read_table(spark, data_dir, "offset_ranges"))


def replay_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the requests into the fewest ranges, so that no offset is fetched twice."""
    return merge_ranges(
        read_table(spark, data_dir, "offset_ranges"), count_as="n_requests"
    )


def replay_chunk_plan(
    spark: SparkSession, data_dir: str, *, size: int = 100
) -> DataFrame:
    """Split each partition into ranges of `size` messages for a balanced or rate-limited replay."""
    return split_into_chunks(open_topics(spark, data_dir).read(), size)


def hourly_offset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map UTC hours to offsets, so that a replay can seek by timestamp despite late messages."""
    return build_hourly_index(open_topics(spark, data_dir).read()).select(
        *PARTITION_KEY,
        "hour_start",
        "n_messages",
        "from_offset",
        "until_offset",
        "seek_offset"
    )
