"""Kafka topic source. Requires Spark's `spark-sql-kafka-0-10` package on the classpath."""

import functools
import itertools
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicweave.operators.ranges import (
    OffsetRange,
    StartOffsets,
    plan_fetch_spans,
    filter_by_ranges,
)
from topicweave.session import get_shuffle_parallelism
from topicweave.storage.folders import new_folder_path

FORMAT = "kafka"
MAX_MESSAGES_SETTING = "spark.topicweave.maxMessagesPerBatch"

_BATCH_MESSAGES_PER_TASK = 2_000_000

# Each read fetches one offset range per partition, so skipping a gap costs an extra read and task.
_MIN_SKIPPED_OFFSETS = 1000
_MAX_READS = 64

_EARLIEST = -2

# Consumer properties that Spark's Kafka source manages itself and rejects as options.
SPARK_MANAGED_PROPERTIES = (
    "auto.offset.reset",
    "enable.auto.commit",
    "key.deserializer",
    "value.deserializer",
)


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka source using the caller's consumer properties. Never commits offsets to Kafka."""

    spark: SparkSession
    settings: Mapping[str, str]

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return self._load(
            self.spark.read,
            _build_subscribe_options(topics) | {"startingOffsets": "earliest"},
        )

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        spans = plan_fetch_spans(ranges, _MIN_SKIPPED_OFFSETS, _MAX_READS)
        end_offsets = self.end_offsets({span.topic for span in spans}) if spans else {}
        spans_by_partition = {}
        for span in spans:
            # Clip to the end offsets: Kafka fails on missing partitions and waits for future offsets.
            until_offset = min(span.until_offset, end_offsets.get(span[:2], 0))
            if max(span.from_offset, 0) < until_offset:
                clipped = span._replace(until_offset=until_offset)
                spans_by_partition.setdefault(span[:2], []).append(clipped)
        dfs = [
            self._load(
                self.spark.read, build_offset_range_options(filter(None, read_spans))
            )
            for read_spans in itertools.zip_longest(*spans_by_partition.values())
        ]
        if not dfs:
            return self.read().limit(0)
        return filter_by_ranges(functools.reduce(DataFrame.union, dfs), ranges)

    def stream(
        self,
        topics: Sequence[str] | None = None,
        *,
        starts: StartOffsets | None = None,
        limit_batches: bool = True,
    ) -> DataFrame:
        options = _build_subscribe_options(topics)
        if starts:
            # The source requires starting offsets for exactly the partitions that exist.
            end_offsets = self.end_offsets(topics).items()
            start_offsets = {
                tp: min(starts.get(tp, _EARLIEST), end) for tp, end in end_offsets
            }
            options |= build_starting_offset_options(start_offsets)
        if limit_batches:
            default_limit = str(
                _BATCH_MESSAGES_PER_TASK * get_shuffle_parallelism(self.spark)
            )
            options["maxOffsetsPerTrigger"] = self.spark.conf.get(
                MAX_MESSAGES_SETTING, default_limit
            )
        return self._load(self.spark.readStream, options)

    def stream_in_batches(self, folder: str) -> DataFrame:
        return self.stream()

    def end_offsets(self, topics: Iterable[str] | None) -> dict[tuple[str, int], int]:
        """Return the end offset (next message's offset) of each existing partition in `topics`.

        Offsets come from the progress of a query that starts at `latest` and so fetches no data.
        """
        options = _build_subscribe_options(None) | {"startingOffsets": "latest"}
        if topics is not None:
            options["subscribePattern"] = "|".join(map(re.escape, sorted(topics)))
        writer = self._load(self.spark.readStream, options).writeStream.trigger(
            availableNow=True
        )
        query = writer.start(
            format="noop", checkpointLocation=new_folder_path(self.spark, "topic-ends")
        )
        query.awaitTermination()
        progress = query.lastProgress
        offsets_by_topic = (
            progress and json.loads(progress.json)["sources"][0]["endOffset"]
        )
        return {
            (topic, int(partition_id)): offset
            for topic, offsets in (offsets_by_topic or {}).items()
            for partition_id, offset in offsets.items()
        }

    def _load(self, reader, options: dict[str, str]) -> DataFrame:
        # Without `minPartitions`, a single task would read an entire high-volume topic partition.
        partition_options = {
            "minPartitions": str(self.spark.sparkContext.defaultParallelism)
        }
        records = reader.format(FORMAT).load(
            **(build_source_options(self.settings) | partition_options | options)
        )
        return records.select(
            "topic",
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            col("timestamp").alias("msg_ts"),
            col("timestampType").alias("ts_type"),
        )


def build_source_options(settings: Mapping[str, str]) -> dict[str, str]:
    """Convert consumer properties to Spark Kafka source options.

    Auto-commit is rejected because offsets are tracked in Spark's checkpoint. Deserializers are
    ignored because payloads are read as bytes. Expired offsets are skipped.
    """
    if str(settings.get("enable.auto.commit", "false")).lower() != "false":
        raise ValueError(
            "enable.auto.commit must be false: progress is kept in the checkpoint"
        )
    consumer_options = {
        f"kafka.{name}": str(value)
        for name, value in settings.items()
        if name not in SPARK_MANAGED_PROPERTIES
    }
    offset_reset = settings.get("auto.offset.reset", "earliest")
    return consumer_options | {
        "startingOffsets": offset_reset,
        "failOnDataLoss": "false",
    }


def build_starting_offset_options(starts: StartOffsets) -> dict[str, str]:
    """Build the `startingOffsets` option for a new stream. Negative offsets mean earliest."""
    offsets_by_topic = {}
    for (topic, partition_id), offset in sorted(starts.items()):
        offsets_by_topic.setdefault(topic, {})[partition_id] = (
            offset if offset >= 0 else _EARLIEST
        )
    return {"startingOffsets": json.dumps(offsets_by_topic)}


def build_offset_range_options(spans: Iterable[OffsetRange]) -> dict[str, str]:
    """Build the options for a batch read of one offset range per partition."""
    assignments = {}
    start_offsets = {}
    end_offsets = {}
    for topic, partition_id, from_offset, until_offset in sorted(spans):
        assignments.setdefault(topic, []).append(partition_id)
        # Clamp to zero because the source interprets negative offsets as "earliest" or "latest".
        start_offsets.setdefault(topic, {})[partition_id] = max(from_offset, 0)
        end_offsets.setdefault(topic, {})[partition_id] = max(until_offset, 0)
    return {
        "assign": json.dumps(assignments),
        "startingOffsets": json.dumps(start_offsets),
        "endingOffsets": json.dumps(end_offsets),
    }


def _build_subscribe_options(topics: Sequence[str] | None) -> dict[str, str]:
    if topics is None:
        # Exclude Kafka's internal topics, whose names start with two underscores.
        return {"subscribePattern": "(?!__).*"}
    return {"subscribe": ",".join(topics)}
