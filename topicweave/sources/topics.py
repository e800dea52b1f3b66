"""A common interface for reading topics from a Kafka broker or an archive table."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicweave.operators.ranges import (
    StartOffsets,
    filter_by_ranges,
    build_start_offset_filter,
)
from topicweave.sources.kafka import SPARK_MANAGED_PROPERTIES, KafkaTopics
from topicweave.sources.tables import read_table, stream_table, stream_table_in_batches

CONSUMER_SETTING = "spark.topicweave.consumer"

# Consumer properties that do not require a broker.
_ARCHIVE_SETTINGS = {"group.id", "client.id", *SPARK_MANAGED_PROPERTIES}


class TopicSource(Protocol):
    """A source of messages in the `topic_log` schema. Topic names match exactly; None means all."""

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the retained messages as a batch DataFrame."""

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Batch-read the messages within the offset ranges, returning each message once."""

    def stream(
        self,
        topics: Sequence[str] | None = None,
        *,
        starts: StartOffsets | None = None,
        limit_batches: bool = True,
    ) -> DataFrame:
        """Stream from the earliest retained offsets, without failing on data loss.

        `starts` skips messages before the given offsets on a best-effort basis, so some may still
        be returned. If `limit_batches` is False, the first micro-batch has all available messages.
        """

    def stream_in_batches(self, folder: str) -> DataFrame:
        """Stream all topics, splitting the backlog across several micro-batches."""


@dataclass(frozen=True)
class ArchivedTopics:
    """A topic source backed by the `topic_log` table in `data_dir`."""

    spark: SparkSession
    data_dir: str

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return _filter_by_topics(
            read_table(self.spark, self.data_dir, "topic_log"), topics
        )

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        return filter_by_ranges(self.read(), ranges)

    def stream(
        self,
        topics: Sequence[str] | None = None,
        *,
        starts: StartOffsets | None = None,
        limit_batches: bool = True,
    ) -> DataFrame:
        log_df = stream_table(
            self.spark, self.data_dir, "topic_log", limit_batches=limit_batches
        )
        return _filter_by_topics(
            log_df.filter(build_start_offset_filter(starts)) if starts else log_df,
            topics,
        )

    def stream_in_batches(self, folder: str) -> DataFrame:
        return stream_table_in_batches(self.spark, self.data_dir, "topic_log", folder)


def open_topics(
    spark: SparkSession,
    data_dir: str,
    consumer_settings: Mapping[str, str] | None = None,
) -> TopicSource:
    """Open the broker named by `bootstrap.servers`, or without one the log under `data_dir`.

    `consumer_settings` are Kafka consumer properties. They add to those that the session holds as
    a JSON object in `spark.topicweave.consumer`, which points every job at a broker at once.
    """
    settings = json.loads(spark.conf.get(CONSUMER_SETTING, "{}")) | dict(
        consumer_settings or {}
    )
    if "bootstrap.servers" in settings:
        return KafkaTopics(spark, settings)
    if broker_only_keys := sorted(settings.keys() - _ARCHIVE_SETTINGS):
        raise ValueError(
            f"{', '.join(broker_only_keys)} given, but no bootstrap.servers"
        )
    if settings.get("auto.offset.reset", "earliest") != "earliest":
        raise ValueError("an archived log can only be read from its earliest offsets")
    return ArchivedTopics(spark, data_dir)


def _filter_by_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return (
        messages if topics is None else messages.filter(col("topic").isin(list(topics)))
    )
