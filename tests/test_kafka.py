"""Tests for the Kafka source. A fake connector honours the real options, so no broker is needed."""

import json
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    SimpleDataSourceStreamReader,
)

from tests.compare import collect_row_counts
from tests.tables import NOON, write_tables
from topicweave.operators.ranges import OffsetRange, plan_fetch_spans
from topicweave.plans.replay.consumers import consumer_resume_read
from topicweave.plans.replay.reads import declared_range_read, live_broker_read
from topicweave.sources.kafka import (
    KafkaTopics,
    build_source_options,
    build_offset_range_options,
)
from topicweave.sources.tables import SCHEMAS, read_table, records_to_dataframe
from topicweave.sources.topics import CONSUMER_SETTING, open_topics

# Placeholder address; no connection is ever made.
BROKER_CONFIG = {"bootstrap.servers": "broker.invalid:9092"}


@pytest.fixture
def stand_in_connector(spark, monkeypatch):
    """Register a fake source with offsets 0-9 of a few topics. Batch reads skip 0-1 as expired."""
    end_offsets = {
        "test": 10,
        "example": 10,
        "notes": 10,
        "__consumer_offsets": 10,
        "__long": 10**12,
    }

    def resolve_topics(options):
        assert (
            options["kafka.bootstrap.servers"] and options["failOnDataLoss"] == "false"
        )
        if "assign" in options:
            assignment = json.loads(options["assign"])
            assert all(
                topic in end_offsets and partitions == [0]
                for topic, partitions in assignment.items()
            ), "unknown"
            return list(assignment)
        if "subscribe" in options:
            return [
                topic
                for topic in end_offsets
                if topic in options["subscribe"].split(",")
            ]
        return [
            topic
            for topic in end_offsets
            if re.fullmatch(options["subscribePattern"], topic)
        ]

    def resolve_offset(topic, offset_spec):
        named_offsets = {"earliest": 0, "latest": end_offsets[topic]}
        return (
            named_offsets[offset_spec]
            if offset_spec in named_offsets
            else json.loads(offset_spec)[topic]["0"]
        )

    def generate_records(options, first_offset):
        for topic in resolve_topics(options):
            start = max(resolve_offset(topic, options["startingOffsets"]), first_offset)
            end = resolve_offset(topic, options.get("endingOffsets", "latest"))
            assert end <= end_offsets[topic] and end - start < 1000, "fetches too much"
            for offset in range(start, end):
                yield (
                    None,
                    b"ann",
                    topic,
                    0,
                    offset,
                    datetime(2024, 3, 4, tzinfo=UTC),
                    0,
                )

    class FakeBatchReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return generate_records(self.options, first_offset=2)

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {}

        def read(self, start):
            end = {
                topic: {"0": end_offsets[topic]}
                for topic in resolve_topics(self.options)
            }
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(
                [] if start else list(generate_records(self.options, first_offset=0))
            )

    class Connector(DataSource):
        def schema(self):
            return (
                "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,"
                " timestamp TIMESTAMP, timestampType INT"
            )

        def reader(self, schema):
            return FakeBatchReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

    spark.dataSource.register(Connector)
    monkeypatch.setattr("topicweave.sources.kafka.FORMAT", Connector.name())


def test_maps_consumer_properties_to_source_options():
    settings = BROKER_CONFIG | {
        "group.id": "joiner",
        "auto.offset.reset": "latest",
        "enable.auto.commit": "false",
        "value.deserializer": "org.apache.kafka.common.serialization.StringDeserializer",
    }
    assert build_source_options(settings) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.group.id": "joiner",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert build_source_options(BROKER_CONFIG)["startingOffsets"] == "earliest"


def test_rejects_unsupported_consumer_settings(spark, empty_dir):
    with pytest.raises(ValueError, match="enable.auto.commit"):
        build_source_options(BROKER_CONFIG | {"enable.auto.commit": "true"})
    with pytest.raises(ValueError, match="earliest"):
        open_topics(spark, empty_dir, {"auto.offset.reset": "latest"})
    with pytest.raises(
        ValueError, match="bootstrap.server given, but no bootstrap.servers"
    ):
        open_topics(spark, empty_dir, {"bootstrap.server": "broker.invalid:9092"})


def test_range_options_assign_partitions_and_clamp_negative_offsets():
    options = build_offset_range_options(
        [OffsetRange("test", 1, -2, 7), OffsetRange("test", 0, 5, 2**40)]
    )
    assert {name: json.loads(value) for name, value in options.items()} == {
        "assign": {"test": [0, 1]},
        "startingOffsets": {"test": {"0": 5, "1": 0}},
        "endingOffsets": {"test": {"0": 2**40, "1": 7}},
    }


def test_kafka_source_schema_matches_archived_log(spark, empty_dir, stand_in_connector):
    messages_df = open_topics(spark, empty_dir, BROKER_CONFIG).read()
    assert messages_df.dtypes == read_table(spark, empty_dir, "topic_log").dtypes
    assert collect_row_counts(messages_df.select("topic")) == {
        ("test",): 8,
        ("example",): 8,
        ("notes",): 8,
    }


def test_reads_broker_settings_from_session_config(
    spark, configure, empty_dir, stand_in_connector
):
    configure({CONSUMER_SETTING: json.dumps(BROKER_CONFIG)})
    ranges = [OffsetRange("test", 0, 0, 4), OffsetRange("test", 0, 8, 100)]
    fetched_df = declared_range_read(spark, empty_dir, ranges=ranges)
    assert collect_row_counts(fetched_df) == {
        ("test", 0, offset, None, "ann"): 1 for offset in (2, 3, 8, 9)
    }


def test_counts_expired_offsets_without_failing(spark, empty_dir, stand_in_connector):
    report_df = live_broker_read(spark, empty_dir, consumer_settings=BROKER_CONFIG)
    assert collect_row_counts(report_df) == {
        (topic, 0, 0, 10, 10, 8, 2): 1 for topic in ("test", "example")
    }


def test_range_read_skips_large_gaps_and_unknown_partitions(
    spark, configure, empty_dir, stand_in_connector
):
    configure({CONSUMER_SETTING: json.dumps(BROKER_CONFIG)})
    ranges = [
        OffsetRange("__long", 0, start, start + 1) for start in (5, 10**6, 10**11)
    ]
    ranges += [OffsetRange("test", 99, 0, 5), OffsetRange("nowhere", 0, 0, 5)]
    fetched_df = declared_range_read(spark, empty_dir, ranges=ranges)
    assert collect_row_counts(fetched_df.select("msg_offset")) == {
        (5,): 1,
        (10**6,): 1,
        (10**11,): 1,
    }


def test_fetch_spans_skip_largest_offset_gaps(spark):
    ranges = [("test", 0, start, start + 10) for start in (0, 5, 20, 200, 5000, 9000)]
    ranges_df = records_to_dataframe(
        spark, [*ranges, ("test", 1, 7, 7)], SCHEMAS["offset_ranges"]
    )
    spans = [
        span[2:] for span in plan_fetch_spans(ranges_df, min_hole=100, max_spans=3)
    ]
    assert spans == [(0, 210), (5000, 5010), (9000, 9010)]


def test_consumers_resume_from_saved_offsets(
    spark, configure, data_dir, stand_in_connector, monkeypatch
):
    def capture_options(source, reader, options, original_load=KafkaTopics._load):
        captured_options.append(options)
        return original_load(source, reader, options)

    captured_options = []
    monkeypatch.setattr(KafkaTopics, "_load", capture_options)
    configure({CONSUMER_SETTING: json.dumps(BROKER_CONFIG)})
    batches = [("a", NOON, "test", 0, 0, 8), ("a", NOON, "notes", 7, 0, 3)]
    consumed_df = consumer_resume_read(
        spark, write_tables(data_dir, {"consumer_batches": batches})
    )
    assert json.loads(captured_options[-1]["startingOffsets"]) == {
        "notes": {"0": -2},
        "test": {"0": 8},
    }
    assert collect_row_counts(consumed_df.select("topic")) == {
        ("test",): 2,
        ("notes",): 10,
    }
