"""Tests for decoding, random fields, text formatting and user-supplied callbacks."""

import json
import math
import random
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import corr

from tests.compare import assert_same_rows, collect_row_counts, query_row_counts
from tests.tables import message, write_tables
from topicweave.functions.text import decode_utf8
from topicweave.plans.orders.lookups import owner_vehicle_entries, owner_vehicle_lookup
from topicweave.plans.records import person_records, salary_records
from topicweave.plans.topics import ingest, tails, typed_records
from topicweave.sources.tables import read_table
from topicweave.storage.versions import current_version


def test_each_malformed_sequence_becomes_one_replacement_character(spark, data_dir):
    # Build synthetic corrupt payloads from UTF-8 boundary byte values.
    boundary_bytes = bytes.fromhex(
        "41 80 8f 90 9f a0 bd bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    rng = random.Random(0)
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(3000)
    ]
    write_tables(
        data_dir, {"topic_log": [message("t", *entry) for entry in enumerate(payloads)]}
    )

    expected = Counter(
        (payload, payload.decode(errors="replace")) for payload in payloads
    )
    log_df = read_table(spark, data_dir, "topic_log")
    assert_same_rows(
        collect_row_counts(log_df.select("msg_value", decode_utf8("msg_value"))),
        expected,
    )
    assert_same_rows(
        query_row_counts("SELECT msg_value, value_text FROM messages", data_dir),
        expected,
    )


def test_every_person_message_becomes_a_record_with_trace(spark, odd_dir):
    records_df = typed_records.person_record_stream(spark, odd_dir)
    expected = query_row_counts(
        "SELECT * EXCLUDE person_ts FROM person_messages", odd_dir
    )
    assert_same_rows(
        collect_row_counts(
            records_df.select("partition_id", "msg_offset", "name_person")
        ),
        expected,
    )
    for _, _, age, person_id, name, version, trace in collect_row_counts(records_df):
        display_name = "null" if name is None else name
        assert person_id == "id" and 1 <= age <= 50 and 1 <= version <= 100
        assert (
            trace
            == f"Person table -- name : {display_name} age : {age} versionNumber : {version}"
        )


def test_every_salary_message_becomes_a_record_with_trace(spark, odd_dir):
    records_df = typed_records.salary_record_stream(spark, odd_dir)
    expected = query_row_counts(
        "SELECT * EXCLUDE salary_ts FROM salary_messages", odd_dir
    )
    assert_same_rows(
        collect_row_counts(records_df.select("partition_id", "msg_offset", "name")),
        expected,
    )
    for _, _, amount, name, trace in collect_row_counts(records_df):
        display_name = "null" if name is None else name
        assert trace == f"Salary table -- name : {display_name} amount : {amount}"
    amounts = collect_row_counts(
        records_df.filter("name = 'hot payee'").select("amount")
    )
    assert set(amounts) == {(amount,) for amount in range(1, 41)}


def test_random_fields_are_independent_and_unaffected_by_partitioning(
    spark, medium_dir
):
    log_df = read_table(spark, medium_dir, "topic_log")
    persons_df = person_records(log_df)
    assert_same_rows(
        collect_row_counts(person_records(log_df.repartition(5))),
        collect_row_counts(persons_df),
    )
    assert (
        persons_df.select("age", "version_number").distinct().count() > 0.98 * 50 * 100
    )
    assert abs(salary_records(persons_df).agg(corr("age", "amount")).first()[0]) < 0.03


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_random_fields_are_uniformly_distributed(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    topics = query_row_counts("SELECT topic FROM topic_log", data_dir)
    topic_counts = Counter(topic for (topic,) in topics.elements())
    histogram = typed_records.random_field_spread(spark, data_dir).collect()
    assert len(histogram) == 190
    fields = [
        ("age", "test", 50),
        ("version_number", "test", 100),
        ("amount", "example", 40),
    ]
    for field, topic, max_value in fields:
        rows = [row for row in histogram if row.field_name == field]
        mean = topic_counts[topic] / max_value
        assert sorted(row.drawn_value for row in rows) == list(range(1, max_value + 1))
        assert {row.n_total for row in rows} == {
            sum(row.n_messages for row in rows),
            topic_counts[topic],
        }
        assert all(
            abs(row.n_messages - mean) <= 6 * math.sqrt(mean) + 3 for row in rows
        )


def test_vehicle_report_has_an_entry_per_owner(spark, data_dir, work_dir):
    owners = [("ann", 1, 2, "3"), (None, None, 1, "2")]
    write_tables(
        data_dir, {"owners": owners, "vehicles": [("van", 2, "3"), ("bus", 2, "3")]}
    )
    owner_vehicle_lookup(spark, data_dir, work_dir=work_dir)

    part_files_df = spark.read.text(
        current_version(spark, f"{work_dir}/report"), wholetext=True
    )
    matched = (
        "*************OrderID : 3 Version : 2 \n"
        " Person : Person{name='ann', age=1, version=2, orderId='3'}\n"
        "vehicle : Vehicle{vehicleName='bus', carVersion=2, orderId='3'}\n"
    )
    unmatched = (
        "*************OrderID : 2 Version : 1 \n"
        " Person : Person{name='null', age=null, version=1, orderId='2'}\n"
        "vehicle : null\n"
    )
    report = "".join(row.value for row in part_files_df.collect())
    assert report in (matched + unmatched, unmatched + matched)


def test_predicate_column_names_ignore_case_but_not_underscores(spark, odd_dir):
    filtered_df = typed_records.persons_predicate_filter(
        spark, odd_dir, condition="AGE > Version_Number"
    )
    assert_same_rows(
        collect_row_counts(filtered_df),
        query_row_counts("FROM persons WHERE age > version_number", odd_dir),
    )
    with pytest.raises(AnalysisException, match="versionnumber"):
        typed_records.persons_predicate_filter(
            spark, odd_dir, condition="age = versionnumber"
        )


def test_mapper_accepts_custom_function_and_schema(spark, odd_dir):
    def double_offsets(records):
        return {"n": [2 * offset for offset in records["msg_offset"].to_pylist()]}

    mapped_df = typed_records.custom_record_mapper(
        spark, odd_dir, mapping=double_offsets, schema="n LONG"
    )
    expected = query_row_counts(
        "SELECT 2 * person_offset FROM person_messages", odd_dir
    )
    assert_same_rows(collect_row_counts(mapped_df), expected)


def test_mapper_raises_when_records_are_dropped(spark, odd_dir):
    with pytest.raises(PySparkException, match="one record for each"):
        typed_records.custom_record_mapper(
            spark, odd_dir, mapping=lambda records: {"n": [1]}, schema="n INT"
        )


@pytest.mark.parametrize("job", [tails.topic_tail, owner_vehicle_entries])
def test_default_sink_writes_each_line_exactly_once(spark, odd_dir, work_dir, job):
    for _ in range(2):
        output_rows = job(spark, odd_dir, work_dir=work_dir).collect()
    written = b"".join(
        path.read_bytes() for path in Path(work_dir, "lines").glob("*.txt")
    )
    expected = "".join(f"{row.line}\n" for row in output_rows)
    assert output_rows and Counter(written.decode().split("\n")) == Counter(
        expected.split("\n")
    )


@pytest.mark.parametrize("job", [tails.topic_tail, owner_vehicle_entries])
def test_custom_sink_receives_every_record(spark, small_dir, tmp_path, job):
    def write_record(record):
        Path(tmp_path, uuid.uuid4().hex).write_text(json.dumps(list(record.values())))

    lines_df = job(spark, small_dir, output=write_record)
    received = Counter(
        tuple(json.loads(path.read_text())) for path in tmp_path.iterdir()
    )
    assert received
    assert_same_rows(received, collect_row_counts(lines_df))


def test_sink_callbacks_run_once_per_batch_and_once_per_partition(spark, tmp_path):
    for offset in range(4):
        data_dir = write_tables(
            tmp_path, {"topic_log": [message("test", offset, "ann")]}
        )
    opened_batch_ids = []

    def open_batch(batch_id):
        opened_batch_ids.append(batch_id)

        def summarize_partition(partition_no, chunks):
            n_messages = sum(chunk.num_rows for chunk in chunks)
            summary = {
                "batch_id": batch_id,
                "partition_no": partition_no,
                "topic": "call",
            }
            summary |= {
                "partition_id": partition_no,
                "n_messages": n_messages,
                "n_null": 0,
            }
            yield {name: [value] for name, value in summary.items()} | {"n_bytes": [1]}

        return summarize_partition

    calls = ingest.stream_partition_sink(
        spark, data_dir, open_batch=open_batch
    ).collect()
    assert opened_batch_ids == [0]
    assert sorted(call.partition_id for call in calls) == list(range(len(calls)))
    assert {call.n_bytes for call in calls} == {1}
    assert sum(call.n_messages for call in calls) == 4
