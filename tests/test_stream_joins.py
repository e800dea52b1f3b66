"""Tests for unbounded stream-stream joins."""

import re

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, collect_row_counts, query_row_counts
from tests.restarts import get_committed_batch_ids, delete_last_commit
from tests.tables import message, generate_edge_case_tables, write_tables
from topicweave.plans.pairing import streams
from topicweave.plans.pairing.sides import PAIR_ID_COLUMNS
from topicweave.plans.topics.typed_records import (
    person_record_stream,
    salary_record_stream,
)
from topicweave.sources.tables import stream_table
from topicweave.streaming.statements import as_stream_join

ALL_PAIRS_SQL = f"SELECT {', '.join(PAIR_ID_COLUMNS)}, name FROM salary_messages NATURAL JOIN person_messages"


def messages(topic, first_offset, names):
    return [
        message(topic, offset, name) for offset, name in enumerate(names, first_offset)
    ]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_salary_person_join_returns_all_name_matches(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    joined_df = streams.salary_person_stream_join(spark, data_dir)
    record_columns = ["amount", "name", "age", "id", "name_person", "version_number"]
    assert joined_df.columns == [*PAIR_ID_COLUMNS, *record_columns]
    assert_same_rows(
        collect_row_counts(joined_df.select(*PAIR_ID_COLUMNS, "name")),
        query_row_counts(ALL_PAIRS_SQL, data_dir),
    )


def test_joined_rows_match_source_records(spark, odd_dir, capsys):
    joined_df = streams.salary_person_stream_join(spark, odd_dir)
    assert re.search(
        "Batch 0.*salary_offset.*top 20 rows", capsys.readouterr().out, re.DOTALL
    )
    assert spark.table("salary").isStreaming and spark.table("persons").isStreaming

    salaries_df = joined_df.select(
        "salary_partition", "salary_offset", "amount", "name"
    )
    persons_df = joined_df.drop(*salaries_df.columns)
    for side_df, record_stream in [
        (salaries_df, salary_record_stream),
        (persons_df, person_record_stream),
    ]:
        assert set(collect_row_counts(side_df)) <= set(
            collect_row_counts(record_stream(spark, odd_dir).drop("trace"))
        )


def test_incremental_runs_join_messages_from_previous_runs(spark, data_dir, work_dir):
    batches = [
        messages("example", 0, ["ann", "ann", "bob", None])
        + messages("test", 0, ["ann", "cy", None, "Bob"]),
        messages("example", 4, ["cy", ""]) + messages("test", 4, ["ann", "bob", ""]),
    ]
    for run_no, topic_log in enumerate(batches, start=1):
        write_tables(data_dir, {"topic_log": topic_log})
        streams.scheduled_stream_join(spark, data_dir, work_dir=work_dir, run_no=run_no)
    joined_df = streams.scheduled_stream_join(
        spark, data_dir, work_dir=work_dir, run_no=3
    )

    expected = {("ann", 1): 2, ("ann", 2): 2, ("bob", 2): 1, ("cy", 2): 1, ("", 2): 1}
    assert collect_row_counts(joined_df.select("name", "run_no")) == expected
    assert get_committed_batch_ids(work_dir) == [0, 1]


def test_scheduled_join_is_exactly_once_after_crash(spark, data_dir, work_dir):
    topic_log = generate_edge_case_tables()["topic_log"]
    for run_no in range(3):
        write_tables(data_dir, {"topic_log": topic_log[run_no::3]})
        joined_df = streams.scheduled_stream_join(
            spark, data_dir, work_dir=work_dir, run_no=run_no
        )
        delete_last_commit(work_dir)
    assert_same_rows(
        collect_row_counts(joined_df.drop("run_no")),
        query_row_counts(ALL_PAIRS_SQL, data_dir),
    )


def test_follow_mode_join_is_complete_when_key_skew_changes(spark, data_dir, work_dir):
    first_batch = messages("example", 0, ["both"] * 210 + ["rising"])
    first_batch += messages("test", 0, ["both"] * 210 + ["rising"])
    write_tables(data_dir, {"topic_log": first_batch})
    streams.salary_person_stream_join(spark, data_dir, work_dir=work_dir)

    delete_last_commit(work_dir)
    second_batch = messages("example", 300, ["rising"] * 500 + ["both"]) + messages(
        "test", 300, ["both"]
    )
    write_tables(data_dir, {"topic_log": second_batch})
    joined_df = streams.salary_person_stream_join(
        spark, data_dir, work_dir=work_dir, follow_seconds=1
    )

    assert_same_rows(
        collect_row_counts(joined_df.select(*PAIR_ID_COLUMNS, "name")),
        query_row_counts(ALL_PAIRS_SQL, data_dir),
    )


def test_sql_view_join_resolves_columns_case_insensitively(spark, odd_dir):
    statement = "SELECT * FROM salary s JOIN persons p ON s.PAYEE_NAME = p.Name_Person"
    joined_df = streams.sql_view_stream_join(spark, odd_dir, statement=statement)
    expected = query_row_counts(
        "FROM salaries JOIN persons ON payee_name = name_person", odd_dir
    )
    assert_same_rows(collect_row_counts(joined_df), expected)


def test_join_then_filter_accepts_condition_with_equality_predicate(spark, odd_dir):
    condition = (
        "reverse(name_person) = value_text AND age < 3 AND name_person LIKE '%x'"
    )
    joined_df = streams.join_then_filter(spark, odd_dir, condition=condition)
    expected = query_row_counts(
        f"SELECT p.*, value_text FROM persons p JOIN messages ON {condition} AND topic = 'example'",
        odd_dir,
    )
    assert expected
    assert_same_rows(collect_row_counts(joined_df), expected)


def test_join_then_filter_rejects_condition_without_equality_predicate(spark, odd_dir):
    with pytest.raises(PySparkException, match="without equality predicate"):
        streams.join_then_filter(spark, odd_dir, condition="name_person < value_text")


def test_views_expose_only_source_table_columns(spark, data_dir):
    write_tables(data_dir, {"salaries": [("ann", 5)]})
    result_df = streams.sql_view_stream_join(
        spark, data_dir, statement="SELECT to_json(struct(*)) AS text FROM salary;"
    )
    assert collect_row_counts(result_df) == {('{"payee_name":"ann","amount":5}',): 1}


@pytest.mark.parametrize(
    ("statement", "keys"),
    [
        ("FROM {s} JOIN {p} ON age > 0 AND id = payee_name", ("payee_name", "id")),
        (
            "FROM {p}, {s} WHERE upper(id) = payee_name AND amount = age",
            ("age", "amount"),
        ),
        ("FROM {s} JOIN {p} ON upper(payee_name) = name_person", None),
        ("FROM {s} LEFT JOIN {p} ON payee_name = name_person", "no plain join"),
        ("FROM {s} a JOIN {s} b USING (payee_name)", "no plain join"),
        ("FROM {s} JOIN {p} ON amount = age LIMIT 3", "no plain join"),
        (
            "FROM (SELECT DISTINCT amount FROM {s}) JOIN {p} ON amount = age",
            "no plain join",
        ),
        ("FROM {s} JOIN range(5) ON amount = id", "no plain join"),
    ],
)
def test_as_stream_join_matches_only_simple_inner_joins(
    spark, empty_dir, statement, keys
):
    tables = {
        name[0]: stream_table(spark, empty_dir, name)
        for name in ("salaries", "persons")
    }
    join = as_stream_join(
        lambda inputs: spark.sql(f"SELECT * {statement}", **inputs), tables
    )
    assert (join.keys if join else "no plain join") == keys


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_default_topic_view_sql_matches_salary_person_join(
    spark, request, tables, capsys
):
    data_dir = request.getfixturevalue(tables)
    joined_df = streams.topic_view_sql(spark, data_dir)
    assert "Batch 0" in capsys.readouterr().out
    assert (
        spark.table("salary").columns + spark.table("persons").columns
        == joined_df.columns
    )
    expected_df = streams.salary_person_stream_join(spark, data_dir).drop(
        *PAIR_ID_COLUMNS
    )
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_row_counts(joined_df), collect_row_counts(expected_df))


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "SELECT e.VALUE FROM exampledata e JOIN persons ON value = name_person -- {raw}",
            "SELECT name FROM salary_messages NATURAL JOIN person_messages",
        ),
        (
            "SELECT name FROM salary UNION ALL SELECT name_person FROM persons",
            "SELECT name FROM salary_messages UNION ALL SELECT name FROM person_messages",
        ),
        (
            "SELECT name, count(*) AS n FROM salary GROUP BY name",
            "SELECT name, count(*) FROM salary_messages GROUP BY name",
        ),
    ],
)
def test_topic_view_sql_supports_arbitrary_streaming_queries(
    spark, data_dir, work_dir, statement, expected
):
    topic_log = generate_edge_case_tables()["topic_log"]
    for batch in (topic_log[::2], topic_log[1::2]):
        write_tables(data_dir, {"topic_log": batch})
        result_df = streams.topic_view_sql(
            spark, data_dir, work_dir=work_dir, statement=statement
        )
    assert_same_rows(
        collect_row_counts(result_df), query_row_counts(expected, data_dir)
    )
