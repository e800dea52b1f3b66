"""Tests for declared schemas and the exports that enforce them."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, collect_row_counts, query_row_counts
from tests.restarts import delete_last_commit
from tests.tables import generate_edge_case_tables, write_tables
from topicweave.operators.conform import (
    DeclaredSchema,
    SchemaMismatchError,
    conform_to_schema,
)
from topicweave.plans.exports import persons as exports
from topicweave.plans.exports.warehouse import warehouse_export
from topicweave.plans.records import person_records
from topicweave.sinks.exports import AVRO, Export
from topicweave.sinks.tables import BatchTable
from topicweave.sources.tables import stream_table_in_batches
from topicweave.sources.topics import ArchivedTopics
from topicweave.storage.versions import current_version
from topicweave.streaming.outputs import append_to_export

SCHEMA = DeclaredSchema.load(exports.EXPORT_SCHEMA)
FIELDS = [
    ("id", "string"),
    ("age", "int"),
    ("nameperson", "string"),
    ("version_number", "int"),
]


@pytest.fixture
def pair(spark):
    return spark.sql(
        "SELECT 7 amount, 30 age, 'id' id, 'ann' namePerson, 2S versionNumber"
    )


def write_schema_file(tmp_path, **field_types):
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    path = tmp_path / "declared.avsc"
    path.write_text(
        json.dumps({"type": "record", "name": "Declared", "fields": fields})
    )
    return str(path)


def test_column_matching_ignores_case_and_underscores(pair):
    conformed_df = conform_to_schema(pair, SCHEMA)
    assert conformed_df.schema == SCHEMA.struct and conformed_df.dtypes == FIELDS
    assert collect_row_counts(conformed_df) == {("id", 30, "ann", 2): 1}


def test_explicit_mapping_resolves_ambiguous_columns(pair):
    ambiguous_df = pair.selectExpr("*", "'bob' name_person")
    assert (
        conform_to_schema(ambiguous_df, SCHEMA, {"nameperson": "name_person"})
        .first()
        .nameperson
        == "bob"
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["* EXCEPT (versionNumber)"], "no source column for field 'version_number'"),
        (["*", "'bob' name_person"], "ambiguous source columns for field 'nameperson'"),
        (["* EXCEPT (age)", "1.5 age"], "field 'age' of type int cannot hold"),
    ],
)
def test_rejects_incompatible_columns_before_any_job_runs(pair, columns, complaint):
    with pytest.raises(SchemaMismatchError, match=complaint):
        conform_to_schema(pair.selectExpr(*columns), SCHEMA)


def test_null_in_required_field_raises_with_field_name(pair):
    with pytest.raises(PySparkException, match="null in required field 'age'"):
        conform_to_schema(
            pair.selectExpr("* EXCEPT (age)", "int(NULL) age"), SCHEMA
        ).collect()


@pytest.mark.parametrize(
    "kind", [["int", "string"], {"type": "array", "items": "int"}, "null"]
)
def test_rejects_unsupported_field_types(tmp_path, kind):
    with pytest.raises(SchemaMismatchError, match="field 'odd'"):
        DeclaredSchema.load(write_schema_file(tmp_path, odd=kind))


@pytest.mark.parametrize(
    "job", [exports.stream_join_avro_export, exports.persons_avro_export]
)
def test_export_writes_nothing_on_schema_mismatch(spark, odd_dir, tmp_path, job):
    schema_path = write_schema_file(tmp_path, shoe_size="int")
    with pytest.raises(SchemaMismatchError, match="shoe_size"):
        job(spark, odd_dir, work_dir=str(tmp_path), schema_file=schema_path)
    assert not list(tmp_path.rglob("*.avro"))


@pytest.mark.parametrize(
    "job", [exports.stream_join_avro_export, exports.stream_join_parquet_export]
)
def test_streaming_export_is_exactly_once_after_crash(spark, data_dir, work_dir, job):
    log = generate_edge_case_tables()["topic_log"]
    write_tables(data_dir, {"topic_log": log[:1200]})
    job(spark, data_dir, work_dir=work_dir)
    delete_last_commit(work_dir)
    write_tables(data_dir, {"topic_log": log[1200:]})
    exported_df = job(spark, data_dir, work_dir=work_dir)

    salary_counts = query_row_counts(
        "SELECT name FROM salary_messages WHERE name IS NOT NULL", data_dir
    )
    expected = Counter()
    for row in person_records(ArchivedTopics(spark, data_dir).read(["test"])).collect():
        expected["id", row.age, row.name_person, row.version_number] += salary_counts[
            (row.name_person,)
        ]
    assert exported_df.dtypes == FIELDS
    assert_same_rows(collect_row_counts(exported_df), expected)

    for path in Path(work_dir, "rows").glob("part-*"):
        if path.suffix == ".avro":
            assert b'"name":"PersonExport"' in path.read_bytes()
        else:
            assert not any(field.nullable for field in pq.read_schema(path))


def test_quarantines_invalid_rows_with_null_field_names(spark, data_dir, work_dir):
    persons = [("a", "", -1, 1), ("b", "bob", None, 1), (None, None, 3, 1)]
    write_tables(data_dir, {"persons": persons})
    for _ in range(2):
        exported_df = exports.persons_avro_export(spark, data_dir, work_dir=work_dir)
        assert collect_row_counts(exported_df) == {("a", -1, "", 1): 1}
    quarantined_rows = spark.read.parquet(
        f"{current_version(spark, work_dir)}/quarantined"
    ).collect()
    reasons = {row[:4]: row.null_fields for row in quarantined_rows}
    assert reasons == {persons[1]: ["age"], persons[2]: ["id", "nameperson"]}


def test_compaction_keeps_committed_rows_in_fewer_files(
    spark, small_dir, tmp_path, work_dir
):
    export_dir = tmp_path / "export"
    persons_df = stream_table_in_batches(
        spark, small_dir, "persons", str(export_dir)
    ).dropna()
    exported_df = append_to_export(persons_df, str(export_dir), Export(AVRO, SCHEMA))
    failed_task_output = next(export_dir.glob("rows/*.avro")).read_bytes()
    (export_dir / "rows" / "part-uncommitted.avro").write_bytes(failed_task_output)

    for _ in range(2):
        compacted_df = exports.warehouse_compaction(
            spark, str(export_dir), work_dir=work_dir
        )
        assert len(compacted_df.inputFiles()) == 1 < len(exported_df.inputFiles())
        current_df = spark.read.parquet(current_version(spark, work_dir))
        assert current_df.inputFiles() == compacted_df.inputFiles()
        assert_same_rows(
            collect_row_counts(compacted_df), collect_row_counts(exported_df)
        )


def test_compaction_is_not_published_on_data_loss(spark, pair, tmp_path, monkeypatch):
    export_dir = str(tmp_path / "export")
    warehouse_dir = str(tmp_path / "warehouse")
    original_write = Export.write
    Export(AVRO, SCHEMA).write(pair.union(pair), f"{export_dir}/rows")
    monkeypatch.setattr(
        Export, "write", lambda self, df, path: original_write(self, df.limit(1), path)
    )
    with pytest.raises(RuntimeError, match="holds 2 rows"):
        exports.warehouse_compaction(spark, export_dir, work_dir=warehouse_dir)
    assert current_version(spark, warehouse_dir) is None


@pytest.mark.parametrize(
    "job", [exports.stream_join_avro_export, exports.persons_avro_export]
)
def test_export_uses_custom_path_and_column_mapping(spark, odd_dir, tmp_path, job):
    path = str(tmp_path / "warehouse")
    options = {"sources": {"id": "name_person"}}
    first_result = collect_row_counts(
        job(spark, odd_dir, work_dir=str(tmp_path / "work"), path=path, **options)
    )
    job(spark, odd_dir, work_dir=str(tmp_path / "work"), path=path, **options)
    assert first_result and all(
        person_id == name for person_id, _, name, _ in first_result
    )
    assert collect_row_counts(spark.read.format(AVRO).load(path)) == first_result


def test_warehouse_export_is_readable_without_spark_and_quarantines_nulls(
    spark, data_dir, tmp_path
):
    paths = {
        name: str(tmp_path / name) for name in ("work_dir", "avro_path", "parquet_path")
    }
    with pytest.raises(SchemaMismatchError, match="field 'id'"):
        warehouse_export(spark, data_dir, sources={"id": "no_such_column"}, **paths)
    assert not any(Path(path).exists() for path in paths.values())

    write_tables(
        data_dir, {"owners": [("", -1, 2, "7")] * 2 + [("bob", 30, None, "8")]}
    )
    for _ in range(2):
        exported_df = warehouse_export(spark, data_dir, **paths)
    assert collect_row_counts(exported_df) == {
        (file_format, "7", -1, "", 2): 2 for file_format in ("avro", "parquet")
    }
    assert collect_row_counts(pq.read_table(paths["parquet_path"])) == {
        ("7", -1, "", 2): 2
    }
    quarantine_table = BatchTable(
        spark, f"{paths['work_dir']}/stream/quarantined", "owner_name STRING"
    )
    assert collect_row_counts(quarantine_table.read()) == {("bob",): 1}
