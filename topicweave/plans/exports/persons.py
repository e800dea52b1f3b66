"""Jobs that export person records and salary-person join results to the warehouse.

Data files are written directly to `path`, which defaults to `<work_dir>/rows`. Checkpoints and
quarantined rows are stored in `work_dir`. `sources` maps schema fields to source columns with
different names.
"""

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, first, isnull, lit

from topicweave.operators.conform import (
    DeclaredSchema,
    SchemaFile,
    build_conformance_report,
    split_invalid_rows,
)
from topicweave.plans.pairing.streams import build_salary_person_join
from topicweave.sinks.exports import AVRO, PARQUET, Export, compact_export, export_table
from topicweave.sources.tables import read_table
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import make_folder, resolve_work_folder
from topicweave.storage.versions import new_version
from topicweave.streaming.outputs import make_export_handler

EXPORT_SCHEMA = files(__package__) / "person_export.avsc"
EXPORT_SCHEMA_V2 = files(__package__) / "person_export_v2.avsc"


def stream_join_avro_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    path: str | None = None,
    sources: Mapping[str, str] | None = None,
    schema_file: SchemaFile = EXPORT_SCHEMA,
) -> DataFrame:
    """Append the salary-person stream join to an Avro directory using a declared schema."""
    export = Export(AVRO, DeclaredSchema.load(schema_file), sources)
    return _export_joined_records(spark, data_dir, work_dir, export, path)


def stream_join_parquet_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    path: str | None = None,
    sources: Mapping[str, str] | None = None,
    schema_file: SchemaFile = EXPORT_SCHEMA,
) -> DataFrame:
    """Append the salary-person stream join to a Parquet directory using a declared schema."""
    export = Export(PARQUET, DeclaredSchema.load(schema_file), sources)
    return _export_joined_records(spark, data_dir, work_dir, export, path)


def persons_avro_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    path: str | None = None,
    sources: Mapping[str, str] | None = None,
    schema_file: SchemaFile = EXPORT_SCHEMA,
) -> DataFrame:
    """Write the person records as Avro, quarantining those with a null in a required field."""
    export = Export(AVRO, DeclaredSchema.load(schema_file), sources)
    persons = read_table(spark, data_dir, "persons")
    return export_table(
        persons, resolve_work_folder(spark, work_dir, "person-export"), export, path
    )


def paid_persons_parquet_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    path: str | None = None,
    sources: Mapping[str, str] | None = None,
    schema_file: SchemaFile = EXPORT_SCHEMA,
) -> DataFrame:
    """Join the salary and person tables, and write the result as Parquet using a declared schema.

    Rows that `export_conformance_report` counts as schema violations are quarantined.
    """
    export = Export(PARQUET, DeclaredSchema.load(schema_file), sources)
    salaries, persons = (
        read_table(spark, data_dir, name) for name in ("salaries", "persons")
    )
    joined = salaries.join(persons, expr("payee_name = name_person"))
    return export_table(
        joined, resolve_work_folder(spark, work_dir, "paid-persons"), export, path
    )


def export_schema_evolution(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export persons with schema v1, then backfill the rejected rows that are valid under v2.

    Both exports share a directory, which is read as one table with v2 as the reader schema. Avro
    schema resolution handles the v1 files, so they are not rewritten.
    """
    v1_export = Export(AVRO, DeclaredSchema.load(EXPORT_SCHEMA))
    v2_export = Export(AVRO, DeclaredSchema.load(EXPORT_SCHEMA_V2))
    valid_df, rejected_df = split_invalid_rows(
        read_table(spark, data_dir, "persons"), v1_export.schema
    )
    backfill_df, _ = split_invalid_rows(
        rejected_df.withColumn("origin", lit("backfill")), v2_export.schema
    )
    with new_version(
        spark, resolve_work_folder(spark, work_dir, "evolved-export")
    ) as path:
        v1_export.write(valid_df, path)
        v2_export.write(backfill_df, path)
    return v2_export.read(spark, path)


def warehouse_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str,
    schema_file: SchemaFile = EXPORT_SCHEMA,
) -> DataFrame:
    """Compact the streaming Avro export in `data_dir` into a few Parquet files in `work_dir`.

    `data_dir` is the work directory of the job that wrote the export. Each compaction replaces the
    previous one.
    """
    return compact_export(
        spark, f"{data_dir}/rows", work_dir, DeclaredSchema.load(schema_file)
    )


def export_conformance_report(
    spark: SparkSession, data_dir: str, *, schema_file: SchemaFile = EXPORT_SCHEMA
) -> DataFrame:
    """Validate the salary-person join against a declared schema before exporting it.

    Each side is pre-aggregated to one representative row per name and null pattern. Each name
    therefore produces only a few weighted pairs, regardless of its row count.
    """

    def read_preaggregated(table: str, join_key: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        value_cols = df.drop(join_key).columns
        first_values = [first(column).alias(column) for column in value_cols]
        grouped = df.groupBy(join_key, *map(isnull, value_cols))
        count_col = f"n_{table}"
        return grouped.agg(*first_values, count("*").alias(count_col)).select(
            *df.columns, count_col
        )

    salaries = read_preaggregated("salaries", "payee_name")
    persons = read_preaggregated("persons", "name_person")
    joined = salaries.join(persons, expr("payee_name = name_person"))
    joined = joined.withColumn("n_pairs", expr("n_salaries * n_persons"))
    schema = DeclaredSchema.load(schema_file)
    return build_conformance_report(
        joined.drop("n_salaries", "n_persons"), schema, copies="n_pairs"
    )


def _export_joined_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    export: Export,
    path: str | None,
) -> DataFrame:
    job_dir = resolve_work_folder(spark, work_dir, "pair-export")
    stream_join = build_salary_person_join(open_topics(spark, data_dir))
    path = path or f"{job_dir}/rows"
    export.shape(stream_join.shape())
    make_folder(spark, path)
    stream_join.run(job_dir, make_export_handler(export, path, job_dir))
    return export.read(spark, path)
