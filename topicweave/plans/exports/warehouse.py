"""Jobs that export a table to caller-specified warehouse paths using a column mapping."""

import functools
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicweave.operators.conform import DeclaredSchema, SchemaFile
from topicweave.plans.exports.persons import EXPORT_SCHEMA
from topicweave.sinks.exports import AVRO, PARQUET, Export, export_table
from topicweave.sources.tables import read_table, stream_table
from topicweave.storage.folders import resolve_work_folder
from topicweave.streaming.outputs import export_stream

# Maps export fields to source columns in the owners table. `age` is matched by name.
OWNER_SOURCES = MappingProxyType(
    {"id": "order_id", "nameperson": "owner_name", "version_number": "order_version"}
)


def warehouse_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str,
    avro_path: str,
    parquet_path: str,
    table: str = "owners",
    sources: Mapping[str, str] = OWNER_SOURCES,
    schema_file: SchemaFile = EXPORT_SCHEMA,
) -> DataFrame:
    """Export a table incrementally to Avro and as a full snapshot to Parquet, mapping its columns.

    A rerun appends only new rows to `avro_path` and overwrites `parquet_path`. The streaming
    checkpoint and rows with a null in a required field are stored separately in `work_dir`.
    Returns the union of both exports, read back using only their paths and formats.
    """
    schema = DeclaredSchema.load(schema_file)
    stream_df = stream_table(spark, data_dir, table)
    batch_df = read_table(spark, data_dir, table)
    export_stream(
        stream_df, f"{work_dir}/stream", Export(AVRO, schema, sources), avro_path
    )
    export_table(
        batch_df, f"{work_dir}/batch", Export(PARQUET, schema, sources), parquet_path
    )

    def read_export(path: str, file_format: str, label: str) -> DataFrame:
        return spark.read.load(path, file_format).select(
            lit(label).alias("export_format"), "*"
        )

    return read_export(avro_path, AVRO, "avro").union(
        read_export(parquet_path, PARQUET, "parquet")
    )


def mapped_warehouse_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    avro_path: str | None = None,
    parquet_path: str | None = None,
    sources: Mapping[str, str] = OWNER_SOURCES,
    schema_file: SchemaFile = EXPORT_SCHEMA,
) -> DataFrame:
    """Simulate a scheduled owners export by running it twice, and return the exported rows."""
    job_dir = resolve_work_folder(spark, work_dir, "warehouse")
    run_export = functools.partial(
        warehouse_export,
        work_dir=job_dir,
        avro_path=avro_path or f"{job_dir}/avro",
        parquet_path=parquet_path or f"{job_dir}/parquet",
        sources=sources,
        schema_file=schema_file,
    )
    run_export(spark, data_dir)
    return run_export(spark, data_dir)
