"""Avro and Parquet exports that conform to a declared schema."""

import functools
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicweave.operators.conform import (
    DeclaredSchema,
    conform_to_schema,
    split_invalid_rows,
)
from topicweave.storage import folders
from topicweave.storage.publishing import publish_table
from topicweave.storage.versions import new_version

# Spark ships the Avro format itself; only the short name "avro" needs the spark-avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
PARQUET = "parquet"


@dataclass(frozen=True)
class Export:
    """An export's file format (`AVRO` or `PARQUET`) and declared schema.

    `sources` maps schema fields to source columns where their names differ.
    """

    file_format: str
    schema: DeclaredSchema
    sources: Mapping[str, str] | None = None

    @property
    def options(self) -> dict[str, str]:
        """Options that set the declared schema as the Avro writer and reader schema."""
        return {"avroSchema": self.schema.text} if self.file_format == AVRO else {}

    def shape(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema, or raise without running a Spark job if incompatible."""
        return conform_to_schema(df, self.schema, self.sources)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into valid rows and rows to quarantine for a null in a required field."""
        return split_invalid_rows(df, self.schema, self.sources)

    def write(self, df: DataFrame, path: str) -> None:
        """Conform `df` to the schema and append it to `path`."""
        writer = self.shape(df).write.mode("append")
        writer.format(self.file_format).options(**self.options).save(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an export, applying type promotion and field defaults to older Avro schemas."""
        reader = spark.read.schema(self.schema.struct)
        return reader.format(self.file_format).options(**self.options).load(path)


def export_table(
    df: DataFrame, folder: str, export: Export, path: str | None = None
) -> DataFrame:
    """Export a table, overwriting the previous export, and read back the result.

    Files are written directly under `path` (default `<folder>/rows`). Rows with null required
    fields are written unchanged, with those field names, to `quarantined` in the folder's new
    version.
    """
    spark = df.sparkSession
    path = path or f"{folder}/rows"
    valid_df, invalid_df = export.split(df)
    with new_version(spark, folder) as version_path:
        invalid_df.write.parquet(f"{version_path}/quarantined")
        publish_table(spark, path, functools.partial(export.write, valid_df))
    return export.read(spark, path)


def compact_export(
    spark: SparkSession,
    avro_path: str,
    warehouse_folder: str,
    schema: DeclaredSchema,
    target_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Compact a folder of small Avro files into fewer Parquet files and return their rows.

    The output replaces any previous compaction as the warehouse folder's current version, but only
    after its row count is verified. The Avro folder is not modified.
    """
    source_df = Export(AVRO, schema).read(spark, avro_path)
    parquet_export = Export(PARQUET, schema)
    n_files = max(
        1, math.ceil(folders.size_in_bytes(spark, avro_path) / target_file_bytes)
    )
    with new_version(spark, warehouse_folder) as path:
        parquet_export.write(source_df.coalesce(n_files), path)
        compacted_df = parquet_export.read(spark, path)
        n_read = source_df.count()
        n_written = compacted_df.count()
        if n_read != n_written:
            raise RuntimeError(
                f"{avro_path} holds {n_read} rows, but {path} got {n_written}"
            )
    return compacted_df
