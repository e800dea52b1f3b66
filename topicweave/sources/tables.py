"""Input table schemas and their batch and streaming readers.

Each table is stored at `<data_dir>/<name>.parquet`, as a single Parquet file or a folder of them.
"""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from topicweave.session import get_shuffle_parallelism
from topicweave.storage import folders
from topicweave.storage.versions import current_version, new_version

SCHEMAS = {
    "topic_log": (
        "topic STRING, partition_id BIGINT, msg_offset BIGINT, msg_key BINARY, msg_value BINARY,"
        " msg_ts TIMESTAMP_LTZ, ts_type INT"
    ),
    "offset_ranges": "topic STRING, partition_id BIGINT, from_offset BIGINT, until_offset BIGINT",
    "consumer_batches": (
        "consumer_group STRING, batch_ts TIMESTAMP_LTZ, topic STRING, partition_id BIGINT,"
        " from_offset BIGINT, until_offset BIGINT"
    ),
    "persons": "id STRING, name_person STRING, age INT, version_number INT",
    "salaries": "payee_name STRING, amount INT",
    "owners": "owner_name STRING, age INT, order_version INT, order_id STRING",
    "vehicles": "vehicle_name STRING, car_version INT, order_id STRING",
}

MAX_FILES_SETTING = "spark.topicweave.maxFilesPerBatch"
MAX_BYTES_SETTING = "spark.topicweave.maxBytesPerBatch"

_BATCH_BYTES_PER_TASK = 256 << 20
_SLICE_BYTES = 2 << 20
_MIN_SLICE_ROWS = 100


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame with its declared schema."""
    return _load(spark.read, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, limit_batches: bool = True
) -> DataFrame:
    """Stream a table's existing rows, followed by rows from files added later.

    If `limit_batches` is False, each micro-batch reads all available files, ignoring session limits.
    """
    limit_options = _build_batch_limit_options(spark) if limit_batches else {}
    return _stream_files(spark, table_path(data_dir, name), name, limit_options)


def stream_table_in_batches(
    spark: SparkSession, data_dir: str, name: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Stream a table so that even a small backlog spans several micro-batches.

    The file source never splits a file across micro-batches. If the first run finds fewer than
    `num_batches` files, it splits them into slices under `folder`. All other files are streamed
    in place.
    """
    path = table_path(data_dir, name)
    slices_path = _split_input_files(
        spark, path, name, f"{folder}/{name}_slices", num_batches
    )

    def stream_rate_limited(source_path: str) -> DataFrame:
        batch_bytes = math.ceil(
            folders.size_in_bytes(spark, source_path) / (num_batches - 0.5)
        )
        return _stream_files(
            spark,
            source_path,
            name,
            _build_batch_limit_options(spark, max(batch_bytes, 1)),
        )

    original_names = [
        marker.rpartition("/")[2]
        for marker in folders.matching(spark, f"{slices_path}/of/*")
    ]
    if not original_names:
        return stream_rate_limited(path)
    if folders.is_file(spark, path):
        return stream_rate_limited(f"{slices_path}/rows")
    new_files_df = stream_rate_limited(path).where(
        ~col("_metadata.file_name").isin(original_names)
    )
    return stream_rate_limited(f"{slices_path}/rows").union(new_files_df)


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory records with an explicit schema.

    The records are passed as Arrow data, so Spark knows their size and needs no Python task to
    read them.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, name: str
) -> DataFrame:
    """Load a table in its declared column order, which partition discovery would otherwise change."""
    column_names = [column.split()[0] for column in SCHEMAS[name].split(",")]
    return reader.schema(SCHEMAS[name]).parquet(path).selectExpr(*column_names)


def _build_batch_limit_options(
    spark: SparkSession, max_bytes: float = math.inf
) -> dict[str, str]:
    """Build options that limit micro-batch size, from session config or else shuffle parallelism."""
    if max_files := spark.conf.get(MAX_FILES_SETTING, None):
        return {"maxFilesPerTrigger": max_files}
    byte_limit = spark.conf.get(
        MAX_BYTES_SETTING, None
    ) or _BATCH_BYTES_PER_TASK * get_shuffle_parallelism(spark)
    return {"maxBytesPerTrigger": str(min(int(byte_limit), max_bytes))}


def _stream_files(
    spark: SparkSession, path: str, name: str, limit_options: dict[str, str]
) -> DataFrame:
    # By default, Spark skips new files modified more than a week before the newest file.
    reader = spark.readStream.options(maxFileAge="36500d", **limit_options)
    if folders.is_file(spark, path):
        # The file source requires a folder or a glob, so match the single file with a glob.
        parent, _, file_name = path.rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    return _load(reader, path, name)


def _split_input_files(
    spark: SparkSession, path: str, name: str, folder: str, num_batches: int
) -> str:
    """Split the input files on the first run if needed, and return the output folder.

    Any slices are written to `rows`, and marker files named after the original files to `of`.
    """
    if slices_path := current_version(spark, folder):
        return slices_path
    with new_version(spark, folder) as slices_path:
        if folders.count_files(spark, path) < num_batches:
            df = _load(spark.read, path, name)
            if (row_count := df.count()) > _MIN_SLICE_ROWS:
                batch_bytes = folders.size_in_bytes(spark, path) / num_batches
                files_per_batch = min(
                    math.ceil(batch_bytes / _SLICE_BYTES),
                    get_shuffle_parallelism(spark),
                )
                rows_per_file = math.ceil(row_count / (num_batches * files_per_batch))
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    f"{slices_path}/rows"
                )
                for file in df.inputFiles():
                    folders.touch(spark, f"{slices_path}/of/{file.rpartition('/')[2]}")
    return slices_path
