"""Indexed web archives: write pages to WARC files and read back selected records.

A Parquet index stores each record's file, offset, length, URL and digest. Selected index rows are
sorted by offset and coalesced into byte ranges, and each range is fetched with a single read.
Executors access the files through PyArrow, which must support the folder's file system.
"""

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lit,
    make_valid_utf8,
    sha1,
    sort_array,
    struct,
    when,
)

from topicweave.llm.frames import materialize_for_join, limit_arrow_batches
from topicweave.llm.warc_records import decode_page, encode_warcinfo, encode_page
from topicweave.llm.words import iter_text_slices
from topicweave.operators.callbacks import Columns, map_partitions
from topicweave.operators.joins import lookup_join
from topicweave.session import get_shuffle_parallelism
from topicweave.storage import folders
from topicweave.storage.versions import current_version, write_once

INDEX_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, payload_digest STRING, payload_bytes BIGINT,"
    " file STRING, offset BIGINT, length BIGINT"
)
RECORD_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, record_id STRING, refers_to_record STRING,"
    " payload_digest STRING, payload BINARY"
)

_INDEX_COLUMNS = ("page_id", "url", "record_type", "payload_digest", "payload_bytes")
_INDEX_BATCH_ROWS = 4096
_RECORD_BATCH_ROWS = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured: datetime | None = None,
) -> DataFrame:
    """Write a record for every row of `pages` (`page_id`, `url`, `html`), and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is written as a
    response and the rest as revisits. Files roll over once they reach `file_bytes`. Records are
    timestamped with `captured` (default: now). Each task attempt writes its own staging files, and
    only those listed in the index are moved to `<folder>/records`. The write is idempotent: a later
    call completes an interrupted write, and otherwise just returns the existing index.

    Null HTML becomes an empty payload. Null ids rank lowest, and duplicate rows produce duplicate
    records. In a record, whitespace and non-ASCII characters in the URL are percent-encoded, and an
    empty URL reads back as null. Other columns are ignored, and empty input returns an empty index.
    """
    spark = pages.sparkSession
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    staging_uri = folders.qualify_path(spark, f"{folder}/_attempts")

    def write_partition(
        partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        rows = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in rows:
            name = f"part-{partition_id:05d}-{uuid.uuid4().hex}.warc.gz"
            entries = _write_file(
                itertools.chain([first_row], rows), staging_uri, name, date, file_bytes
            )
            yield from _iter_column_batches(entries, _INDEX_BATCH_ROWS)

    def write_files() -> DataFrame:
        limit_arrow_batches(spark)
        records = _with_record_type(pages, min_revisit_bytes)
        return map_partitions(records, write_partition, INDEX_SCHEMA)

    index = write_once(spark, f"{folder}/index", write_files)
    folders.make_folder(spark, f"{folder}/records")
    _move_indexed_files(
        index, staging_uri, folders.qualify_path(spark, f"{folder}/records")
    )
    return index


def read_warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return an archive's index, with one row per record."""
    if not (path := current_version(spark, f"{folder}/index")):
        raise FileNotFoundError(f"{folder} holds no complete web archive")
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def read_warc(index_rows: DataFrame, folder: str, **coalesce_options) -> DataFrame:
    """Read each record referenced by `index_rows` once, and verify the payload digests.

    A revisit has no `payload`; its `refers_to_record` is the `record_id` of the response that
    stores it. `coalesce_options` are passed to `coalesce_byte_ranges`.
    """
    records_uri = folders.qualify_path(index_rows.sparkSession, f"{folder}/records")

    def read_partition(
        partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        fs, path = _resolve_filesystem(records_uri)
        ranges = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for name, file_ranges in itertools.groupby(
            ranges, lambda byte_range: byte_range["file"]
        ):
            with fs.open_input_file(f"{path}/{name}") as source:
                for byte_range in file_ranges:
                    data = source.read_at(
                        byte_range["end"] - byte_range["start"], byte_range["start"]
                    )
                    members = (
                        data[
                            record["offset"]
                            - byte_range["start"] : record["end"]
                            - byte_range["start"]
                        ]
                        for record in byte_range["records"]
                    )
                    yield from _iter_column_batches(
                        map(decode_page, members), _RECORD_BATCH_ROWS
                    )

    return map_partitions(
        coalesce_byte_ranges(index_rows, **coalesce_options),
        read_partition,
        RECORD_SCHEMA,
    )


def coalesce_byte_ranges(
    index_rows: DataFrame, *, max_gap: int = 64 << 10, stretch_bytes: int = 1 << 20
) -> DataFrame:
    """Coalesce index rows into ranges (`file`, `start`, `end`, `records`), sorted per partition.

    Records at most `max_gap` bytes apart share a range if they start in the same file split of
    `stretch_bytes`. This bounds the range size and lets tasks read one large file in parallel.
    """
    split_keys = ["file", "stretch"]
    offset_window = Window.partitionBy(*split_keys).orderBy("offset")
    gap = col("offset") - lag("end").over(offset_window)
    return (
        index_rows.selectExpr("file", "offset", "offset + length AS end")
        .withColumn("stretch", expr(f"offset DIV {stretch_bytes}"))
        # Set the partition count explicitly: index rows are tiny compared with the reads they cause.
        .repartition(get_shuffle_parallelism(index_rows.sparkSession), *split_keys)
        .withColumn("range_no", count_if(gap > max_gap).over(offset_window))
        .groupBy(*split_keys, "range_no")
        .agg(
            F.min("offset").alias("start"),
            F.max("end").alias("end"),
            sort_array(collect_set(struct("offset", "end"))).alias("records"),
        )
        .sortWithinPartitions("file", "start")
        .select("file", "start", "end", "records")
    )


def _with_record_type(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    with_digest = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {"payload_digest": sha1("payload"), "payload_bytes": F.length("payload")}
    )
    duplicates = (
        with_digest.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_response = expr("response_id IS NULL OR response_id <=> page_id")
    joined = lookup_join(
        with_digest,
        materialize_for_join(duplicates, "repeated-payloads"),
        ["payload_digest"],
    )
    return joined.withColumn(
        "record_type", when(is_response, "response").otherwise("revisit")
    )


def _write_file(
    pages: Iterator[dict[str, Any]], folder: str, name: str, date: str, file_bytes: int
) -> Iterator[dict[str, Any]]:
    """Write pages until the file reaches `file_bytes`, and yield their index entries."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    with fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    ) as sink:
        offset = sink.write(encode_warcinfo(name, date))
        for page in pages:
            length = sink.write(encode_page(page, date))
            location = {"file": name, "offset": offset, "length": length}
            yield {column: page[column] for column in _INDEX_COLUMNS} | location
            offset += length
            if offset >= file_bytes:
                return


def _move_indexed_files(index: DataFrame, source: str, target: str) -> None:
    """Move the indexed files in parallel tasks, since a move on an object store copies the file."""

    def move_partition(
        partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        (fs, source_dir), (_, target_dir) = _resolve_filesystem(
            source
        ), _resolve_filesystem(target)
        for batch in batches:
            for name in batch["file"].to_pylist():
                try:
                    fs.move(f"{source_dir}/{name}", f"{target_dir}/{name}")
                except OSError:
                    # An earlier call or another task attempt may have already moved the file.
                    if not fs.get_file_info(f"{target_dir}/{name}").is_file:
                        raise
            yield {"file": batch["file"]}

    file_names = (
        index.select("file")
        .distinct()
        .repartition(get_shuffle_parallelism(index.sparkSession), "file")
    )
    map_partitions(file_names, move_partition, "file STRING").write.format("noop").mode(
        "append"
    ).save()


def _iter_column_batches(
    rows: Iterator[dict[str, Any]], size: int
) -> Iterator[Columns]:
    while batch := list(itertools.islice(rows, size)):
        yield {name: [row[name] for row in batch] for name in batch[0]}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
