"""Write streams to durable sinks.

Each function stores its output and checkpoint in `folder`. Rerunning with the same folder
processes only new input, without losing or duplicating rows.
"""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from topicweave.sinks.exports import Export
from topicweave.sinks.tables import BatchTable, MergeTable
from topicweave.storage.folders import make_folder
from topicweave.storage.publishing import publish_batch
from topicweave.streaming.runner import BatchHandler, TriggerSchedule, run_streams

# Longer values are truncated, for display only, unless `whole` is set.
_SHOW_TRUNCATE_WIDTH = 100


def show_rows(rows: DataFrame, n: int = 20, *, whole: bool = False) -> None:
    """Print the first `n` rows. Unlike Spark's console sink, this does not collect the rest."""
    rows.show(n, truncate=False if whole else _SHOW_TRUNCATE_WIDTH)


def make_store_and_show_handler(
    table: BatchTable, title: str, show_fn: Callable[[DataFrame], None] = show_rows
) -> BatchHandler:
    """Return a handler that writes each micro-batch to `table` and displays the stored rows."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        stored_df = table.write(rows, batch_id)
        print(f"Batch {batch_id} of {title}")
        show_fn(stored_df)

    return process_batch


def make_export_handler(export: Export, path: str, folder: str) -> BatchHandler:
    """Return a handler that idempotently adds each micro-batch to the plain folder at `path`."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        write_fn = functools.partial(export.write, rows)
        publish_batch(rows.sparkSession, path, folder, batch_id, write_fn)

    return process_batch


def for_each_batch(
    stream: DataFrame,
    folder: str,
    handler: BatchHandler,
    output_mode: str = "append",
    pace: TriggerSchedule | None = None,
) -> None:
    """Call `handler(rows, batch_id)` for each micro-batch."""
    writer = stream.writeStream.outputMode(output_mode)
    run_streams(stream.sparkSession, {folder: writer}, pace, {folder: handler})


def append_to_table(
    stream: DataFrame,
    folder: str,
    *,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    pace: TriggerSchedule | None = None,
) -> DataFrame:
    """Append a stream to the Parquet table at `path` or `<folder>/rows`, and return the table."""
    spark = stream.sparkSession
    path = path or f"{folder}/rows"
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    run_streams(spark, {folder: writer}, pace)
    return spark.read.schema(stream.schema).parquet(path).select(*stream.columns)


def append_to_export(stream: DataFrame, folder: str, export: Export) -> DataFrame:
    """Append a stream to `<folder>/rows` with the export's schema, and return the full export."""
    spark = stream.sparkSession
    path = f"{folder}/rows"
    writer = export.shape(stream).writeStream.format(export.file_format)
    run_streams(spark, {folder: writer.options(path=path, **export.options)})
    return export.read(spark, path)


def export_stream(stream: DataFrame, folder: str, export: Export, path: str) -> None:
    """Append a stream to the plain folder at `path`, which can be read without Spark.

    Rows with a null in a required field go to the `BatchTable` in `<folder>/quarantined`.
    """
    spark = stream.sparkSession
    export_handler = make_export_handler(export, path, folder)
    quarantine_table = BatchTable(
        spark, f"{folder}/quarantined", export.split(stream)[1].schema
    )

    def route_batch(rows: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = export.split(rows)
        export_handler(valid_df, batch_id)
        quarantine_table.write(invalid_df, batch_id)

    make_folder(spark, path)
    for_each_batch(stream, folder, route_batch)


def merge_into_table(
    stream: DataFrame, folder: str, combine_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge each micro-batch into a `MergeTable` in `<folder>/rows`, and return the table."""
    table = MergeTable(
        stream.sparkSession, f"{folder}/rows", combine_fn(stream).schema, combine_fn
    )
    for_each_batch(stream, folder, table.merge)
    return table.read()


def store_and_show(
    streams: Mapping[str, DataFrame],
    show_fn: Callable[[DataFrame], None] = show_rows,
    pace: TriggerSchedule | None = None,
) -> DataFrame:
    """Write and display every micro-batch of each stream, and return the union of all stored rows.

    `streams` maps folders to streams, which run concurrently and must have the same columns.
    Displayed rows are read back from storage, so no batch is computed twice.
    """
    spark = next(iter(streams.values())).sparkSession
    tables = {
        folder: BatchTable(spark, f"{folder}/rows", stream.schema)
        for folder, stream in streams.items()
    }
    writers = {folder: stream.writeStream for folder, stream in streams.items()}
    handlers = {
        folder: make_store_and_show_handler(table, folder, show_fn)
        for folder, table in tables.items()
    }
    run_streams(spark, writers, pace, handlers)
    return functools.reduce(
        DataFrame.union, (table.read() for table in tables.values())
    )
