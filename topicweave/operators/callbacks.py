"""Running the caller's Python code on the executors, fed with Arrow batches.

All of these work on tables and on streams. A task that fails is run again, so the code may see a
record more than once.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Equally long Arrow arrays or lists, by column name.
Columns = Mapping[str, Any]
BatchMapper = Callable[[pa.RecordBatch], Columns]
RecordSink = Callable[[dict[str, Any]], None]
PartitionHandler = Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]]


def runs_on_executors(function: Callable) -> Callable:
    """Send a function's code with its tasks, so that executors need not import its module."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def map_partitions(
    rows: DataFrame, handler: PartitionHandler, schema: str
) -> DataFrame:
    """Call `handler(partition_no, batches)` once per partition, and return what it yields."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in handler(TaskContext.get().partitionId(), batches):
            yield from pa.table(dict(columns), schema=arrow_schema).to_batches()

    return rows.mapInArrow(run, struct)


def map_records(rows: DataFrame, mapping: BatchMapper, schema: str) -> DataFrame:
    """Turn every record into exactly one record of `schema`, a batch of them at a time."""

    def handler(
        partition_no: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in batches:
            columns = mapping(batch)
            if any(len(values) != batch.num_rows for values in columns.values()):
                raise ValueError(
                    "a mapping must return one record for each that it is given"
                )
            yield columns

    return map_partitions(rows, handler, schema)


def emit_records(rows: DataFrame, output: RecordSink) -> DataFrame:
    """Hand every record to `output` as a dict, on its way to wherever the result is written."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                output(record)
            yield batch

    return rows.mapInArrow(run, rows.schema)
