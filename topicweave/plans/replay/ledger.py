"""Record the offset ranges of each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from topicweave.operators.offsets import compute_offset_bounds
from topicweave.operators.ranges import MESSAGE_ID, PARTITION_KEY
from topicweave.sinks.tables import BatchTable
from topicweave.sources.tables import SCHEMAS
from topicweave.sources.topics import open_topics
from topicweave.storage.folders import resolve_work_folder
from topicweave.streaming.outputs import for_each_batch


def open_ledger(spark: SparkSession, folder: str) -> BatchTable:
    """Return the work folder's offset ledger, which has one row per micro-batch and partition."""
    schema = f"{SCHEMAS['offset_ranges']}, n_messages BIGINT, batch_id BIGINT"
    return BatchTable(spark, f"{folder}/rows", schema)


def record_ranges(messages: DataFrame, folder: str) -> DataFrame:
    """Write each micro-batch's offset ranges to the ledger and return a per-partition summary."""
    ledger = open_ledger(messages.sparkSession, folder)

    def write_batch_offsets(batch: DataFrame, batch_id: int) -> None:
        entries = compute_offset_bounds(batch).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        ledger.write(entries, batch_id)

    for_each_batch(messages.select(*MESSAGE_ID), folder, write_batch_offsets)
    by_partition = ledger.read().groupBy(*PARTITION_KEY)
    return by_partition.agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("n_messages").alias("n_messages"),
    )


def stream_offset_ledger(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Record every micro-batch's offset ranges in a ledger that survives restarts and retries."""
    folder = resolve_work_folder(spark, work_dir, "ledger")
    return record_ranges(open_topics(spark, data_dir).stream_in_batches(folder), folder)
