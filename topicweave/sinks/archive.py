"""Append replayed messages to a Parquet archive without creating duplicates."""

from pyspark.sql import DataFrame

from topicweave.operators.ranges import MESSAGE_ID
from topicweave.storage import folders


def add_missing_messages(messages: DataFrame, path: str) -> DataFrame:
    """Append messages missing from the archive at `path` and return the full archive.

    Existing rows are never rewritten. The merge is idempotent, and retrying an interrupted merge
    appends only the remaining messages. The archive is created if it does not exist.
    """
    spark = messages.sparkSession
    reader = spark.read.schema(messages.schema)
    missing = messages
    if folders.exists(spark, path):
        missing = messages.join(reader.parquet(path), list(MESSAGE_ID), "left_anti")
    missing.write.mode("append").parquet(path)
    return reader.parquet(path)
