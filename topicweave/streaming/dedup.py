"""Streaming deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, struct

from topicweave.sinks.tables import BatchTable
from topicweave.streaming.outputs import for_each_batch


def append_first_per_key(
    stream: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Append one full row to a table when its key is first seen, and return the table.

    Key state never expires and survives restarts. `dropDuplicates` would send every duplicate of a
    hot key to one task, whereas an aggregation reduces them before the shuffle. In update mode it
    emits the keys updated by each micro-batch; a key is new if it appears in no other micro-batch.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    # On a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    deduplicated_df = (
        timestamped_df.groupBy(*keys)
        .agg(
            F.min(struct(*value_columns)).alias("_kept"),
            expr("min(_batch_time) = max(_batch_time) AS _is_new"),
        )
        .filter("_is_new")
        .select(*keys, "_kept.*")
    )
    table = BatchTable(stream.sparkSession, f"{folder}/rows", deduplicated_df.schema)
    for_each_batch(deduplicated_df, folder, table.write, output_mode="update")
    return table.read()
