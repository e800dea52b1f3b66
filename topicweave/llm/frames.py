"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
)

from topicweave.llm.words import iter_text_slices
from topicweave.operators.callbacks import Columns, map_partitions
from topicweave.sources.tables import table_path
from topicweave.storage.versions import materialize

BROADCAST_ROWS_SETTING = "spark.topicweave.llm.maxBroadcastRows"

# These keep a broadcast of narrow rows to about 10% of the heap and within Spark's size limit.
_BROADCAST_ROWS_PER_MB = 1400
_MAX_BROADCAST_ROWS = 50_000_000

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = "4MB"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitised_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and a sanitised, non-null `text`."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), sanitised_text())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit for narrow rows, derived from the smallest heap unless configured."""
    if configured_limit := spark.conf.get(BROADCAST_ROWS_SETTING, None):
        return int(configured_limit)
    driver_heap_mb = spark._jvm.java.lang.Runtime.getRuntime().maxMemory() >> 20
    min_heap_mb = min(driver_heap_mb, spark._jsc.sc().executorMemory())
    return min(min_heap_mb * _BROADCAST_ROWS_PER_MB, _MAX_BROADCAST_ROWS)


def materialize_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if its row count is within the limit.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized = materialize(df, label)
    return (
        broadcast(materialized)
        if materialized.count() <= broadcast_limit(df.sparkSession)
        else materialized
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove rows whose `doc_id` appears in `rejected`. Rows with a null id are kept."""
    rejected_ids = materialize_for_join(rejected.select("doc_id"), "rejected-ids")
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Several copies of each batch are held off-heap, and each can take 64 MB by default.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, _ARROW_BYTES)


def map_text_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `batch_fn` to record batches containing about 1 MB of `text` each."""

    def process_partition(
        partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield batch_fn(batch[row_slice])

    limit_arrow_batches(df.sparkSession)
    return map_partitions(df, process_partition, schema)


def score_texts(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a double column computed by applying `score_fn` to slices of the `text` column."""

    @arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch_scores = np.empty(len(texts))
            for row_slice in iter_text_slices(texts):
                batch_scores[row_slice] = score_fn(texts[row_slice])
            yield pa.array(batch_scores)

    return scores(sanitised_text())


def sum_count_vectors(
    docs: DataFrame, count_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Sum count vectors of length `size` over all texts, pre-aggregating within each partition."""

    def sum_partition(
        partition_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                counts += count_fn(batch["text"][row_slice])
        yield {"slot": np.flatnonzero(counts), "n": counts[counts != 0]}

    limit_arrow_batches(docs.sparkSession)
    partial_sums = map_partitions(
        docs.select(sanitised_text()), sum_partition, "slot BIGINT, n BIGINT"
    )
    sparse_totals = partial_sums.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[sparse_totals["slot"].to_numpy()] = sparse_totals["n"].to_numpy()
    return totals
