"""Stream-stream joins over the full history of both streams, with state stored in Parquet tables.

Spark's built-in stream-stream join keeps all rows for a key in one task's state indefinitely. Here,
each micro-batch runs a batch join of its new rows with the stored rows, so adaptive query execution
can split whichever keys are currently skewed, and the partition count can change between runs.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when, xxhash64

from topicweave.session import bounded_join_tasks
from topicweave.sinks.tables import BatchTable, CompactedTable
from topicweave.streaming.outputs import for_each_batch, make_store_and_show_handler
from topicweave.streaming.runner import BatchHandler, TriggerSchedule
from topicweave.streaming.tandem import (
    union_join_sides,
    unpack_left_rows,
    unpack_right_rows,
)

InnerJoinFn = Callable[[DataFrame, DataFrame], DataFrame]

_MAX_FILTER_KEYS = 200
_MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class StreamJoin:
    """An inner join of two streams whose rows may arrive in any order and arbitrarily far apart.

    `pair` joins a left and a right DataFrame, and may filter and project the result. `keys` names
    the left and right join key columns, which must have the same type and be equal in every match.
    If set, each micro-batch reads only the state rows with matching keys.
    """

    left: DataFrame
    right: DataFrame
    pair: InnerJoinFn
    keys: tuple[str, str] | None = None

    def shape(self) -> DataFrame:
        """Return a DataFrame with the join's output columns, to validate or derive a schema."""
        return self.pair(self.left, self.right)

    def run(
        self, folder: str, handler: BatchHandler, pace: TriggerSchedule | None = None
    ) -> None:
        """Pass each micro-batch's new matches to `handler`. State and checkpoint go in `folder`."""
        combined_df = union_join_sides(self.left, self.right)
        state_store = JoinStateStore(combined_df, self.keys, folder)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = state_store.append(batch_df, batch_id)
            with state_store.joining(batch_id):
                handler(state_store.pairs_of(new_df, batch_id, self.pair), batch_id)

        for_each_batch(combined_df, folder, process_batch, pace=pace)

    def store(
        self, folder: str, *, show: bool = False, pace: TriggerSchedule | None = None
    ) -> DataFrame:
        """Append newly joined rows to a table in `folder`, and return the table."""
        table = BatchTable(
            self.left.sparkSession, f"{folder}/rows", self.shape().schema
        )
        self.run(
            folder,
            make_store_and_show_handler(table, folder) if show else table.write,
            pace,
        )
        return table.read()


class JoinStateStore:
    """Stores the rows received from both sides of a join, subject to `retention_filter`.

    Older batches are compacted and sorted by key hash, so a scan for a few keys can skip most of
    the data.
    """

    def __init__(
        self,
        combined_df: DataFrame,
        keys: tuple[str, str] | None,
        folder: str,
        retention_filter: Column | None = None,
    ):
        self._keys = keys
        self._remembered = lit(True) if retention_filter is None else retention_filter
        schema = self._with_key_hash(combined_df).schema
        self._table = CompactedTable(
            combined_df.sparkSession, f"{folder}/history", schema, self._compact
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and read it back, so that Spark has size statistics for it."""
        return self._table.append(self._with_key_hash(batch_df), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the retained rows, optionally limited to batch IDs less than `before`."""
        return self._table.read(before).filter(self._remembered)

    def batch_count(self) -> int:
        """Return the number of stored micro-batches."""
        return self._table.batch_count()

    def joining(self, batch_id: int) -> AbstractContextManager[None]:
        """Return a context manager that bounds task size while joining a stored batch."""
        state_df = self.read(batch_id + 1)
        return bounded_join_tasks(state_df.sparkSession, state_df.count())

    def pairs_of(
        self,
        new_df: DataFrame,
        batch_id: int,
        join_fn: InnerJoinFn,
        state_filter: Column | None = None,
    ) -> DataFrame:
        """Return a stored batch's new matches. `state_filter` limits which earlier rows can match."""
        new_left = unpack_left_rows(new_df)
        new_right = unpack_right_rows(new_df)
        if batch_id == 0:
            return join_fn(new_left, new_right)
        state_df = (
            self.read(batch_id)
            if state_filter is None
            else self.read(batch_id).filter(state_filter)
        )
        old_left = unpack_left_rows(
            self._with_keys_of(state_df, new_df.filter("right_row IS NOT NULL"))
        )
        old_right = unpack_right_rows(
            self._with_keys_of(state_df, new_df.filter("left_row IS NOT NULL"))
        )
        # Use three separate joins so Spark can plan each from the sizes of the new and old rows.
        return (
            join_fn(new_left, new_right)
            .union(join_fn(new_left, old_right))
            .union(join_fn(old_left, new_right))
        )

    def _with_key_hash(self, combined_df: DataFrame) -> DataFrame:
        if not self._keys:
            return combined_df
        left_key, right_key = self._keys
        join_key = coalesce(col("left_row")[left_key], col("right_row")[right_key])
        return combined_df.withColumn(
            "key_hash", when(join_key.isNotNull(), xxhash64(join_key))
        )

    def _with_keys_of(self, state_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Filter the state to the keys in `new_df` without shuffling it, unless there are too many."""
        if not self._keys:
            return state_df
        hashes = new_df.select("key_hash").dropna()
        hash_count = hashes.count()
        if hash_count <= _MAX_FILTER_KEYS:
            return state_df.filter(
                col("key_hash").isin({row.key_hash for row in hashes.collect()})
            )
        if hash_count <= _MAX_BROADCAST_KEYS:
            return state_df.join(broadcast(hashes.distinct()), "key_hash", "left_semi")
        return state_df

    def _compact(self, df: DataFrame) -> DataFrame:
        df = df.filter(self._remembered)
        if not self._keys:
            return df
        # Salt with the file row index so that range partitioning can split a hot key.
        salted_df = df.withColumn("place", col("_metadata.row_index"))
        partitioned_df = salted_df.repartitionByRange("key_hash", "place")
        return partitioned_df.drop("place").sortWithinPartitions("key_hash")
