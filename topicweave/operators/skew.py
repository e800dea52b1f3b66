"""Hot key detection and salting for join skew that adaptive execution cannot fix, as in windows.

Each hot key is salted across a `left_ways` by `right_ways` grid of shards. A left row is replicated
to every shard in one grid row and a right row to every shard in one grid column, so each pair is
co-located in exactly one shard. Other keys have a single shard, and their rows are not replicated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    lit,
    xxhash64,
)

from topicweave.session import get_shuffle_parallelism

# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
_SHARDS_PER_TASK = 8
_SAMPLED_ROWS_PER_SHARD = 200


def find_hot_keys(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return `key_hash`, `left_ways` and `right_ways` for keys with too many rows for one shard.

    Each input holds one side's join key column. A hot key has more than one shard's share of all
    rows, so there are fewer hot keys than shards regardless of input size. Key frequencies are
    estimated from a sample; they affect only partitioning, never the join result.
    """
    # Right rows with a null key count toward neither side, so they never cause left row replication.
    keys = left_keys.selectExpr("xxhash64(*) AS key_hash", "true AS is_left").union(
        right_keys.selectExpr("xxhash64(*)", "IF(isnull(*), NULL, false)")
    )
    sample_size = (
        _SAMPLED_ROWS_PER_SHARD
        * _SHARDS_PER_TASK
        * get_shuffle_parallelism(keys.sparkSession)
    )

    def compute_salt_factor(side_filter: Column) -> Column:
        return greatest(ceil(count_if(side_filter) / _SAMPLED_ROWS_PER_SHARD), lit(1))

    is_left = col("is_left")
    return (
        keys.sample(fraction=sample_size / max(keys.count(), sample_size), seed=0)
        .groupBy("key_hash")
        .agg(
            compute_salt_factor(is_left).alias("left_ways"),
            compute_salt_factor(~is_left).alias("right_ways"),
        )
        .filter("left_ways > 1 OR right_ways > 1")
    )


@dataclass(frozen=True)
class ShardLayout:
    """Shard grids for `hot_keys`. Each row is salted with the hash of its `position_col`."""

    hot_keys: DataFrame

    def place_left(self, df: DataFrame, key: str, position_col: str) -> DataFrame:
        """Add `shards`, the shard IDs in the grid row assigned to each left row."""
        first_shard = "pmod(_salt, left_ways) * right_ways"
        return self._place(
            df,
            key,
            position_col,
            f"sequence({first_shard}, {first_shard} + right_ways - 1)",
        )

    def place_right(self, df: DataFrame, key: str, position_col: str) -> DataFrame:
        """Add `shards`, the shard IDs in the grid column assigned to each right row."""
        shards_expr = (
            "sequence(pmod(_salt, right_ways), left_ways * right_ways - 1, right_ways)"
        )
        return self._place(df, key, position_col, shards_expr)

    def _place(
        self, df: DataFrame, key: str, position_col: str, shards_expr: str
    ) -> DataFrame:
        grid_dimensions = {
            "left_ways": expr("coalesce(left_ways, 1)"),
            "right_ways": expr("coalesce(right_ways, 1)"),
        }
        return (
            df.withColumns({"key_hash": xxhash64(key), "_salt": xxhash64(position_col)})
            .join(broadcast(self.hot_keys), "key_hash", "left")
            .withColumns(grid_dimensions)
            .select(*df.columns, expr(shards_expr).alias("shards"))
        )
