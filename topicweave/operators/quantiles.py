"""Compute exact percentiles for groups that are too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, shiftright, when

from topicweave.storage.versions import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    count_as: str,
    block_bits: int,
) -> DataFrame:
    """Return each key's row count and the nearest-rank percentiles of the integer `value_col`.

    A histogram over blocks of `2 ** block_bits` values locates the block containing each target
    rank, and only those blocks are sorted. `df` is scanned twice. Keys and values must not be null.
    """
    binned = df.select(
        *keys, value_col, shiftright(value_col, block_bits).alias("_block")
    )
    key_window = Window.partitionBy(*keys)
    target_blocks = (
        binned.groupBy(*keys, "_block")
        .agg(count("*").alias("_n"))
        .withColumn(count_as, F.sum("_n").over(key_window))
        .withColumn(
            "_below", F.sum("_n").over(key_window.orderBy("_block")) - col("_n")
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_rank", expr(f"greatest((_percent * {count_as} + 99) DIV 100, 1) - _below")
        )
        .filter("_rank BETWEEN 1 AND _n")
        .drop("_n", "_below")
    )
    block_window = Window.partitionBy(*keys, "_percent").orderBy(value_col)
    return (
        binned.join(materialize(target_blocks, "percentile-blocks"), [*keys, "_block"])
        .groupBy(*keys, count_as, "_percent", "_rank", value_col)
        .agg(count("*").alias("_n"))
        .withColumn("_reached", F.sum("_n").over(block_window))
        .filter("_reached >= _rank")
        .groupBy(*keys, count_as)
        .agg(
            *(
                F.min(when(col("_percent") == percentile, col(value_col))).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
