"""Link each version of a record to its previous and next versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, struct

from topicweave.operators.dedup import keep_highest
from topicweave.operators.running import (
    BLOCK_BITS,
    position_to_block,
    with_running_aggregates,
)


def build_version_history(
    df: DataFrame, key: str, version_col: str, prefer: list[str]
) -> DataFrame:
    """Deduplicate by key and integer version, then add the `previous` row and `next_version`.

    Among duplicates, the row with the highest `prefer` columns is kept. Keys must not be null. A
    narrow overall version range bounds the size of every key's history, so each is sorted in a
    single task. Otherwise, histories are split into blocks.
    """
    min_version, max_version = df.agg(F.min(version_col), F.max(version_col)).first()
    fits_in_one_block = (
        min_version is None or max_version - min_version < 1 << BLOCK_BITS
    )

    def with_preceding_max(
        history: DataFrame, position: Column | str, **maxima: Column
    ) -> DataFrame:
        block = None if fits_in_one_block else position_to_block(position)
        return with_running_aggregates(history, [key], [position], block, maxima=maxima)

    value_cols = [name for name in df.columns if name not in (key, version_col)]
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    inverted_version = bitwise_not(version_col)
    history = keep_highest(df, [key, version_col], by=prefer)
    history = with_preceding_max(
        history, version_col, previous=struct(version_col, *value_cols)
    )
    history = with_preceding_max(
        history, inverted_version, next_version=inverted_version
    )
    return history.withColumn("next_version", bitwise_not("next_version"))
