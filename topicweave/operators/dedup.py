"""Deduplicate rows by key.

Each row is packed into a struct and selected with an aggregate. Columns from different rows are
never mixed, and partial aggregation reduces a hot key to one row per task before the shuffle. The
remaining columns break ties, so the result is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct


def keep_lowest(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by the `by` columns ascending with nulls last.

    `count_as` names an optional output column with the key's row count before deduplication.
    """
    sort_fields = []
    for name in _ranking_columns(df, keys, by):
        sort_fields += [isnull(name).alias(f"_{name}_is_null"), name]
    return _deduplicate_by_key(df, keys, F.min(struct(*sort_fields)), count_as)


def keep_highest(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by the `by` columns descending with nulls last."""
    return _deduplicate_by_key(
        df, keys, F.max(struct(*_ranking_columns(df, keys, by))), count_as
    )


def keep_first_n(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], n: int, number_as: str
) -> DataFrame:
    """Keep the first `n` rows per key, ordered by the `by` columns and numbered from 1.

    Spark pushes the limit below the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*by))
    return df.withColumn(number_as, row_number).filter(col(number_as) <= n)


def _ranking_columns(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> list[str]:
    return [*by, *(name for name in df.columns if name not in (*keys, *by))]


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, count_as: str | None
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(
        row_agg.alias("_kept"), count("*").alias("_rows")
    )
    columns = [name if name in keys else f"_kept.{name}" for name in df.columns]
    return deduplicated.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )
