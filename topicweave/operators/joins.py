"""Equi-joins structured so that adaptive query execution (AQE) can split hot keys across tasks.

Spark splits a skewed partition only when both inputs come directly from a shuffle, and never on
the nullable side of an outer join. No broadcast hints are used: Spark chooses a broadcast join
when one side is small enough.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    equal_null,
    explode,
    isnotnull,
    lit,
)

from topicweave.functions.times import interval_start

# Join key names shared by both sides, or a mapping from left names to right names.
JoinKeys = Sequence[str] | Mapping[str, str]

# Time slot width as a multiple of the tolerance. At this width, one right row in four spans two slots.
_BOUNDS_PER_SLOT = 8


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    *,
    null_matches: bool = True,
    flag: str | None = None,
) -> DataFrame:
    """Left join the non-key columns of `right`, which must have at most one row per join key.

    `null_matches` enables null-safe key comparison. `flag` names an optional boolean column that
    indicates whether a right row matched, even if all of its values are null.
    """
    if flag:
        joined = lookup_join(
            left, right.withColumn(flag, lit(True)), on, null_matches=null_matches
        )
        return joined.withColumn(flag, isnotnull(flag))
    return _join(left, right, on, "left", null_matches)


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    *,
    flag: str,
    null_matches: bool = True,
) -> DataFrame:
    """Left join to all matching right rows, with `flag` indicating whether a row matched.

    Implemented as the union of an inner join and an anti join, because a plain outer join would
    send all right rows of a hot key to a single task.
    """
    right_keys = right.select(*_to_key_mapping(on).values()).distinct()
    matched = _join(left, right, on, "inner", null_matches).withColumn(flag, lit(True))
    unmatched = _join(left, right_keys, on, "left_anti", null_matches).withColumn(
        flag, lit(False)
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose key is among the distinct rows of `keys`, using null-safe equality."""
    return _join(df, keys, keys.columns, "left_semi", null_matches=True)


def count_by_side(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per key in one shuffle, naming each count after its keyword.

    Equivalent to a full outer join of the individual counts, with 0 for a missing side.
    """
    tagged = [
        df.select(*keys, lit(index).alias("_side"))
        for index, df in enumerate(sides.values())
    ]
    counts = [
        count_if(col("_side") == index).alias(name) for index, name in enumerate(sides)
    ]
    return functools.reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    time_cols: tuple[str, str],
    tolerance: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join rows that satisfy `on` and whose `time_cols` are within `tolerance` of each other.

    A time slot is added to the join key, so each row is compared only with rows close in time, not
    with its key's entire history. `how` is 'inner' or 'left'. Supports batch and streaming.
    """
    left_time, right_time = (col(name) for name in time_cols)
    earliest = right_time - lit(tolerance)
    latest = right_time + lit(tolerance)
    slot_width = max(tolerance, timedelta(seconds=1)) * _BOUNDS_PER_SLOT
    right_slots = array_distinct(
        array(interval_start(earliest, slot_width), interval_start(latest, slot_width))
    )
    return (
        left.withColumn("_left_slot", interval_start(left_time, slot_width))
        .join(
            right.withColumn("_right_slot", explode(right_slots)),
            [
                on,
                col("_left_slot") == col("_right_slot"),
                left_time.between(earliest, latest),
            ],
            how,
        )
        .drop("_left_slot", "_right_slot")
    )


def _to_key_mapping(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}


def _join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, null_matches: bool
) -> DataFrame:
    """Join on the given keys and drop the right side's key columns.

    The comparison is null-safe even when null keys are filtered out. With plain equality, Spark
    would reuse the partitioning of a right-side aggregate, preventing skew join optimisation.
    """
    key_mapping = _to_key_mapping(on)
    right_aliases = {
        right_name: f"_right_{right_name}" for right_name in key_mapping.values()
    }
    if not null_matches:
        right = right.filter(
            functools.reduce(operator.and_, map(isnotnull, right_aliases))
        )
    conditions = [
        equal_null(left_name, right_aliases[right_name])
        for left_name, right_name in key_mapping.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
