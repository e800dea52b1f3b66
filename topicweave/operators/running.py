"""Running sums and maxima over groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, shiftright, zeroifnull

BLOCK_BITS = 14


def position_to_block(position: Column | str) -> Column:
    """Map an integer position, such as an offset, to its block of 16,384 consecutive values."""
    return shiftright(position, BLOCK_BITS)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None,
    *,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, excluding the current row.

    `block` splits each key into blocks of bounded size and must be non-decreasing along `order_by`.
    Blocks are sorted independently. Only their totals, one row per block, are shuffled to a single
    task per key to compute the carry-over from preceding blocks. Pass None only when every key is
    known to have few rows. Keys must not be null. A key's first row gets 0 for sums, null for maxima.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = {name: (F.sum, value) for name, value in sums.items()}
    agg_specs |= {name: (F.max, value) for name, value in maxima.items()}

    if block is None:
        result = _aggregate_preceding_rows(df, keys, order_by, agg_specs)
        return result.fillna(0, subset=list(sums))

    blocked_df = df.withColumn("_block", block)
    block_key = [*keys, "_block"]
    carry_cols = {name: f"_carried_{name}" for name in agg_specs}
    block_totals = blocked_df.groupBy(*block_key).agg(
        *(
            agg_fn(value).alias(carry_cols[name])
            for name, (agg_fn, value) in agg_specs.items()
        )
    )
    carry_specs = {
        carry_cols[name]: (agg_specs[name][0], carry_cols[name]) for name in agg_specs
    }
    result = (
        _aggregate_preceding_rows(blocked_df, block_key, order_by, agg_specs)
        .join(
            _aggregate_preceding_rows(block_totals, keys, ["_block"], carry_specs),
            block_key,
        )
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(carry_cols[name]) for name in sums}
            | {name: greatest(name, carry_cols[name]) for name in maxima}
        )
    )
    return result.select(*df.columns, *agg_specs)


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_specs: Mapping[str, tuple[Callable, Column | str]],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in agg_specs.items()
        }
    )
