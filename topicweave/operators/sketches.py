"""Sketches and other compact summaries that are built per task and then merged."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from topicweave.operators.joins import count_by_side
from topicweave.storage.versions import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def estimate_cumulative_distinct(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Estimate per-period and cumulative counts of distinct non-null values for each key.

    Returns `n_rows`, `est_distinct` and `est_distinct_to_date`. The input is scanned once;
    cumulative counts come from merging the per-period HyperLogLog sketches.
    """
    # Hash values first, because the sketch ignores empty strings.
    value_hash = when(isnotnull(value_col), xxhash64(value_col))
    cumulative_window = Window.partitionBy(*keys).orderBy(period_col)
    sketches = (
        df.groupBy(*keys, period_col)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(value_hash, _HLL_BITS).alias("own"),
        )
        .withColumn("merged", hll_union_agg("own").over(cumulative_window))
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on input order.
    return sketches.select(
        *keys,
        period_col,
        "n_rows",
        hll_sketch_estimate(hll_union("own", "own")).alias("est_distinct"),
        hll_sketch_estimate(hll_union("merged", "merged")).alias(
            "est_distinct_to_date"
        ),
    )


def find_frequent_values(
    df: DataFrame, keys: Sequence[str], value_col: str, share: float
) -> DataFrame:
    """Find the heavy hitters among each key's non-null values.

    Includes every value with a relative frequency of at least `share`, and none below half that.
    Returns `est_rows` and the exact `n_total`. Streaming state is one fixed-size sketch per key.
    Its error is under 3.5 / `max_tracked` of the total, which is at most a quarter of `share`.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie above 0 and at most at 1, not {share}")
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(14 / share)
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys)
        .agg(
            expr(f"approx_top_k(`{value_col}`, {top_k}, {max_tracked}) AS top"),
            count("*").alias("n_total"),
        )
        .select(*keys, inline("top").alias(value_col, "est_rows"), "n_total")
        .filter(col("est_rows") >= 0.75 * share * col("n_total"))
    )


def compute_size_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each key's non-null value count, `n_values`, and the named quantiles of byte size.

    Uses a histogram, which is exact and cheaper to build than a quantile sketch. It stays small
    because its number of bins is bounded by the byte size of the largest value.
    """
    sizes = df.filter(isnotnull(value_col)).select(
        *keys, octet_length(value_col).alias("size")
    )
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("size")) / F.sum("count").over(
        key_window
    )
    histogram = sizes.groupBy(*keys, "size").count().withColumn("reached", cdf)
    quantiles = [
        F.min(when(col("reached") >= probability, col("size"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return histogram.groupBy(*keys).agg(F.sum("count").alias("n_values"), *quantiles)


def estimate_join_size(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the non-null key counts `n_left` and `n_right`, and the join cardinality `est_pairs`.

    Only counts per 64-bit key hash are shuffled, so the estimate is exact unless hash collisions
    inflate it. A fixed-size sketch is unsuitable because its error grows with the row count of the
    hottest key.
    """

    def hash_keys(df: DataFrame) -> DataFrame:
        return df.filter(isnotnull(key)).select(xxhash64(key).alias("fingerprint"))

    counts = count_by_side(
        ["fingerprint"], n_left=hash_keys(left), n_right=hash_keys(right)
    )
    return counts.selectExpr(
        "coalesce(sum(n_left), 0) AS n_left",
        "coalesce(sum(n_right), 0) AS n_right",
        "coalesce(sum(n_left * n_right), 0) AS est_pairs",
    )


def apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Keep every row whose non-null key occurs in `build_df`, plus a few false positives.

    Uses a blocked Bloom filter with two bytes per key, stored as a table of 64-bit words. Spark
    broadcasts the table if it is small, and otherwise uses a shuffle join on the word index.
    """
    keys = build_df.select(key).dropna()
    n_keys = keys.agg(approx_count_distinct(key)).first()[0]
    word_index = pmod(xxhash64(key), lit(n_keys // _KEYS_PER_WORD + 1))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64('bits', `{key}`), {6 * index}) & 63))"
            for index in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return probe_df.dropna(subset=[key]).join(
        materialize(bloom_filter, "key-filter"), might_contain, "left_semi"
    )
