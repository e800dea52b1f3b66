"""As-of join: match each row to the latest version of its key at the row's timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    shiftright,
    struct,
    unix_micros,
    xxhash64,
)

from topicweave.operators.joins import lookup_join
from topicweave.operators.running import with_running_aggregates
from topicweave.operators.skew import ShardLayout, find_hot_keys
from topicweave.storage.versions import materialize

# Keys skewed on the right side are split into time blocks of 2^26 microseconds, about a minute.
_TIME_BLOCK_BITS = 26


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    position: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    `time_cols` names the timestamp column of each side. Ties are broken by the highest values of
    the remaining right columns, in column order. Null keys never match.

    Both sides are unioned and sorted per key, which avoids generating candidate pairs. Keys skewed
    on the left side are sharded by the `position` column, such as an offset. Keys with too many
    right rows to replicate across shards are partitioned by time block instead.
    """
    left_time, right_time = time_cols
    value_cols = [name for name in right.columns if name not in (key, right_time)]
    probes = left.withColumn("_time", col(left_time))
    versions = right.dropna(subset=[key, right_time]).select(
        key,
        col(right_time).alias("_time"),
        struct(right_time, *value_cols).alias("_version"),
    )
    hot_keys = materialize(
        find_hot_keys(left.select(key), right.select(key)), "hot-keys"
    )
    skewed_hashes = [
        row.key_hash for row in hot_keys.filter("right_ways > 1").collect()
    ]
    is_skewed = xxhash64(key).isin(skewed_hashes)

    layout = ShardLayout(hot_keys)
    joined = _asof_join_by_key(
        layout.place_left(probes.filter(~is_skewed), key, position),
        layout.place_right(versions.filter(~is_skewed), key, "_time"),
        key,
    )
    if skewed_hashes:
        skewed_joined = _asof_join_by_time_block(
            probes.filter(is_skewed), versions.filter(is_skewed), key
        )
        joined = joined.unionByName(skewed_joined)
    return joined.select(*left.columns, "_current.*")


def _asof_join_by_key(probes: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    combined = probes.unionByName(versions, allowMissingColumns=True)
    is_probe = isnull("_version")
    filled = with_running_aggregates(
        combined.withColumn("shards", explode("shards")),
        [key, "shards"],
        ["_time", is_probe],
        block=None,
        maxima={"_current": "_version"},
    )
    return filled.filter(is_probe).drop("_version", "shards")


def _asof_join_by_time_block(
    probes: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Look up the version once per distinct key and timestamp, so duplicates cannot skew a block."""
    timestamps = (
        probes.select(key, "_time")
        .dropna()
        .unionByName(versions, allowMissingColumns=True)
        .groupBy(key, "_time")
        .agg(F.max("_version").alias("_version"))
    )
    block = shiftright(unix_micros("_time"), _TIME_BLOCK_BITS)
    filled = with_running_aggregates(
        timestamps, [key], ["_time"], block, maxima={"_earlier": "_version"}
    )
    current_versions = filled.select(
        key, "_time", coalesce("_version", "_earlier").alias("_current")
    )
    return lookup_join(probes, current_versions, [key, "_time"])
