"""Analyse log offsets: bounds, gaps, counts, fixed-size chunks and out-of-order timestamps.

One topic partition may hold a large share of the log, so none is ever sorted in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from topicweave.functions.times import HOUR, interval_start
from topicweave.operators.ranges import PARTITION_KEY
from topicweave.operators.running import position_to_block, with_running_aggregates


def compute_offset_bounds(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the offset range and `n_messages`, grouped by partition and `extra_keys`."""
    return log.groupBy(*PARTITION_KEY, *extra_keys).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("n_messages"),
    )


def find_gaps(log: DataFrame) -> DataFrame:
    """Return the offset ranges that are missing between a partition's messages."""
    return (
        _with_preceding_run_stats(_find_contiguous_runs(log))
        .filter("held_until < from_offset")
        .selectExpr(
            *PARTITION_KEY, "held_until AS from_offset", "from_offset AS until_offset"
        )
    )


def count_messages_below(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """For each distinct (topic, partition_id, offset), count the messages below it as `n_below`.

    The message count of any range is the difference of two such counts, regardless of its width.
    """
    empty_runs = (
        offsets.select(*PARTITION_KEY, "offset")
        .distinct()
        .selectExpr(*PARTITION_KEY, "offset AS from_offset", "offset AS until_offset")
    )
    return (
        _with_preceding_run_stats(_find_contiguous_runs(log).union(empty_runs))
        .filter("from_offset = until_offset")
        .selectExpr(
            *PARTITION_KEY,
            "from_offset AS offset",
            "n_before - (greatest(held_until, from_offset) - from_offset) AS n_below",
        )
    )


def compute_offset_bounds_from_runs(log: DataFrame) -> DataFrame:
    """Like `compute_offset_bounds`, but reuse the scan and shuffle of `count_messages_below`."""
    return _aggregate_runs(_find_contiguous_runs(log))


def split_into_chunks(log: DataFrame, size: int) -> DataFrame:
    """Split each partition into contiguous offset ranges of `size` messages."""
    if size < 1:
        raise ValueError(f"a chunk must hold at least one message, not {size}")
    runs = _with_preceding_run_stats(_find_contiguous_runs(log)).selectExpr(
        "*", "until_offset - from_offset AS n"
    )
    # A run that starts a chunk also adds an empty segment to the previous chunk, extending that
    # chunk across any offset gap between them.
    chunk_numbers = (
        f"sequence(greatest(n_before - 1, 0) div {size}, (n_before + n - 1) div {size})"
    )
    segments = runs.selectExpr("*", f"explode({chunk_numbers}) AS chunk_no").selectExpr(
        *PARTITION_KEY,
        "chunk_no",
        f"from_offset + greatest(chunk_no * {size} - n_before, 0) AS from_offset",
        f"from_offset + least((chunk_no + 1) * {size} - n_before, n) AS until_offset",
    )
    return _aggregate_runs(segments, "chunk_no")


def build_hourly_index(log: DataFrame) -> DataFrame:
    """Return each partition's range per UTC hour, and the `seek_offset` to replay from that hour.

    Timestamps can be out of order, so a later hour may begin at a lower offset.
    """
    hourly_bounds = compute_offset_bounds(
        log.withColumn("hour_start", interval_start("msg_ts", HOUR)), "hour_start"
    )
    hour_desc_window = Window.partitionBy(*PARTITION_KEY).orderBy(desc("hour_start"))
    return hourly_bounds.withColumn(
        "seek_offset", F.min("from_offset").over(hour_desc_window)
    )


def with_max_preceding_timestamp(log: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` with the maximum `msg_ts` at lower offsets in the same partition."""
    return with_running_aggregates(
        log,
        PARTITION_KEY,
        ["msg_offset"],
        position_to_block("msg_offset"),
        maxima={output_col: "msg_ts"},
    )


def _find_contiguous_runs(log: DataFrame) -> DataFrame:
    """Return the log's runs of consecutive offsets, split at multiples of 32.

    Each task pre-aggregates its offsets into 32-bit masks, so one shuffled row covers up to 32
    messages. A run starts at a set bit that follows an unset bit and ends at the next unset bit.
    """
    # Downstream joins would push down parts of this filter, and Spark reuses only identical scans.
    filtered_log = log.filter("topic IS NOT NULL AND partition_id IS NOT NULL")
    masks = filtered_log.groupBy(*PARTITION_KEY, expr("msg_offset & ~31 AS base")).agg(
        expr("bit_or(shiftleft(1L, int(msg_offset & 31))) AS mask")
    )
    return (
        masks.selectExpr("*", "explode(sequence(0, 31)) AS bit")
        .filter("bit_get(mask & ~shiftleft(mask, 1), bit) = 1")
        .selectExpr(
            *PARTITION_KEY, "base + bit AS from_offset", "shiftright(mask, bit) AS rest"
        )
        .selectExpr(
            *PARTITION_KEY,
            "from_offset",
            "from_offset + bit_count(rest & ~(rest + 1)) AS until_offset",
        )
    )


def _aggregate_runs(runs: DataFrame, *extra_keys: str) -> DataFrame:
    return runs.groupBy(*PARTITION_KEY, *extra_keys).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        expr("sum(until_offset - from_offset) AS n_messages"),
    )


def _with_preceding_run_stats(runs: DataFrame) -> DataFrame:
    """Add the message count (`n_before`) and maximum end offset (`held_until`) of preceding runs."""
    return with_running_aggregates(
        runs,
        PARTITION_KEY,
        ["from_offset", "until_offset"],
        position_to_block("from_offset"),
        sums={"n_before": expr("until_offset - from_offset")},
        maxima={"held_until": "until_offset"},
    )
