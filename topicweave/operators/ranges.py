"""Utilities for merging offset ranges and finding the messages they cover.

A ranges DataFrame has the columns of `OffsetRange`. Ranges may be duplicated, overlapping, empty
or inverted, and may extend far beyond the offsets in the log.
"""

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    shiftright,
)

from topicweave.operators.dedup import keep_first_n
from topicweave.operators.running import position_to_block, with_running_aggregates
from topicweave.storage.versions import materialize

PARTITION_KEY = ("topic", "partition_id")
MESSAGE_ID = (*PARTITION_KEY, "msg_offset")

# A filter with around 30 ranges generates a method too large for the JVM to compile.
_MAX_FILTER_RANGES = 8
_MAX_FILTER_BOXES = 200
_MAX_SPANS = 100_000
MAX_FILTER_TOPICS = 200

_MAX_RANGES_PER_PARTITION = 32
_OFFSET_BUCKET_BITS = 10


class OffsetRange(NamedTuple):
    """A topic partition's offsets from `from_offset` (inclusive) to `until_offset` (exclusive)."""

    topic: str
    partition_id: int
    from_offset: int
    until_offset: int


# Starting offsets, keyed by topic and partition.
StartOffsets = Mapping[tuple[str, int], int]


def drop_empty_ranges(ranges: DataFrame) -> DataFrame:
    """Drop empty and inverted ranges."""
    return ranges.filter("from_offset < until_offset")


def merge_ranges(ranges: DataFrame, count_as: str) -> DataFrame:
    """Merge overlapping or adjacent ranges, and count the input ranges in each merged range."""
    ranges_by_start = (
        drop_empty_ranges(ranges)
        .groupBy(*PARTITION_KEY, "from_offset")
        .agg(F.max("until_offset").alias("until_offset"), count("*").alias(count_as))
    )
    new_group_start = expr(
        "CASE WHEN reach IS NULL OR reach < from_offset THEN from_offset END"
    )
    labeled_ranges = with_running_aggregates(
        _with_max_preceding_end(ranges_by_start),
        PARTITION_KEY,
        ["from_offset"],
        position_to_block("from_offset"),
        maxima={"earlier_start": new_group_start},
    )
    return labeled_ranges.groupBy(
        *PARTITION_KEY, coalesce(new_group_start, "earlier_start").alias("from_offset")
    ).agg(F.max("until_offset").alias("until_offset"), F.sum(count_as).alias(count_as))


def plan_fetch_spans(
    ranges: DataFrame, min_hole: int, max_spans: int
) -> list[OffsetRange]:
    """Cover each partition's ranges with at most `max_spans` spans, returned in sorted order.

    The spans skip the largest gaps between ranges, provided each gap has at least `min_hole` offsets.
    """
    ranges = drop_empty_ranges(ranges).select(*OffsetRange._fields).dropna()
    max_end = F.max("until_offset").alias("until_offset")
    ranges_by_start = ranges.groupBy(*PARTITION_KEY, "from_offset").agg(max_end)
    gaps = _with_max_preceding_end(ranges_by_start).withColumn(
        "lead", expr("try_subtract(reach, from_offset)")
    )
    gaps = gaps.filter(f"reach < from_offset AND coalesce(lead <= -{min_hole}, true)")
    largest_gaps = keep_first_n(
        gaps, PARTITION_KEY, ["lead", "reach"], max_spans - 1, "number"
    )
    bounds = (
        largest_gaps.select(*PARTITION_KEY, "reach", "from_offset")
        .union(_partition_spans(ranges).drop("n_ranges"))
        .select(*PARTITION_KEY, explode(array("reach", "from_offset")))
    )
    sorted_bounds = sorted(bounds.collect())
    return [
        OffsetRange(*start, end[-1])
        for start, end in zip(sorted_bounds[::2], sorted_bounds[1::2])
    ]


def filter_by_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages covered by any range, without duplicating them where ranges overlap.

    A small number of ranges is pushed down as a filter so Parquet can skip data. With more ranges,
    each partition's overall span is pushed down instead, followed by a semi join. If every
    partition has few ranges, the join compares a message with all ranges in its partition.
    Otherwise, ranges are split into buckets of 1,024 offsets and the bucket is added to the join key.
    """
    ranges = drop_empty_ranges(ranges).select(*OffsetRange._fields).dropna()
    first_ranges = ranges.take(_MAX_FILTER_RANGES + 1)
    if len(first_ranges) <= _MAX_FILTER_RANGES:
        return log.filter(_any_covers(first_ranges))

    spans = _partition_spans(ranges).take(_MAX_SPANS + 1)
    if len(spans) <= _MAX_SPANS:
        log = log.filter(
            _build_span_filter([OffsetRange(*span[:-1]) for span in spans])
        )
        if max(span.n_ranges for span in spans) <= _MAX_RANGES_PER_PARTITION:
            return log.join(
                _to_inclusive_segments(ranges, "until_offset - 1"),
                _segment_covers_message(),
                "left_semi",
            )
    return log.join(
        _split_ranges_by_bucket(log, ranges),
        [_segment_covers_message(), _same_offset_bucket()],
        "left_semi",
    )


def mark_covered(log: DataFrame, ranges: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column `flag` indicating whether any range covers the message."""
    joined = log.join(
        _split_ranges_by_bucket(log, drop_empty_ranges(ranges)),
        [_segment_covers_message(), _same_offset_bucket()],
        "left",
    )
    return joined.select(*log.columns, isnotnull("_first").alias(flag))


def build_start_offset_filter(start_offsets: StartOffsets) -> Column:
    """Build a scan filter that skips messages before `start_offsets` and keeps all from there on.

    With hundreds of partitions, adjacent partitions share their minimum start offset, so some
    earlier messages may pass the filter.
    """
    spans = [
        OffsetRange(*partition, start, start)
        for partition, start in start_offsets.items()
    ]
    skip_predicate = _build_bounding_box_sql(spans, "msg_offset < {low}")
    return (
        lit(True)
        if skip_predicate is None
        else _exclude_from_codegen(f"NOT {skip_predicate}")
    )


def _build_span_filter(spans: Sequence[OffsetRange]) -> Column:
    predicate = _build_bounding_box_sql(
        spans, "msg_offset >= {low} AND msg_offset < {high}"
    )
    return lit(True) if predicate is None else _exclude_from_codegen(predicate)


def _build_bounding_box_sql(
    spans: Sequence[OffsetRange], offset_template: str
) -> str | None:
    """Build a SQL predicate on the offset bounds of each partition or group of adjacent partitions.

    Returns None if there are too many topics or bounding boxes for a filter.
    """
    if len({span.topic for span in spans}) > MAX_FILTER_TOPICS:
        return None
    spans_per_box = math.ceil(len(spans) / _MAX_FILTER_BOXES)
    boxes_by_topic = {}

    def get_box_key(indexed_span: tuple[int, OffsetRange]) -> tuple:
        index, span = indexed_span
        return span.topic, index // spans_per_box, span.partition_id - index

    for (topic, *_), group in itertools.groupby(enumerate(sorted(spans)), get_box_key):
        _, ids, starts, ends = zip(*(span for _, span in group))
        partition_predicate = f"partition_id >= {ids[0]} AND partition_id <= {ids[-1]}"
        offset_predicate = offset_template.format(low=min(starts), high=max(ends))
        boxes_by_topic.setdefault(topic, []).append(
            f"{partition_predicate if len(ids) > 1 else f'partition_id = {ids[0]}'} AND {offset_predicate}"
        )
    if sum(map(len, boxes_by_topic.values())) > _MAX_FILTER_BOXES + MAX_FILTER_TOPICS:
        return None
    return _build_balanced_or(
        [
            f"{_topic_equals_sql(name)} AND {_build_balanced_or(boxes)}"
            for name, boxes in boxes_by_topic.items()
        ]
    )


def _build_balanced_or(predicates: Sequence[str]) -> str:
    """Combine SQL predicates with OR in a balanced tree to limit Spark's recursion depth."""
    if len(predicates) < 2:
        return f"({predicates[0]})" if predicates else "false"
    mid = len(predicates) // 2
    return f"({_build_balanced_or(predicates[:mid])} OR {_build_balanced_or(predicates[mid:])})"


def _exclude_from_codegen(condition: str) -> Column:
    """Exclude a long filter from whole-stage codegen, where it would be too large to compile.

    Adding any higher-order function has this effect. Spark then splits the filter into small methods.
    """
    return expr(f"{condition} AND exists(array(msg_offset), offset -> true)")


def _topic_equals_sql(topic: str) -> str:
    # Encode the topic as a hex literal so that no characters need escaping.
    return f"topic = string(X'{topic.encode().hex()}')"


def _with_max_preceding_end(ranges_by_start: DataFrame) -> DataFrame:
    """Add `reach`, the maximum end offset among the partition's ranges that start earlier."""
    return with_running_aggregates(
        ranges_by_start,
        PARTITION_KEY,
        ["from_offset"],
        position_to_block("from_offset"),
        maxima={"reach": "until_offset"},
    )


def _any_covers(ranges: Iterable[OffsetRange]) -> Column:
    predicates = [
        f"{_topic_equals_sql(topic)} AND partition_id = {partition_id}"
        f" AND msg_offset >= {from_offset} AND msg_offset < {until_offset}"
        for topic, partition_id, from_offset, until_offset in ranges
    ]
    return expr(_build_balanced_or(predicates))


def _partition_spans(ranges: DataFrame) -> DataFrame:
    """Return each partition's minimum start offset, maximum end offset and `n_ranges`."""
    bounds = F.min("from_offset"), F.max("until_offset")
    return ranges.groupBy(*PARTITION_KEY).agg(*bounds, count("*").alias("n_ranges"))


def _split_ranges_by_bucket(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Split ranges into non-overlapping segments, each within a single offset bucket.

    A range extends into later buckets only where the log has messages, so cost does not depend on
    range width. Segments are materialized so Spark can broadcast them if there are few enough.
    Otherwise the log is shuffled by bucket, which distributes even a hot partition evenly.
    """
    bucket_mask = (1 << _OFFSET_BUCKET_BITS) - 1
    bucket_starts = log.selectExpr(
        *PARTITION_KEY, f"msg_offset & ~{bucket_mask}", "NULL"
    )
    ranges_by_start = (
        ranges.select(*OffsetRange._fields)
        .union(bucket_starts)
        .groupBy(*PARTITION_KEY, "from_offset")
        .agg(F.max("until_offset").alias("until_offset"))
    )
    # The segment at a bucket's start inherits coverage from earlier ranges. Later segments add
    # only offsets that are not yet covered.
    trimmed_ranges = _with_max_preceding_end(ranges_by_start).selectExpr(
        *PARTITION_KEY,
        f"from_offset | {bucket_mask} AS stretch_last",
        f"IF(from_offset & {bucket_mask} = 0, from_offset, greatest(from_offset, reach)) from_offset",
        "greatest(until_offset, reach) AS until_offset",
    )
    segments = _to_inclusive_segments(
        drop_empty_ranges(trimmed_ranges), last="least(until_offset - 1, stretch_last)"
    )
    return materialize(segments.filter("_first <= _last"), "range-pieces")


def _to_inclusive_segments(ranges: DataFrame, last: str) -> DataFrame:
    """Give ranges an inclusive end and rename their columns to avoid collisions with the log's."""
    segments = ranges.selectExpr(*PARTITION_KEY, "from_offset", last)
    return segments.toDF("_topic", "_partition_id", "_first", "_last")


def _segment_covers_message() -> Column:
    return expr(
        "topic = _topic AND partition_id = _partition_id"
        " AND msg_offset >= _first AND msg_offset <= _last"
    )


def _same_offset_bucket() -> Column:
    return shiftright("msg_offset", _OFFSET_BUCKET_BITS) == shiftright(
        "_first", _OFFSET_BUCKET_BITS
    )
