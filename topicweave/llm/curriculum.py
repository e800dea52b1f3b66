"""Mixing sources by weights that change during training, with built-in functions only.

A schedule lists a source's weights at evenly spaced moments from the start of training (0) to its
end (1), and runs straight between them. Its integral decides the source's share of the mix, and its
running integral how many of the source's words are due by each moment. A document's position is the
moment at which that demand reaches the document's middle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from topicweave.llm.frames import materialize_for_join
from topicweave.operators.joins import lookup_join
from topicweave.operators.running import with_running_aggregates
from topicweave.storage.versions import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ["doc_id", "content_hash"]
_BLOCK_ROWS = 1024


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal `schedules` in turn to the sources of `docs`, in code point order with null last."""
    choices = array(
        *(array(*(lit(float(weight)) for weight in one)) for one in schedules)
    )
    number = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    sources = docs.select("source").distinct()
    return sources.withColumn("schedule", get(choices, number % len(schedules)))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    share: float,
    max_repeats: int,
    seed: int = 0
) -> DataFrame:
    """Decide how often and when each row of `docs` (`doc_id`, `source`, `text`) is trained on.

    `schedules` has one row per `source`, with its `schedule` of weights, none negative. Sources
    divide `share` times the words of all documents by weight. None gets over `max_repeats` times
    its own words, and the others divide the excess. A source is read in epochs, each in another
    order that `seed` fixes. Documents are taken whole, so a source misses its target by at most
    half a document.

    Returns `doc_id`, `content_hash`, `source`, `size`, `source_size`, `target`, `taken` and
    `positions`, which holds a moment from 0 to 1 for each epoch that takes the document.

    Null is a source like any other. Null and wordless texts, and sources without a schedule or
    weight, are never taken. Repeated rows are taken together, and null ids like any others. Other
    columns are ignored, and either table may be empty.
    """
    size = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("long")
    sized = docs.select("doc_id", _content_hash(), "source", size.alias("size"))
    sized = materialize(sized, "document-sizes")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    scheduled = lookup_join(sources, schedules.select("source", "schedule"), ["source"])
    targets = materialize_for_join(
        _with_targets(scheduled, share, max_repeats), "source-targets"
    )

    units = (
        sized.filter("size > 0")
        .groupBy(*_DOCUMENT_KEY, "source")
        .agg(F.sum("size").alias("words"))
    )
    positions = (
        _sample_epochs(units, targets, seed)
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list("position")).alias("positions"))
    )
    totals = targets.select("source", "source_size", "target")
    return (
        lookup_join(lookup_join(sized, totals, ["source"]), positions, _DOCUMENT_KEY)
        .withColumn("positions", coalesce("positions", array()))
        .withColumn("taken", col("size") * F.size("positions"))
        .select(*sized.columns, "source_size", "target", "taken", "positions")
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the whole rows of `docs` as often as their `plan` takes them, sorted by position.

    `epoch` and `position` are added, in place of any columns of these names. Rows are partitioned
    by ranges of position, so written files follow each other in training order.
    """
    taken = materialize_for_join(
        plan.filter("taken > 0").select(*_DOCUMENT_KEY, "positions").distinct(), "taken"
    )
    whole_row = struct("*").alias("row")
    rows = docs.drop("epoch", "position").select("doc_id", _content_hash(), whole_row)
    return (
        lookup_join(rows, taken, _DOCUMENT_KEY)
        .select("row.*", posexplode("positions").alias("epoch", "position"))
        .orderBy("position", "doc_id")
    )


def _content_hash() -> Column:
    return xxhash64("source", isnull("source"), "text").alias("content_hash")


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add `areas`, the running integral of the schedule, and the `target` that it earns.

    Sources reach their caps in the order of cap per weight. Capping any number of the first ones
    leaves a level of words per weight for the rest, and the highest such level is the true one.
    """
    in_order = Window.orderBy(try_divide("cap", "weight"), "source")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    everything = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def left_of(total: Column, spent: str) -> Column:
        return total - zeroifnull(F.sum(spent).over(earlier))

    words_left = left_of(share * F.sum("source_size").over(everything), "cap")
    weight_left = left_of(F.sum("weight").over(everything), "weight")
    has_weight = col("weight") > 0
    schedule = """CAST(CASE WHEN size(schedule) > 1 THEN schedule
        WHEN size(schedule) = 1 THEN concat(schedule, schedule) ELSE array(0, 0) END
        AS ARRAY<DOUBLE>)"""
    areas = """aggregate(sequence(1, size(schedule) - 1), array(0D),
        (sums, k) -> array_append(sums, sums[k - 1] + (schedule[k - 1] + schedule[k]) / 2))"""
    return (
        sources.withColumn(
            "schedule", transform(expr(schedule), lambda w: zeroifnull(w))
        )
        .withColumn("areas", expr(areas))
        .withColumn("weight", element_at("areas", -1) / (F.size("schedule") - 1))
        .withColumn(
            "cap", when(has_weight, col("source_size") * max_repeats).otherwise(0)
        )
        .withColumn("level", when(has_weight, try_divide(words_left, weight_left)))
        .withColumn(
            "target", least("cap", F.max("level").over(everything) * col("weight"))
        )
        .withColumn("source_no", row_number().over(in_order))
        .drop("weight", "cap", "level")
    )


def _sample_epochs(units: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Give each document a `position` in every epoch whose running total it fits into.

    The running totals are taken in blocks of the shuffled order, so no task sorts a whole source.
    """
    counts = targets.select("source", "source_no", "n_docs", "source_size", "target")
    last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
    lot = shiftrightunsigned(xxhash64(*_DOCUMENT_KEY, "epoch", lit(seed)), 11) / 2.0**53
    entrants = (
        lookup_join(units, counts, ["source"])
        .filter("target > 0")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .select(
            *_DOCUMENT_KEY, "words", "source_no", "n_docs", "epoch", lot.alias("lot")
        )
    )
    block = floor(col("lot") * ceil(col("n_docs") / _BLOCK_ROWS))
    queued = with_running_aggregates(
        entrants,
        ["source_no", "epoch"],
        ["lot", *_DOCUMENT_KEY],
        block,
        sums={"before": "words"},
    )
    due = (
        queued.join(targets.drop("n_docs"), "source_no")
        .withColumn("middle", expr("epoch * source_size + before + words / 2"))
        .filter("middle < target")
        .withColumn("area", expr("middle / target * element_at(areas, -1)"))
    )
    # Within a step of the schedule the demand is quadratic in time: solve it for the area left.
    return (
        due.withColumn(
            "step", expr("size(filter(areas, earlier -> earlier < area)) - 1")
        )
        .withColumns(
            {"rest": expr("area - areas[step]"), "rate": expr("schedule[step]")}
        )
        .withColumn(
            "square", expr("rate * rate + 2 * (schedule[step + 1] - rate) * rest")
        )
        .withColumn("part", expr("2 * rest / (rate + sqrt(greatest(square, 0)))"))
        .select(
            *_DOCUMENT_KEY,
            expr("(step + least(part, 1)) / (size(schedule) - 1) AS position")
        )
    )
