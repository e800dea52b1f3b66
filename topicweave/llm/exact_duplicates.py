"""Exact deduplication by two passes with a Bloom filter, with built-in functions only.

The first pass adds every text's hash to a blocked counting Bloom filter, and keeps one bit for each
counter that reached two. The second pass probes those bits. A text that misses one is certainly
unique and passes straight through. Only the others are shuffled, and compared by SHA-256.

Only blocks with possible repeats are broadcast. Beyond a size limit they are folded together,
which lets more unique texts into the shuffle but never changes the result.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from topicweave.llm.frames import broadcast_limit
from topicweave.operators.joins import lookup_join
from topicweave.storage.versions import materialize

# A block has a long of 15 four-bit counters for each hash function. About 1% of unique texts pass.
_NUM_HASH_FUNCTIONS = 4
_COUNTERS_PER_WORD = 15
_COUNTER_MAX = 15
_LOW_BIT_OF_EACH_COUNTER = 0x111111111111111
_TEXTS_PER_BLOCK = 4


def find_exact_duplicate_groups(
    docs: DataFrame, text: Column | str = "text"
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row of `docs`.

    `text` is the column to compare, or an expression that normalises it. Null equals the empty
    text. Of equal texts exactly one row is kept, even among repeated rows: one with the largest
    `doc_id`, where null ranks lowest. Other columns are ignored, and the table may be empty.
    """
    text = coalesce(text, lit(""))
    hashed = docs.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        sha2(text, 256).alias("text_sha256"),
        monotonically_increasing_id().alias("row_no"),
    )
    probed = flag_candidate_duplicates(materialize(hashed, "text-hashes"))
    place = struct("doc_id", "row_no")

    unique = probed.filter("NOT maybe_repeated")
    suspects = probed.filter("maybe_repeated")
    groups = suspects.groupBy("text_sha256").agg(
        F.max(place).alias("keeper"), count("*").alias("group_size")
    )
    return (
        lookup_join(suspects, groups, ["text_sha256"])
        .unionByName(unique.withColumns({"keeper": place, "group_size": lit(1)}))
        .select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("row_no") == col("keeper.row_no")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return the whole rows that `exact_duplicate_groups` would keep, with all their columns.

    Each task sends at most one row of a text into the shuffle, however many copies it has.
    """
    text = coalesce(text, lit(""))
    hashed = docs.select(
        struct("*").alias("row"),
        xxhash64(text).alias("text_hash"),
        sha2(text, 256).alias("text_sha256"),
    )
    probed = flag_candidate_duplicates(hashed)
    rank = row_number().over(
        Window.partitionBy("text_sha256").orderBy(desc("row.doc_id"))
    )
    keepers = (
        probed.filter("maybe_repeated").withColumn("rank", rank).filter("rank = 1")
    )
    return (
        probed.filter("NOT maybe_repeated")
        .select("row.*")
        .union(keepers.select("row.*"))
    )


def flag_candidate_duplicates(rows: DataFrame) -> DataFrame:
    """Add `maybe_repeated`, which is true at least for all rows whose `text_hash` occurs twice."""
    block = pmod("text_hash", lit(rows.count() // _TEXTS_PER_BLOCK + 1))
    slots = max(broadcast_limit(rows.sparkSession), 1)
    increments = [
        expr(
            f"shiftleft(1L, 4 * int(pmod(xxhash64(text_hash, {function}), {_COUNTERS_PER_WORD})))"
        )
        for function in range(_NUM_HASH_FUNCTIONS)
    ]
    counters = [f"counters_{function}" for function in range(_NUM_HASH_FUNCTIONS)]
    counted = rows.groupBy(block.alias("block")).agg(
        (count("*") > _COUNTER_MAX).alias("may_overflow"),
        *(
            try_sum(increment).alias(name)
            for increment, name in zip(increments, counters)
        ),
    )
    twice = [_at_least_two(name) for name in counters]
    bits = when(col("may_overflow"), -1).when(
        least(*twice) > 0, _interleave_flags(twice)
    )
    folded = counted.select(
        (col("block") % slots).alias("slot"), bits.alias("bits")
    ).dropna()
    repeats = materialize(
        folded.groupBy("slot").agg(bit_or("bits").alias("bits")), "repeats"
    )

    probe = _interleave_flags(increments)
    return lookup_join(
        rows.withColumn("slot", block % slots), broadcast(repeats), ["slot"]
    ).select(
        *rows.columns,
        equal_null(probe.bitwiseAND(col("bits")), probe).alias("maybe_repeated"),
    )


def _at_least_two(counters: str) -> Column:
    high_bits = (shiftright(counters, bit) for bit in (1, 2, 3))
    return functools.reduce(Column.bitwiseOR, high_bits).bitwiseAND(
        _LOW_BIT_OF_EACH_COUNTER
    )


def _interleave_flags(flags: list[Column]) -> Column:
    """Pack one flag per counter and hash function into a single long."""
    return functools.reduce(
        operator.add, (shiftleft(one, n) for n, one in enumerate(flags))
    )
