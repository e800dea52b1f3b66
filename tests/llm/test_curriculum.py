"""Tests for source mixing with weight schedules."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_row_counts
from tests.llm.corpus import (
    generate_edge_case_texts,
    get_physical_plan,
    with_conflicting_columns,
    words_of,
)
from topicweave.llm.curriculum import apply_curriculum, plan_curriculum
from topicweave.llm.queries import plan_source_mix
from topicweave.sources.tables import records_to_dataframe

# Sorted by code point. UTF-16 ordering would swap the last two strings.
SOURCES = [
    "",
    "B",
    "a",
    "a10",
    "a9",
    "\N{HALFWIDTH WHITE CIRCLE}",
    "\N{GRINNING FACE}",
    None,
]


def make_documents_df(spark, rows):
    df = records_to_dataframe(spark, rows, "doc_id BIGINT, source STRING, text STRING")
    return with_conflicting_columns(df)


def make_schedules_df(spark, **weights):
    return records_to_dataframe(
        spark, weights.items(), "source STRING, schedule ARRAY<DOUBLE>"
    )


def compute_expected_targets(source_sizes):
    weights = {source: [5, 2, 1][n % 3] for n, source in enumerate(SOURCES)}
    targets = {}
    remaining_budget = 1.5 * sum(source_sizes.values())
    while True:
        scale = remaining_budget / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if weights[source] * scale > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark, either_join):
    rng = random.Random(0)
    doc_sources = rng.choices(SOURCES, [1, 30, 9, 2, 1, 5, 12, 3], k=6000)
    rows = [
        (n, source, "w " * rng.randrange(40) * (source != "a9"))
        for n, source in enumerate(doc_sources)
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in rows:
        source_sizes[source] += len(text.split())
    targets = compute_expected_targets(source_sizes)
    plan_rows = plan_source_mix(make_documents_df(spark, rows)).collect()

    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(abs(sampled_sizes[source] - targets[source]) <= 20 for source in SOURCES)
    assert sorted(
        plan_source_mix(make_documents_df(spark, rows[::-1]).repartition(3)).collect()
    ) == sorted(plan_rows)


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    weights = {"flat": [1], "rising": [0, 2], "falling": [2, 0], "paused": [3, 0, 0, 3]}
    cdfs = {
        "flat": lambda t: t,
        "rising": lambda t: t**2,
        "falling": lambda t: 1 - (1 - t) ** 2,
        "paused": lambda t: (1 - max(1 - 3 * t, 0) ** 2 + max(3 * t - 2, 0) ** 2) / 2,
    }
    docs = make_documents_df(
        spark, [(n, source, "a b") for source in weights for n in range(1500)]
    )
    plan_df = plan_curriculum(
        docs, make_schedules_df(spark, **weights), share=2.5, max_repeats=3
    )
    assert "SinglePartition" not in get_physical_plan(plan_df)
    rows = plan_df.collect()
    for source, cdf in cdfs.items():
        positions = sorted(
            position
            for row in rows
            if row.source == source
            for position in row.positions
        )
        assert list(map(cdf, positions)) == pytest.approx(
            [(n + 0.5) / 3750 for n in range(3750)]
        )


def test_edge_case_rows_are_written_in_order_with_planned_repeats(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, "a", text) for n, text in enumerate(generate_edge_case_texts())]
    rows += [(None, "a", "x"), (None, "a", "y"), (50, "a", "twice"), (50, "a", "twice")]
    docs = make_documents_df(
        spark, [*rows, (60, "unlisted", "z"), (61, "idle", "z"), (62, None, "z")]
    )
    plan_df = plan_curriculum(
        docs, make_schedules_df(spark, a=[1, None], idle=[0]), share=9, max_repeats=2
    )
    mixed_df = apply_curriculum(docs, plan_df)
    assert sorted(mixed_df.columns) == sorted(docs.columns)

    mixed_df.write.parquet(str(tmp_path / "mix"))
    output_table = pq.read_table(sorted(tmp_path.glob("mix/*.parquet")))
    assert output_table["position"].to_pylist() == sorted(
        output_table["position"].to_pylist()
    )
    expected = Counter(
        (*row, epoch) for row in rows if words_of(row[2]) for epoch in (0, 1)
    )
    assert (
        collect_row_counts(output_table.select(["doc_id", "source", "text", "epoch"]))
        == expected
    )
