"""Tests for exact deduplication with Bloom filter candidate selection."""

from pyspark.sql.functions import avg, col, lower, xxhash64

from tests.compare import collect_row_counts
from tests.llm.corpus import documents, generate_edge_case_texts, get_physical_plan
from topicweave.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    flag_candidate_duplicates,
)


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark, either_join):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (3, None),
        (4, ""),
    ]
    groups_df = find_exact_duplicate_groups(documents(spark, rows)).drop("text_sha256")
    assert collect_row_counts(groups_df) == {
        **{(doc_id, 2, 4, False): 1 for doc_id in (None, 1, 2)},
        **{(None, None, 2, is_kept): 1 for is_kept in (False, True)},
        **{(2, 2, 4, True): 1, (3, 4, 2, False): 1, (4, 4, 2, True): 1},
    }


def test_deduplication_preserves_all_columns(spark, either_join):
    rows = list(enumerate(generate_edge_case_texts() + generate_edge_case_texts()[::2]))
    docs = documents(spark, rows + rows[-3:] + [(None, "one"), (None, "alone")])
    last_row_by_text = {text or "": (doc_id, text) for doc_id, text in rows}
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_row_counts(deduped_df) == collect_row_counts(
        documents(spark, [*last_row_by_text.values(), (None, "alone")])
    )


def test_deduplicates_on_normalised_text(spark):
    docs = documents(spark, [(1, "A"), (2, "a"), (3, "b")])
    deduped_df = drop_exact_duplicates(docs, lower("text"))
    assert collect_row_counts(deduped_df.select("doc_id")) == {(2,): 1, (3,): 1}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    # Use every group size up to 300 to overflow the four-bit counters and their sums.
    duplicates_df = (
        spark.range(2, 300)
        .selectExpr("-id AS key", "explode(sequence(1, id))")
        .select("key")
    )
    keys_df = duplicates_df.union(spark.range(60_000)).union(spark.range(2000))
    flagged_df = flag_candidate_duplicates(
        keys_df.withColumn("text_hash", xxhash64("key"))
    )
    rates_df = flagged_df.groupBy(col("key") < 2000).agg(
        avg(col("maybe_repeated").cast("int"))
    )
    positive_rates = dict(rates_df.collect())
    assert positive_rates[True] == 1 and positive_rates[False] < 0.03


def test_shuffles_only_candidates_after_partial_aggregation(spark, small_dir):
    plan = get_physical_plan(
        drop_exact_duplicates(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    above_exchange, _, below_exchange = plan.partition("Exchange hashpartitioning")
    assert (
        "documents.parquet" in above_exchange
        and "Exchange hashpartitioning" not in below_exchange
    )
    assert "Partial" in below_exchange and "Python" not in plan
