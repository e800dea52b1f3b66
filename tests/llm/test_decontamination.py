"""Tests for benchmark contamination detection."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_row_counts
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
)
from topicweave.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    build_contamination_report,
    drop_contaminated,
    smith_waterman,
)
from topicweave.sources.tables import records_to_dataframe

SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def benchmark(spark, rows):
    return records_to_dataframe(spark, rows, "item_id BIGINT, text STRING")


def reference_alignment_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal = prev_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal, prev_row[column + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_seeded_alignment_matches_brute_force(spark, either_join):
    rng = random.Random(0)
    items = [generate_text(rng, rng.randrange(20, 50)) for _ in range(8)]
    texts = [generate_text(rng, 150) for _ in range(40)]
    for n_edits in range(40):
        edited_item = apply_random_edits(rng, rng.choice(items), n_edits % 7)
        texts.append(
            f"{generate_text(rng, rng.choice([0, 90]))} {edited_item} {generate_text(rng, rng.choice([0, 40]))}"
        )

    docs = documents(spark, enumerate(texts))
    report_rows = build_contamination_report(
        docs, benchmark(spark, enumerate(items))
    ).collect()
    assert len(report_rows) == len(texts)
    for row in report_rows:
        words = texts[row.doc_id].split()
        max_similarity = max(
            reference_alignment_score(item, words) / (MATCH * len(item))
            for item in map(str.split, items)
        )
        assert row.contaminated == (row.doc_id >= 40)
        assert (
            row.similarity == max_similarity
            if row.contaminated
            else max_similarity < 0.5
        )


def test_detects_item_present_in_most_documents(spark):
    rng = random.Random(1)
    instruction = "read this and answer it"
    items = [f"{instruction} {generate_text(rng, 25)}" for _ in range(30)]
    texts = [
        f"{generate_text(rng, 5)} {items[7].upper().replace(' ', ', ')}"
        for _ in range(300)
    ]
    texts += [f"{instruction} {generate_text(rng, 30)}" for _ in range(100)]
    docs = documents(spark, enumerate(texts))
    report_df = build_contamination_report(docs, benchmark(spark, enumerate(items)))
    assert collect_row_counts(report_df.drop("doc_id")) == {
        (True, 1, 7, 1.0, 60, 5, 35): 300,
        (False, 0, None, 0.0, None, None, None): 100,
    }


def test_handles_edge_case_rows_ties_and_excerpts(spark):
    rng = random.Random(2)
    first_item, second_item, null_id_item, long_item = (
        generate_text(rng, n_words) for n_words in (20, 20, 20, 400)
    )
    items = [
        (5, first_item),
        (4, second_item),
        (9, second_item),
        (None, null_id_item),
        (6, long_item),
    ]
    items += [(7, None), (8, "one")]
    excerpt = " ".join([generate_edge_case_texts()[-1], *long_item.split()[200:220]])
    contaminated_rows = [
        (100, f"{first_item} {second_item}"),
        *[(101, null_id_item)] * 2,
        (102, excerpt),
    ]
    clean_rows = [*enumerate(generate_edge_case_texts()), (None, first_item)]

    docs = documents(spark, clean_rows + contaminated_rows)
    contaminated_df = build_contamination_report(docs, benchmark(spark, items)).filter(
        "contaminated"
    )
    expected = {(100, 2, 4): 1, (101, 1, None): 2, (102, 1, 6): 1}
    assert (
        collect_row_counts(contaminated_df.select("doc_id", "n_items", "item_id"))
        == expected
    )
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert collect_row_counts(clean_df) == collect_row_counts(
        documents(spark, clean_rows)
    )
