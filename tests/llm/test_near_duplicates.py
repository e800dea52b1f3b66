"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_row_counts
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_edge_case_texts,
    generate_text,
    words_of,
)
from topicweave.llm import near_duplicates
from topicweave.llm.minmax_hashing import (
    BAND_ROWS,
    required_permutations,
    build_shingle_sets,
    compute_signatures,
)
from topicweave.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_duplicate_groups(texts, shingle_words, threshold_percent):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    roots = list(range(len(texts)))
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = (
                roots
                if min_root == max_root
                else [min_root if root == max_root else root for root in roots]
            )
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    )


def generate_adversarial_corpus():
    """Generate near-threshold clusters, edit chains, and short texts with shared boilerplate."""
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 70)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(
            apply_random_edits(rng, edit_chain[-1], rng.choice([1, 1, 2, 2, 3]))
        )
    texts = [*generate_edge_case_texts(), *edit_chain, *[base_text] * 30]
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(1, 7)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(5, 25))}" for _ in range(120)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts[100:], 40)]
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force_across_multiple_tiles(spark, either_join):
    texts = generate_adversarial_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), chunk_rows=12
    )
    assert_same_rows(
        collect_row_counts(groups_df), brute_force_duplicate_groups(texts, 5, 80)
    )


def test_groups_star_shaped_cluster_without_exhaustive_search(spark, monkeypatch):
    rng = random.Random(0)
    original = generate_text(rng, 150)
    texts = [*(apply_random_edits(rng, original, 3) for _ in range(400)), original]
    empty_edges_df = spark.sql("SELECT 0L AS node, 0L AS root WHERE false")
    monkeypatch.setattr(
        near_duplicates._TiledComparator,
        "remaining_links",
        lambda *args: empty_edges_df,
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), chunk_rows=20
    )
    assert collect_row_counts(groups_df.select("component_id")) == {(0,): len(texts)}


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(300):
        words = [f"w{pair_id}x{n}" for n in range(22 + pair_id % 2)]
        texts += [" ".join(words), " ".join(words[:19])]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), shingle_words=3, percent=85
    )
    assert collect_row_counts(groups_df.filter("NOT kept")) == {
        (n + 1, 17, n, False): 1 for n in range(0, 600, 4)
    }


def test_keeps_null_ids_and_treats_duplicate_rows_consistently(spark):
    text = generate_text(random.Random(0), 50)
    expected_rows = [(None, text), (1, text), (1, text), (3, None), (4, None)]
    docs = documents(spark, [*expected_rows, (2, f"{text} more"), (2, f"{text} more")])
    assert collect_row_counts(drop_near_duplicates(docs)) == collect_row_counts(
        documents(spark, expected_rows)
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = [str(number) for number in range(300)]
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(words[:240]), None, " ".join(words[60:])]), 1
    )
    left_signature, right_signature = compute_signatures(shingle_sets, 2000).T
    for hash_matches in np.split(left_signature == right_signature, 2):
        assert hash_matches.mean() == pytest.approx(0.6, abs=0.04)


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.85, 1.0])
def test_lsh_band_count_meets_target_false_negative_rate(similarity):
    n_bands = 2 * required_permutations(similarity, 1e-6) // BAND_ROWS
    assert n_bands and (1 - similarity**BAND_ROWS) ** n_bands <= 1e-6
