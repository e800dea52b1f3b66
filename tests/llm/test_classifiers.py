"""Tests for the quality and toxicity classifiers. Junk texts and insults are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_row_counts
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    generate_text,
    write_corpus,
)
from topicweave.llm import queries
from topicweave.llm.labels import sample_labelled_texts
from topicweave.llm.quality import LatentExamples, fit_quality_model, compute_knn_scores
from topicweave.llm.toxicity import Ftrl, fit_toxicity_model, extract_text_features
from topicweave.sources.tables import records_to_dataframe

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def generate_labelled_corpus(n_docs):
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(n_docs):
        words, is_junk, is_toxic = (
            generate_text(rng, 80).split(),
            rng.random() < 0.3,
            rng.random() < 0.3,
        )
        if is_junk:
            words = rng.choice(
                [[f"{word}###" for word in words], sorted(words[:4] * 20)]
            )
        # The two words are only toxic as a skip-gram, with at most two words between them.
        first_index, second_index = (5, 6 + rng.randrange(3)) if is_toxic else (30, 9)
        words[first_index], words[second_index] = "soggy", "turnip"
        texts.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(not is_junk), int(is_toxic)))
    return texts, labels


@pytest.mark.parametrize(
    ("job", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.94),
    ],
)
def test_held_out_accuracy_meets_threshold(spark, medium_dir, job, label, accuracy):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        job(spark, medium_dir).filter("held_out").join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.predicted == row[label] for row in held_out]) >= accuracy


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory, job
):
    texts, labels = generate_labelled_corpus(90)
    baseline_df = job(
        spark,
        write_corpus(tmp_path_factory.mktemp("a"), documents=texts, labels=labels),
    )
    scores = collect_row_counts(baseline_df)
    held_out_ids = {row[0] for row in scores if row[1]}
    flipped_labels = [
        (n, 1 - quality, 1 - toxic) if n in held_out_ids else (n, quality, toxic)
        for n, quality, toxic in labels
    ]
    modified_dir = write_corpus(
        tmp_path_factory.mktemp("b"), documents=texts[::-1], labels=flipped_labels
    )
    assert held_out_ids and collect_row_counts(job(spark, modified_dir)) == scores


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_edge_case_rows_are_scored_by_text_only(spark, fit):
    texts, labels = generate_labelled_corpus(60)
    rows = [
        *texts,
        *enumerate(generate_edge_case_texts(), 100),
        texts[0],
        (None, texts[0][1]),
    ]
    labels += [labels[0], (None, 1, 1), (100, 1, 0), (101, None, None), (999, 0, 1)]
    docs = documents(spark, rows)
    score_col = fit(docs, records_to_dataframe(spark, labels, LABELS_SCHEMA)).score()
    scored_rows = docs.select("text", score_col).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert len({(text or "", score) for text, score in scored_rows}) == len(
        {t or "" for _, t in rows}
    )

    untrained_model = fit(docs, records_to_dataframe(spark, [], LABELS_SCHEMA))
    assert collect_row_counts(docs.select(untrained_model.score())) == {
        (0.5,): len(rows)
    }


def test_training_sample_is_capped_and_deduplicated(spark):
    docs = documents(spark, [(n, "copy" if n < 100 else str(n)) for n in range(110)])
    labels_df = records_to_dataframe(
        spark, [(n, n % 2, 0) for n in range(110)], LABELS_SCHEMA
    )
    assert sample_labelled_texts(docs, labels_df, "quality", 4).count() == 4
    sample_counts = collect_row_counts(
        sample_labelled_texts(docs, labels_df, "quality", 50).drop("text_hash")
    )
    assert sample_counts.total() == 11 and sample_counts["copy", 0.5] == 1


def test_batched_knn_scores_match_brute_force():
    rng = np.random.default_rng(0)
    train_vectors, query_vectors = (
        rng.normal(size=(count, 6)) for count in (5000, 450)
    )
    train_vectors, query_vectors = (
        matrix / np.linalg.norm(matrix, axis=1)[:, None]
        for matrix in (train_vectors, query_vectors)
    )
    examples = LatentExamples(
        None, None, train_vectors, rng.integers(0, 2, len(train_vectors))
    )
    batches = list(
        compute_knn_scores(query_vectors, examples, neighbours=7, sharpness=2)
    )
    assert len(batches) > 1
    for vector, score in zip(query_vectors, np.concatenate(batches), strict=True):
        nearest = np.argsort(train_vectors @ vector)[-7:]
        weights = (train_vectors[nearest] @ vector) ** 2
        assert score == pytest.approx(
            np.average(examples.labels[nearest], weights=weights)
        )


def test_knn_includes_ties_and_ignores_negative_similarities():
    train_vectors = np.array([[0.6, 0.8], [0.6, -0.8], [-1, 0], [-1, 0]])
    examples = LatentExamples(None, None, train_vectors, np.array([1, 0, 0, 0]))
    for neighbours in (1, 9):
        [scores] = compute_knn_scores(
            np.array([[1.0, 0], [0, 0]]), examples, neighbours, sharpness=4
        )
        assert scores.tolist() == [0.5, 0.25]


def test_sharded_training_learns_skip_gram_with_sparse_weights(spark):
    texts, labels = generate_labelled_corpus(900)
    docs = documents(spark, texts)
    model = fit_toxicity_model(
        docs,
        records_to_dataframe(spark, labels[:600], LABELS_SCHEMA),
        shard_examples=200,
    )
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.7) == toxic for doc_id, _, toxic in labels[600:]])
        >= 0.97
    )
    observed_features = np.unique(
        extract_text_features(pa.array([text for _, text in texts[:500]]))[0].values
    )
    assert len(model.weights.features) < len(observed_features) / 100


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(0)
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.3, l2=0.1)
    z = np.zeros(6)
    n = np.zeros(6)
    ref_z = [0.0] * 6
    ref_n = [0.0] * 6

    def compute_ref_weight(i):
        thresholded_z = math.copysign(max(abs(ref_z[i]) - 0.3, 0), ref_z[i])
        return -thresholded_z / ((1 + math.sqrt(ref_n[i])) / 0.5 + 0.1)

    for _ in range(60):
        example = {feature: rng.random() for feature in rng.sample(range(6), 3)}
        label = int(0 in example)
        ftrl.learn(
            z, n, np.array(list(example)), np.array(list(example.values())), label
        )
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_ref_weight(i) * x for i, x in example.items()))
            )
            - label
        )
        for i, x in example.items():
            sigma = (math.sqrt(ref_n[i] + (error * x) ** 2) - math.sqrt(ref_n[i])) / 0.5
            ref_z[i] += error * x - sigma * compute_ref_weight(i)
            ref_n[i] += (error * x) ** 2
    assert ftrl.weights(z, n) == pytest.approx(
        [compute_ref_weight(i) for i in range(6)]
    )
