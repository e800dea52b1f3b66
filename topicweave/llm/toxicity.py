"""Toxicity scoring with logistic regression, trained with FTRL-proximal.

The update rule is from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Per-feature learning rates let the model learn rare toxic terms from few examples, and L1
regularisation keeps nearly all weights at zero. Shards are trained in parallel, and their
optimiser states are averaged every few passes.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, zeroifnull

from topicweave.llm.frames import limit_arrow_batches, score_texts
from topicweave.llm.labels import sample_labelled_texts
from topicweave.llm.words import (
    RaggedArray,
    hashes_to_buckets,
    combine_hashes,
    hash_words,
    tokenise_alphanumeric,
    iter_text_slices,
)
from topicweave.storage.versions import materialize

# Words and stems hash to one feature range, and the far more numerous word pairs to another.
_HASH_BITS = 22
_FIRST_PAIR = 1 << _HASH_BITS
_BIAS = 2 << _HASH_BITS

_STEM_BYTES = (4, 6)
_PAIR_DISTANCES = (1, 2, 3)
# Feature counts are normalised by text length for texts with more words than this.
_SHORT_TEXT_WORDS = 100
# Gradient sums below this fraction of the L1 penalty are pruned between averaging rounds.
_NEGLIGIBLE_THRESHOLD = 0.1
# Each shard holds its examples in memory, so longer texts require more shards.
_SHARD_BYTES = 16 << 20


class SparseWeights(NamedTuple):
    """Feature indices and values of the non-zero weights."""

    features: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        """Return a dense vector over the full feature space."""
        values = np.zeros(_BIAS + 1, np.float32)
        values[self.features] = self.values
        return values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimiser with learning rate `alpha / (beta + sqrt(n))` and L1/L2 penalties.

    A feature's state is `z`, its adjusted sum of gradients, and `n`, its sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the optimiser state. A weight is zero where `abs(z) <= l1`."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update `z` and `n` in place with one example, whose features must be distinct."""
        old_z, old_n = z[features], n[features]
        weights = self.weights(old_z, old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Model size is bounded by the hashed feature space."""

    weights: SparseWeights
    shared: Broadcast[tuple]

    def score(self) -> Column:
        """Return a column with the document-level probability that `text` is toxic.

        Null or empty text is scored by the bias alone. A model fitted on no examples returns 0.5.
        """
        weights_bc = self.shared

        def score_slice(texts: pa.Array) -> np.ndarray:
            weights = SparseWeights(*weights_bc.value)
            features, values = extract_text_features(texts)
            active = np.flatnonzero(
                np.isin(features.values, weights.features, kind="table")
            )
            weight_indices = np.searchsorted(weights.features, features.values[active])
            row_ids = np.searchsorted(features.bounds, active, "right") - 1
            return _sigmoid(
                np.bincount(
                    row_ids, weights.values[weight_indices] * values[active], len(texts)
                )
            )

        return score_texts(score_slice)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = 24_000,
    shard_examples: int = 4_000,
    averagings: int = 3,
    passes: int = 3,
    ftrl: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Fit the classifier on `docs` (`doc_id`, `text`) and `labels` (`doc_id` and a 0/1 label).

    Up to `max_examples` labelled texts are partitioned into shards of about `shard_examples` rows.
    Training runs `averagings` averaging rounds of `passes` epochs each. Text hashes determine shard
    assignment and order, so the weights do not depend on the cluster. See `sample_labelled_texts`
    for duplicate and null handling. Other columns are ignored, and either table may be empty.
    """
    limit_arrow_batches(docs.sparkSession)
    examples = materialize(
        sample_labelled_texts(docs, labels, label, max_examples), "toxicity-examples"
    )
    n_examples, n_bytes = examples.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    n_shards = math.ceil(max(n_examples / shard_examples, n_bytes / _SHARD_BYTES, 1))
    # The L1 penalty suppresses gradient noise, which grows with the square root of the sample size.
    ftrl = replace(ftrl, l1=ftrl.l1 / math.sqrt(n_shards), l2=ftrl.l2 / n_shards)

    features = np.zeros(0, np.int64)
    z = np.zeros(0)
    n = np.zeros(0)
    for _ in range(averagings):
        state = _train_and_average(examples, n_shards, (features, z, n), ftrl, passes)
        features, z, n = (column.to_numpy() for column in state.columns)

    weights = ftrl.weights(z, n)
    sparse_weights = SparseWeights(features[weights != 0], weights[weights != 0])
    return ToxicityModel(
        sparse_weights, docs.sparkSession.sparkContext.broadcast(tuple(sparse_weights))
    )


def extract_text_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct feature indices and their values.

    The features are words, their stems, bigrams, skip-grams over one or two words, and the bias.
    """
    spans = tokenise_alphanumeric(texts)
    word_hashes = hash_words(spans)
    row_shift = _HASH_BITS + 2
    row_starts = np.arange(len(texts) + 1) << row_shift
    row_offsets = word_hashes.owners() << row_shift

    packed_keys = [
        row_starts[:-1] + _BIAS,
        row_offsets + hashes_to_buckets(word_hashes.values, _HASH_BITS),
    ]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(spans.ends - spans.starts > length)
        starts = spans.starts[long_words]
        stem_hashes = hash_words(
            spans._replace(starts=starts, ends=starts + length)
        ).values
        packed_keys.append(
            row_offsets[long_words] + hashes_to_buckets(stem_hashes, _HASH_BITS)
        )
    for distance in _PAIR_DISTANCES:
        pair_hashes = combine_hashes(
            word_hashes.values[:-distance] + np.uint64(distance),
            word_hashes.values[distance:],
        )
        pair_keys = (
            row_offsets[distance:]
            + _FIRST_PAIR
            + hashes_to_buckets(pair_hashes, _HASH_BITS)
        )
        packed_keys.append(pair_keys[row_offsets[distance:] == row_offsets[:-distance]])

    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    features = RaggedArray(
        packed_keys & ((1 << row_shift) - 1), np.searchsorted(packed_keys, row_starts)
    )
    length_norm = _SHORT_TEXT_WORDS / np.maximum(word_hashes.sizes(), _SHORT_TEXT_WORDS)
    values = np.sqrt(counts * np.repeat(length_norm, features.sizes())).astype(
        np.float32
    )
    values[features.bounds[1:] - 1] = 1
    return features, values


def _train_and_average(
    examples: DataFrame,
    n_shards: int,
    initial_state: tuple[np.ndarray, np.ndarray, np.ndarray],
    ftrl: Ftrl,
    passes: int,
) -> pa.Table:
    """Train each shard from `initial_state` (features, `z`, `n`) and return the averaged state."""
    state_bc = examples.sparkSession.sparkContext.broadcast(initial_state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("text_hash")
        texts, rows = shard["text"].combine_chunks(), []
        for text_slice in iter_text_slices(texts):
            features, values = extract_text_features(texts[text_slice])
            offsets = features.bounds[1:-1]
            rows += zip(
                np.split(features.values.astype(np.int32), offsets),
                np.split(values, offsets),
            )
        state_features, *accumulators = state_bc.value
        z, n = (
            SparseWeights(state_features, values).dense() for values in accumulators
        )
        for row, label in list(zip(rows, shard["label"].to_pylist())) * passes:
            ftrl.learn(z, n, *row, label)
        retained = np.flatnonzero(np.abs(z) > _NEGLIGIBLE_THRESHOLD * ftrl.l1)
        return pa.table({"feature": retained, "z": z[retained], "n": n[retained]})

    return (
        examples.withColumn("shard", pmod("text_hash", lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "feature BIGINT, z FLOAT, n FLOAT")
        .groupBy("feature")
        .agg(F.sum("z") / n_shards, F.sum("n") / n_shards)
        .toArrow()
        .sort_by("feature")
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
