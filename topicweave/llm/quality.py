"""Quality scoring by weighted k-nearest neighbours in a latent semantic space.

A text's features are its hashed words, word shapes and repeated trigram count. The latent space
comes from a truncated SVD of the labelled examples' TF-IDF matrix. The example vectors are
broadcast, and every document is compared with all of them, one block of documents at a time.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from topicweave.llm.frames import map_text_batches, score_texts, sum_count_vectors
from topicweave.llm.labels import sample_labelled_texts
from topicweave.llm.words import (
    hashes_to_buckets,
    distinct,
    hash_words,
    hash_ngrams,
    tokenise_whitespace,
)
from topicweave.operators.callbacks import Columns

# Character classes for word shapes. Non-ASCII bytes and other symbols each get an extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)
_NON_ASCII = len(_CHAR_CLASSES)
_SYMBOL = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars), _SYMBOL)
        for b in range(128)
    ]
    + [_NON_ASCII] * 128
)
# Word shape: the classes of the first, middle and last byte, and whether the word equals the previous one.
_CHAR_FEATURE_SHAPE = (_SYMBOL + 1, _SYMBOL + 1, _SYMBOL + 1, 2)

_WORD_BITS = 9
_NUM_WORD_TERMS = 1 << _WORD_BITS
_NUM_TERMS = _NUM_WORD_TERMS + int(np.prod(_CHAR_FEATURE_SHAPE)) + 1

_BLOCK_CELLS = 1 << 20
_EPSILON = 1e-9


class LatentExamples(NamedTuple):
    """The IDF weights, the latent space basis, and the examples' unit vectors and labels."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted nearest-neighbour classifier holding the `LatentExamples` fields in a broadcast variable."""

    examples: Broadcast[tuple]

    def score(self, *, neighbours: int = 9, sharpness: float = 4.0) -> Column:
        """Return a column of quality scores from 0 to 1, computed over the full `text`.

        The score is the mean label of the nearest examples, weighted by cosine similarity raised to
        `sharpness`. All examples tied with the k-th neighbour are included. A text with no similar
        examples, such as a null or empty one, gets the mean of all labels, or 0.5 if there are none.
        """
        broadcast_examples = self.examples

        def score_batch(texts: pa.Array) -> np.ndarray:
            examples = LatentExamples(*broadcast_examples.value)
            if not len(examples.labels):
                return np.full(len(texts), 0.5)
            vectors = _l2_normalise(_tf_idf(texts, examples.idf) @ examples.basis)
            return np.concatenate(
                list(compute_knn_scores(vectors, examples, neighbours, sharpness))
            )

        return score_texts(score_batch)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 8_000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit the classifier to `docs` (`doc_id`, `text`) and `labels` (`doc_id` and a 0/1 label).

    Document frequencies are computed over all documents. The latent space and example vectors use at
    most `max_examples` labelled texts, which bounds the data collected and broadcast. See
    `sample_labelled_texts` for duplicate and null handling. Other columns are ignored, and either
    table may be empty.
    """
    doc_freqs = sum_count_vectors(
        docs, lambda texts: (_term_counts(texts) > 0).sum(axis=0), _NUM_TERMS
    )
    idf = 1 + np.log((1 + docs.count()) / (1 + doc_freqs))

    def vectorise_batch(batch: pa.RecordBatch) -> Columns:
        weights = _tf_idf(batch["text"], idf).astype(np.float32)
        return {
            "text_hash": batch["text_hash"],
            "label": batch["label"],
            "terms": list(weights),
        }

    sampled = sample_labelled_texts(docs, labels, label, max_examples)
    features = map_text_batches(
        sampled, vectorise_batch, "text_hash BIGINT, label DOUBLE, terms ARRAY<FLOAT>"
    )
    examples = features.toArrow().sort_by("text_hash")
    matrix = (
        examples["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    )

    eigenvalues, eigenvectors = np.linalg.eigh((matrix.T @ matrix).astype(np.float64))
    basis = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][
        :, -dimensions:
    ].copy()
    fitted = LatentExamples(
        idf, basis, _l2_normalise(matrix @ basis), examples["label"].to_numpy()
    )
    return QualityModel(docs.sparkSession.sparkContext.broadcast(tuple(fitted)))


def compute_knn_scores(
    vectors: np.ndarray, examples: LatentExamples, neighbours: int, sharpness: float
) -> Iterator[np.ndarray]:
    """Yield k-NN scores for unit vectors, in blocks to bound the similarity matrix's memory use."""
    kth_index = max(len(examples.labels) - neighbours, 0)
    block_rows = max(_BLOCK_CELLS // len(examples.labels), 1)
    for start in range(0, len(vectors), block_rows):
        similarities = vectors[start : start + block_rows] @ examples.vectors.T
        thresholds = (
            np.partition(similarities, kth_index, axis=1)[:, kth_index, None] - _EPSILON
        )
        flat_indices = np.flatnonzero(similarities >= np.maximum(thresholds, _EPSILON))
        rows, neighbour_indices = np.divmod(flat_indices, len(examples.labels))
        weights = similarities[rows, neighbour_indices] ** sharpness
        weight_sums = np.bincount(rows, weights, len(similarities))
        weighted_label_sums = np.bincount(
            rows, weights * examples.labels[neighbour_indices], len(similarities)
        )
        scores = np.full(len(similarities), examples.labels.mean())
        yield np.divide(
            weighted_label_sums, weight_sums, out=scores, where=weight_sums > 0
        ).round(9)


def _term_counts(texts: pa.Array) -> np.ndarray:
    spans = tokenise_whitespace(texts)
    words = hash_words(spans)
    first, middle, last = (
        _BYTE_TO_CHAR_CLASS[spans.data[offsets]]
        for offsets in (spans.starts, (spans.starts + spans.ends) // 2, spans.ends - 1)
    )
    is_repeat = (words.values == np.roll(words.values, 1)) & (words.positions() > 0)
    shapes = _NUM_WORD_TERMS + np.ravel_multi_index(
        (first, middle, last, is_repeat), _CHAR_FEATURE_SHAPE
    )

    row_starts = words.owners() * _NUM_TERMS
    flat_indices = np.concatenate(
        [row_starts + hashes_to_buckets(words.values, _WORD_BITS), row_starts + shapes]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS).reshape(
        -1, _NUM_TERMS
    )
    trigrams = hash_ngrams(words, 3)
    counts[:, -1] = trigrams.sizes() - distinct(trigrams).sizes()
    return counts


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies.

    Word and shape features are normalised separately so they have equal weight at any text length.
    """
    weights = np.sqrt(_term_counts(texts)) * idf
    return np.hstack(
        [
            _l2_normalise(feature_group)
            for feature_group in np.hsplit(weights, [_NUM_WORD_TERMS])
        ]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
