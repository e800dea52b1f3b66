"""Banded MinHash (LSH) sketches that keep both the minimum and maximum of each permutation.

Based on Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). The minima of two sets collide with
probability equal to their Jaccard similarity, as do the maxima, so half the permutations suffice.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from topicweave.llm.frames import map_text_batches
from topicweave.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    combine_hashes,
    distinct,
    hash_words,
    mix,
    hash_ngrams,
    tokenise_whitespace,
)
from topicweave.operators.callbacks import Columns

BAND_ROWS = 6


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct hashed shingles of each text after ASCII lowercasing."""
    word_hashes = hash_words(tokenise_whitespace(pc.ascii_lower(texts)))
    return distinct(hash_ngrams(word_hashes, shingle_words, keep_short=True))


def required_permutations(similarity: float, miss_rate: float) -> int:
    """Return the permutation count that limits the false negative rate to `miss_rate` at `similarity`."""
    band_mismatch_prob = max(1 - similarity**BAND_ROWS, miss_rate)
    return BAND_ROWS * math.ceil(math.log(miss_rate) / math.log(band_mismatch_prob) / 2)


def compute_signatures(shingle_sets: RaggedArray, num_permutations: int) -> np.ndarray:
    """Return a signature matrix with one column per non-empty set: its minima, then its maxima."""
    hashes = (shingle_sets.values >> np.uint64(32)).astype(np.uint32)
    offsets = shingle_sets.bounds[:-1][shingle_sets.sizes() > 0]
    multipliers = (
        mix(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.empty((2, num_permutations, len(offsets)), np.uint32)
    for i, multiplier in enumerate(multipliers):
        # Multiplying by an odd number permutes the 32-bit integers.
        permuted = hashes * multiplier
        signatures[0, i] = np.minimum.reduceat(permuted, offsets)
        signatures[1, i] = np.maximum.reduceat(permuted, offsets)
    return signatures.reshape(2 * num_permutations, len(offsets))


def sketch_texts(
    texts: DataFrame, shingle_words: int, num_permutations: int
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, a 128-bit `set_hash` and one LSH bucket per band for each text.

    A text without words has no buckets.
    """
    num_bands = 2 * num_permutations // BAND_ROWS

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        signatures = compute_signatures(shingle_sets, num_permutations)
        buckets = np.arange(1, num_bands + 1, dtype=np.uint64)[:, None]
        for row in range(BAND_ROWS):
            buckets = combine_hashes(buckets, signatures[row::BAND_ROWS])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.sizes(),
            "set_hash": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.split()
            ],
            "buckets": pa.ListArray.from_arrays(
                sizes_to_bounds(num_bands * (shingle_sets.sizes() > 0)),
                buckets.T.ravel().view(np.int64),
            ),
        }

    schema = "doc_id BIGINT, n_shingles BIGINT, set_hash BINARY, buckets ARRAY<BIGINT>"
    return map_text_batches(texts, sketch_batch, schema)
