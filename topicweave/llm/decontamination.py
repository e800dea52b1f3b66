"""Detect benchmark contamination in training documents with rare n-gram seeds and local alignment.

An n-gram is rare if it has a low probability under the corpus unigram distribution. Unlike the
n-gram's own count, this measure is robust to an item leaking into many documents. Documents are
joined to benchmark items on these seeds, and the words around each seed are scored with
Smith-Waterman alignment, which tolerates substitutions, insertions and deletions.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    median,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
)

from topicweave.llm.frames import (
    select_id_and_text,
    materialize_for_join,
    map_text_batches,
    sum_count_vectors,
    sanitised_text,
    exclude_documents,
)
from topicweave.llm.words import (
    RaggedArray,
    hashes_to_buckets,
    hash_words,
    hash_ngrams,
    tokenise_alphanumeric,
)
from topicweave.operators.callbacks import Columns
from topicweave.operators.joins import lookup_join
from topicweave.storage.versions import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

_WORD_BITS = 14
# Cap the bitmap that filters out most n-grams before the join at 2 ** 28 bits (32 MB).
_MAX_FLAG_BITS = 28


class Alignment(NamedTuple):
    """An alignment score and the matching word span [start, end) in the passage."""

    score: int
    start: int
    end: int


def build_contamination_report(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    min_similarity: float = 0.5,
    min_run_words: int = 13,
    **seed_options,
) -> DataFrame:
    """Return a `contaminated` flag and the best alignment for every row of `docs_df`.

    A document is contaminated if an alignment scores at least `min_similarity` times the score of
    an exact copy of the item, or at least the score of `min_run_words` consecutive matching words.
    The other columns are `doc_id`, `n_items` (the number of matching items) and the
    `align_with_benchmark` columns for the most similar item. Ties are broken by highest score, then
    lowest `item_id`. Clean documents have 0 for `n_items` and `similarity`, and nulls in the other
    alignment columns. `seed_options` is passed to `align_with_benchmark`; see it for edge cases.
    """
    matches_df = align_with_benchmark(docs_df, benchmark, **seed_options).filter(
        (col("similarity") >= min_similarity) | (col("score") >= MATCH * min_run_words)
    )
    alignment_columns = ["item_id", "similarity", "score", "start_word", "end_word"]
    ranking_struct = struct(-col("similarity"), -col("score"), *alignment_columns)
    best_matches_df = matches_df.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.min(ranking_struct).alias("alignment")
    )
    report_df = lookup_join(
        docs_df.select("doc_id"), best_matches_df, ["doc_id"], flag="contaminated"
    )
    return report_df.select(
        "doc_id",
        "contaminated",
        "n_items",
        *(f"alignment.{name}" for name in alignment_columns),
    ).fillna(0, ["n_items", "similarity"])


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `build_contamination_report`, preserving all columns."""
    report_df = build_contamination_report(docs_df, benchmark, **options)
    return exclude_documents(docs_df, report_df.filter("contaminated"))


def align_with_benchmark(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    seed_words: int = 3,
    seed_bits: float = 24.0,
    min_seeds: int = 2,
) -> DataFrame:
    """Align `docs_df` (`doc_id`, `text`) with the items of `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `item_id`, `score`, `similarity`, `start_word` and `end_word` for each pair
    that shares at least `min_seeds` seeds, or all of the item's seeds if it has fewer. Seeds are
    n-grams of length `seed_words` with probability at most `2 ** -seed_bits`; the rarer half of an
    item's n-grams always qualifies. Words are alphanumeric tokens, compared case-insensitively.

    Null texts, items shorter than a seed and documents with a null id never match. Rows that share
    an id are treated as one document. Items with identical words are deduplicated, keeping the
    lowest id. Other columns are ignored, and either input may be empty.
    """
    texts_df = select_id_and_text(docs_df).filter("doc_id IS NOT NULL")
    items_df = materialize(_deduplicate_items(benchmark), "benchmark-items")
    seeds_df = materialize_for_join(
        _select_rare_seeds(
            items_df, _compute_word_surprisal(texts_df), seed_words, seed_bits
        ),
        "seeds",
    )

    # Seeds from the same match imply the same item start offset, up to insertions and deletions.
    region_index = floor((col("position") - col("item_position")) / col("item_size"))
    candidate_pairs_df = (
        _find_candidate_seeds(texts_df, seeds_df, seed_words)
        .join(seeds_df, "gram")
        .groupBy("doc_id", "item_no", "n_seeds")
        .agg(
            collect_set(region_index).alias("stretches"),
            collect_set("gram").alias("grams"),
        )
        .filter(size("grams") >= least("n_seeds", lit(min_seeds)))
    )
    candidate_pairs_df = materialize(
        candidate_pairs_df.drop("grams", "n_seeds"), "seeded-pairs"
    )
    candidate_docs_df = texts_df.join(
        materialize_for_join(
            candidate_pairs_df.select("doc_id").distinct(), "suspects"
        ),
        "doc_id",
    )
    items_by_doc_df = (
        candidate_pairs_df.join(items_df, "item_no")
        .groupBy("doc_id")
        .agg(collect_list(struct("item_id", "words", "stretches")).alias("items"))
    )
    return map_text_batches(
        candidate_docs_df.distinct().join(items_by_doc_df, "doc_id"),
        _align_documents,
        "doc_id BIGINT, item_id BIGINT, score BIGINT, similarity DOUBLE,"
        " start_word BIGINT, end_word BIGINT",
    )


def smith_waterman(item_words: np.ndarray, passage_words: np.ndarray) -> Alignment:
    """Return the best local alignment of two word sequences."""
    score, item_end, passage_end = _find_best_cell(item_words, passage_words)
    _, _, span_length = _find_best_cell(
        item_words[:item_end][::-1], passage_words[:passage_end][::-1]
    )
    return Alignment(score, passage_end - span_length, passage_end)


def _find_best_cell(
    item_words: np.ndarray, passage_words: np.ndarray
) -> tuple[int, int, int]:
    """Compute the score matrix row by row and return (score, row, column) of its first maximum."""
    row = np.zeros(len(passage_words) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    best_cell = (0, 0, 0)
    for row_index, word in enumerate(item_words, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage_words == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # With a linear gap penalty, the horizontal gap recurrence reduces to a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        column_index = int(row.argmax())
        if row[column_index] > best_cell[0]:
            best_cell = (int(row[column_index]), row_index, column_index)
    return best_cell


def _tokenise_and_hash(texts: pa.Array) -> RaggedArray:
    return hash_words(tokenise_alphanumeric(texts))


def _compute_word_surprisal(texts_df: DataFrame) -> np.ndarray:
    """Return each hash bucket's surprisal, a lower bound on the surprisal of any word in it."""
    n_buckets = 1 << _WORD_BITS

    def count_words_by_bucket(texts: pa.Array) -> np.ndarray:
        return np.bincount(
            hashes_to_buckets(_tokenise_and_hash(texts).values, _WORD_BITS),
            minlength=n_buckets,
        )

    smoothed_counts = sum_count_vectors(texts_df, count_words_by_bucket, n_buckets) + 1
    return -np.log2(smoothed_counts / smoothed_counts.sum())


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    def hash_items(batch: pa.RecordBatch) -> Columns:
        word_hashes = _tokenise_and_hash(batch["text"])
        hash_lists = pa.ListArray.from_arrays(
            word_hashes.bounds, word_hashes.values.view(np.int64)
        )
        return {"item_id": batch["item_id"], "words": hash_lists}

    texts_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitised_text()
    )
    return (
        map_text_batches(texts_df, hash_items, "item_id BIGINT, words ARRAY<BIGINT>")
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_no", monotonically_increasing_id())
    )


def _select_rare_seeds(
    items_df: DataFrame, bucket_surprisal: np.ndarray, n: int, min_surprisal: float
) -> DataFrame:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch["words"].offsets.to_numpy()
            words = RaggedArray(
                batch["words"].flatten().to_numpy().view(np.uint64),
                offsets - offsets[0],
            )
            ngrams = hash_ngrams(words, n)
            row_indices, positions = ngrams.owners(), ngrams.positions()
            surprisal, item_starts = (
                bucket_surprisal[hashes_to_buckets(words.values, _WORD_BITS)],
                words.bounds[row_indices],
            )
            yield pa.record_batch(
                {
                    "gram": ngrams.values.view(np.int64),
                    "item_no": batch["item_no"].take(row_indices),
                    "item_size": words.sizes()[row_indices].astype(np.int64),
                    "item_position": positions,
                    "bits": sum(
                        surprisal[item_starts + positions + i] for i in range(n)
                    ),
                }
            )

    schema = "gram BIGINT, item_no BIGINT, item_size BIGINT, item_position BIGINT, bits DOUBLE"
    ngrams_df = items_df.mapInArrow(extract_ngrams, schema)
    # Penalise n-grams shared by many items, such as instructions, as they are less discriminative.
    penalties_df = ngrams_df.groupBy("gram").agg(log2(count("*")).alias("shared_bits"))
    item_window = Window.partitionBy("item_no")
    return (
        lookup_join(ngrams_df, penalties_df, ["gram"])
        .withColumn("bits", col("bits") - col("shared_bits"))
        .withColumn(
            "needed", least(median("bits").over(item_window), lit(min_surprisal))
        )
        .filter("bits >= needed")
        .withColumn("n_seeds", size(collect_set("gram").over(item_window)))
        .select("gram", "item_no", "item_size", "item_position", "n_seeds")
    )


def _find_candidate_seeds(
    texts_df: DataFrame, seeds_df: DataFrame, n: int
) -> DataFrame:
    """Return the document n-grams whose hash bucket is set in a broadcast bitmap of the seeds."""
    bucket_bits = min(seeds_df.count().bit_length() + 12, _MAX_FLAG_BITS)
    bitmap_slots = (
        seeds_df.select(shiftrightunsigned("gram", 64 - bucket_bits).alias("bucket"))
        .groupBy(shiftright("bucket", 6).alias("slot"))
        .agg(expr("bit_or(shiftleft(1L, int(bucket & 63))) AS flags"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (bucket_bits - 6), np.int64)
    bitmap[bitmap_slots["slot"].to_numpy()] = bitmap_slots["flags"].to_numpy()
    broadcast_bitmap = texts_df.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(batch: pa.RecordBatch) -> Columns:
        ngrams = hash_ngrams(_tokenise_and_hash(batch["text"]), n)
        buckets = hashes_to_buckets(ngrams.values, bucket_bits)
        hit_indices = np.flatnonzero(
            broadcast_bitmap.value[buckets >> 6] >> (buckets & 63) & 1
        )
        row_indices = np.searchsorted(ngrams.bounds, hit_indices, "right") - 1
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "gram": ngrams.values[hit_indices].view(np.int64),
            "position": hit_indices - ngrams.bounds[row_indices],
        }

    return map_text_batches(
        texts_df, probe_bitmap, "doc_id BIGINT, gram BIGINT, position BIGINT"
    )


def _align_documents(batch: pa.RecordBatch) -> Columns:
    column_names = (
        "doc_id",
        "item_id",
        "similarity",
        "score",
        "start_word",
        "end_word",
    )
    rows = []
    for doc_id, doc_words, items in zip(
        batch["doc_id"].to_pylist(),
        _tokenise_and_hash(batch["text"]).split(),
        batch["items"].to_pylist(),
    ):
        for item in items:
            alignment = _align_candidate_regions(
                np.array(item["words"]), doc_words.view(np.int64), item["stretches"]
            )
            similarity = alignment.score / (MATCH * len(item["words"]))
            rows.append((doc_id, item["item_id"], similarity, *alignment))
    return dict(zip(column_names, map(list, zip(*rows))))


def _align_candidate_regions(
    item_words: np.ndarray, doc_words: np.ndarray, region_indices: Sequence[int]
) -> Alignment:
    """Return an item's best alignment around its candidate start regions, each one item long."""
    item_size, spans = len(item_words), []
    for region_index in sorted(region_indices):
        start = max((region_index - 2) * item_size, 0)
        end = (region_index + 4) * item_size
        if spans and start <= spans[-1][1]:
            start, _ = spans.pop()
        spans.append((start, end))

    alignments = []
    for start, end in spans:
        score, match_start, match_end = smith_waterman(item_words, doc_words[start:end])
        alignments.append(Alignment(score, start + match_start, start + match_end))
    return max(alignments, key=lambda alignment: alignment.score)
