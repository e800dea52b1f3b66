"""Byte-level BPE token counts, computed without encoding whole documents.

BPE never merges across pre-tokens, so a text's token count is the sum of frequency times subword
count over its distinct pre-tokens. Each distinct pre-token in the corpus is encoded once. The most
frequent ones are looked up in a size-limited broadcast, which keeps hot keys and most rows out of
the shuffle. The rest use a shuffle join.
"""

import itertools
import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from topicweave.llm.frames import select_id_and_text, map_text_batches
from topicweave.operators.callbacks import Columns
from topicweave.operators.joins import lookup_join
from topicweave.storage.versions import materialize

# The pre-tokenization regex used by byte-level BPE.
_PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside these fully assigned blocks, letter classification can differ between Unicode versions.
_UNSAFE_CHAR_PATTERN = r"[^\x00-\u0377\u0400-\u052f\u2000-\u2064]"

_FREQUENCIES_SCHEMA = "row_no BIGINT, doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT, pre_token STRING, n BIGINT"

PreTokenizer = Callable[[str], list[str]]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    max_broadcast: int = 300_000,
    sample_size: int = 30_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row of `docs` (`doc_id`, `text`).

    Counts match encoding the whole text with `tokenizers` and `add_special_tokens=False`; a special
    token within a text counts as one. Up to `max_broadcast` frequent pre-tokens are selected from a
    sample of about `sample_size` documents. This affects only the join strategy, never the counts.

    Null text is treated as empty, and malformed UTF-8 as U+FFFD. Duplicate rows and null ids are
    counted per row. Other columns are ignored, and empty input returns an empty result.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    pre_tokenize = pre_tokenizer(tokenizer_json)
    n_pieces = _piece_count(sc.broadcast(tokenizer_json))
    texts = select_id_and_text(docs)

    frequent = _find_frequent_pre_tokens(
        texts, pre_tokenize, max_broadcast, sample_size
    )
    lookup = frequent.select("pre_token", n_pieces).toArrow().to_pydict()
    lookup_bc = sc.broadcast(dict(zip(lookup["pre_token"], lookup["n_pieces"])))
    partial_counts = materialize(
        _join_frequent_pre_tokens(texts, pre_tokenize, lookup_bc),
        "pre-token-frequencies",
    )

    rare = partial_counts.filter("pre_token IS NOT NULL").select(
        "row_no", "pre_token", "n"
    )
    piece_counts = rare.select("pre_token").distinct().select("pre_token", n_pieces)
    rare_counts = lookup_join(rare, piece_counts, ["pre_token"]).selectExpr(
        "row_no", "n * n_pieces n_tokens"
    )
    return (
        partial_counts.filter("pre_token IS NULL")
        .unionByName(rare_counts, allowMissingColumns=True)
        .groupBy("row_no")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .drop("row_no")
    )


def pre_tokenizer(tokenizer_json: str) -> PreTokenizer:
    """Return a function that splits a text into the tokenizer's special tokens and pre-tokens."""
    config = json.loads(tokenizer_json)
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer_config.get("type") != "ByteLevel"
        or pre_tokenizer_config["add_prefix_space"]
        or not pre_tokenizer_config.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level tokenizers can be counted by pre-token")
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    special_token_re = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )
    pre_token_re = regex.compile(_PRE_TOKEN_PATTERN)
    unsafe_char_re = regex.compile(_UNSAFE_CHAR_PATTERN)
    byte_level = ByteLevel(add_prefix_space=False)

    def pre_tokenize(text: str) -> list[str]:
        pre_tokens = []
        for i, part in enumerate(special_token_re.split(text)):
            if i % 2:
                pre_tokens.append(part)
            elif unsafe_char_re.search(part):
                pre_tokens += (
                    part[start:end]
                    for _, (start, end) in byte_level.pre_tokenize_str(part)
                )
            else:
                pre_tokens += pre_token_re.findall(part, concurrent=False)
        return pre_tokens

    return pre_tokenize


def _piece_count(tokenizer_json_bc: Broadcast[str]) -> Column:
    @arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json_bc.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encodings = (
                tokenizer.encode(pre_token, add_special_tokens=False)
                for pre_token in batch.to_pylist()
            )
            yield pa.array(map(len, encodings), pa.int64())

    return count_pieces("pre_token").alias("n_pieces")


def _find_frequent_pre_tokens(
    texts: DataFrame, pre_tokenize: PreTokenizer, limit: int, sample_size: int
) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        vocabulary, _, vocab_ids, counts = _count_pre_tokens(
            batch["text"], pre_tokenize
        )
        return {"pre_token": vocabulary, "n": np.bincount(vocab_ids, counts)}

    sampled = texts.sample(
        fraction=sample_size / max(texts.count(), sample_size, 1), seed=0
    )
    totals = (
        map_text_batches(sampled, count_batch, "pre_token STRING, n DOUBLE")
        .groupBy("pre_token")
        .sum("n")
    )
    # Materialize: a limit followed directly by a Python UDF may return arbitrary rows, not the top N.
    return materialize(
        totals.orderBy(desc("sum(n)"), "pre_token").limit(limit), "frequent"
    )


def _join_frequent_pre_tokens(
    texts: DataFrame, pre_tokenize: PreTokenizer, lookup_bc: Broadcast[dict[str, int]]
) -> DataFrame:
    """Return one partial token count row per text, plus one row per unmatched pre-token in it."""

    def join_batch(batch: pa.RecordBatch) -> Columns:
        vocabulary, row_ids, vocab_ids, counts = _count_pre_tokens(
            batch["text"], pre_tokenize
        )
        lookup = lookup_bc.value
        piece_counts = np.array(
            [lookup.get(pre_token, -1) for pre_token in vocabulary.to_pylist()],
            np.int64,
        )[vocab_ids]
        partial_counts = np.bincount(
            row_ids, counts * np.maximum(piece_counts, 0), len(batch)
        ).astype(np.int64)
        subtotals = pa.table(
            batch.drop_columns("text").append_column(
                "n_tokens", pa.array(partial_counts)
            )
        )
        is_rare = piece_counts < 0
        unmatched = {
            "row_no": batch["row_no"].take(row_ids[is_rare]),
            "pre_token": vocabulary.take(vocab_ids[is_rare]),
            "n": counts[is_rare],
        }
        combined = pa.concat_tables(
            [subtotals, pa.table(unmatched)], promote_options="default"
        )
        return dict(zip(combined.column_names, combined.columns))

    with_row_ids = texts.withColumns(
        {
            "row_no": monotonically_increasing_id(),
            "n_bytes": octet_length("text").cast("long"),
        }
    )
    return map_text_batches(with_row_ids, join_batch, _FREQUENCIES_SCHEMA)


def _count_pre_tokens(
    texts: pa.Array, pre_tokenize: PreTokenizer
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the pre-token vocabulary and sparse COO counts (text index, vocab index, count)."""
    pre_tokens = [pre_tokenize(text) for text in texts.to_pylist()]
    encoded = pa.array(
        list(itertools.chain.from_iterable(pre_tokens)), pa.string()
    ).dictionary_encode()
    row_ids = np.repeat(np.arange(len(texts)), list(map(len, pre_tokens)))
    packed_keys, counts = np.unique(
        row_ids << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    return encoded.dictionary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
