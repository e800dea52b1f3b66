"""Tests for token counts against full-text encoding with the reference tokenizer."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.compare import assert_same_rows, collect_row_counts
from tests.llm.corpus import documents, generate_edge_case_texts
from topicweave.llm.queries import TOKENIZER_NAME
from topicweave.llm.token_counts import count_tokens, pre_tokenizer

TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|endof",
        "'s",
        "'ll",
        "'S",
        "''",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
    ),
    *(
        "word",
        " the",
        "É",
        "42",
        "½",
        "...",
        "\x00",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "漢",
    ),
    *("\N{GRINNING FACE}", "e\N{COMBINING ACUTE ACCENT}", "\N{EM SPACE}", "\U000323b0"),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.mark.parametrize("max_broadcast", [0, 20, 300_000])
def test_token_counts_are_exact_for_every_join_strategy(
    spark, tokenizer_file, max_broadcast
):
    rng = random.Random(0)
    # Randomly combine fragments that exercise pre-tokenization edge cases.
    texts = generate_edge_case_texts() + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(2000)
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "none either"),
        (4, "one"),
        (4, "other"),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    )
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_file, max_broadcast=max_broadcast
    )
    assert_same_rows(collect_row_counts(counts_df), expected)


def test_pre_tokenizer_matches_byte_level_reference(tokenizer_file):
    pre_tokenize = pre_tokenizer(tokenizer_file.read_text())
    reference = ByteLevel(add_prefix_space=False)
    for character in map(chr, range(0x3100)):
        text = character.join(["a", "1", "!", "\t", ""])
        assert pre_tokenize(text) == [
            text[slice(*span)] for _, span in reference.pre_tokenize_str(text)
        ]


def test_rejects_tokenizer_that_modifies_input(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        pre_tokenizer(tokenizer_file.with_name("word_bpe_49k.json").read_text())
