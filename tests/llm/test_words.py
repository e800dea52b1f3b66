"""Tests that word and n-gram hashing matches the equivalent string operations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from topicweave.llm.minmax_hashing import build_shingle_sets
from topicweave.llm.words import hash_words, tokenise_alphanumeric, iter_text_slices

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "\x00",
    "abcdefgh",
    " ",
    "\n",
    "\x1f",
    "\N{NO-BREAK SPACE}",
]
TEXTS = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=6), st.integers(1, 4))
def test_shingle_intersection_sizes_match_string_ngrams(texts, n):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    actual = [set(hashes) for hashes in build_shingle_sets(sliced, n).split()]
    expected = [
        {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    sizes = [
        [len(left & right) for left in sets for right in sets]
        for sets in (actual, expected)
    ]
    assert sizes[0] == sizes[1]


def test_tokenise_alphanumeric_ignores_unicode_case_and_punctuation():
    texts = pa.array(["«Été»—it’s\N{NO-BREAK SPACE}2!", "été it s 2", "ete it s 2"])
    raw, normalised, unaccented = (
        hashes.tolist() for hashes in hash_words(tokenise_alphanumeric(texts)).split()
    )
    assert raw == normalised != unaccented


def test_slices_cover_all_texts_within_size_limit():
    texts = pa.array([None, "x" * 3_000_000, *["y" * 400_000] * 6, *[""] * 2000])
    slices = list(iter_text_slices(texts))
    assert [n for text_slice in slices for n in range(len(texts))[text_slice]] == list(
        range(len(texts))
    )
    assert all(texts[text_slice][1:].nbytes < 1_100_000 for text_slice in slices)
