"""Tokenise Arrow text batches and compute 64-bit word and n-gram hashes as NumPy arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One variable-length row per text: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def positions(self) -> np.ndarray:
        """Return each value's index within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes())

    def split(self) -> list[np.ndarray]:
        """Return the rows as a list of arrays."""
        return [
            self.values[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]


class WordSpans(NamedTuple):
    """Words as byte ranges of `data`. The words of text `i` start at index `bounds[i]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about 1 MB of whole texts to bound memory usage."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = np.searchsorted(ends, ends[start] + _SLICE_BYTES, "right")
        stop = min(int(stop), start + _SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def tokenise_whitespace(texts: pa.Array) -> WordSpans:
    """Return word spans delimited by ASCII whitespace. Null texts have no words."""
    return _find_words(texts, _NOT_SPACE)


def tokenise_alphanumeric(texts: pa.Array) -> WordSpans:
    """Lowercase the texts and return the spans of consecutive Unicode letters and digits."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return _find_words(normalised, _ALPHANUMERIC)


def _find_words(texts: pa.Array, word_byte_table: np.ndarray) -> WordSpans:
    """Find maximal runs of word bytes, as defined by a 256-entry boolean lookup table."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_word_byte = word_byte_table.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: WordSpans) -> RaggedArray:
    """Hash all bytes of each word in 8-byte chunks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    hashes = mix(uint64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_words = np.flatnonzero(lengths > 8)
    chunk_bounds = sizes_to_bounds((lengths[long_words] - 1) // 8)
    chunk_to_word = RaggedArray(
        np.repeat(long_words, np.diff(chunk_bounds)), chunk_bounds
    )
    chunk_offsets = 8 * (chunk_to_word.positions() + 1)
    chunks = uint64_view[words.starts[chunk_to_word.values] + chunk_offsets]
    chunks &= _LOW_BYTE_MASKS[
        np.minimum(lengths[chunk_to_word.values] - chunk_offsets, 8)
    ]
    hashes[long_words] += np.add.reduceat(
        combine_hashes(chunk_offsets.astype(np.uint64), chunks), chunk_bounds[:-1]
    )
    return RaggedArray(hashes + lengths.astype(np.uint64), words.bounds)


def hash_ngrams(
    word_hashes: RaggedArray, n: int, *, keep_short: bool = False
) -> RaggedArray:
    """Hash each word n-gram. With `keep_short`, a text of 1 to `n - 1` words yields one hash."""
    sizes = word_hashes.sizes()
    remaining = np.repeat(word_hashes.bounds[1:], sizes) - np.arange(
        len(word_hashes.values)
    )
    ngrams = word_hashes.values
    for step in range(1, n):
        ngrams = combine_hashes(
            ngrams, np.roll(word_hashes.values, -step) * (remaining > step)
        )
    is_valid = remaining >= n
    counts = np.maximum(sizes - n + 1, 0)
    if keep_short:
        is_valid[word_hashes.bounds[:-1][sizes > 0]] = True
        counts = np.maximum(counts, sizes > 0)
    return RaggedArray(ngrams[is_valid], sizes_to_bounds(counts))


def distinct(rows: RaggedArray) -> RaggedArray:
    """Deduplicate the values in each row and sort them in ascending order."""
    values = rows.values.copy()
    for row in RaggedArray(values, rows.bounds).split():
        row.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[rows.bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        values[unique_indices], np.searchsorted(unique_indices, rows.bounds)
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to `2 ** bits` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix(first * _HASH_MULTIPLIER + second)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
