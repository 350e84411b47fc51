"""Tokenize batches of texts into 64-bit word hashes without creating a Python object per word."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hangarcast.llm.batches import concat_bytes, sizes_to_offsets, concat_ranges

# Byte translation tables. Any byte mapped to a space is a word delimiter.
_WHITE_SPACE = string.whitespace.encode()
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_DIGITS = string.digits.encode()
_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ASCII_LOWER_CASE = bytes.maketrans(
    _UPPER + _WHITE_SPACE, _LOWER + b" " * len(_WHITE_SPACE)
)
_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    _NON_ALPHANUMERIC, b" " * len(_NON_ALPHANUMERIC)
)
_CHARACTER_CLASSES = bytes.maketrans(
    _UPPER + _LOWER + bytes(range(128, 256)) + _DIGITS + _WHITE_SPACE,
    b"A" * 26 + b"a" * (26 + 128) + b"0" * 10 + b" " * len(_WHITE_SPACE),
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Tokens(NamedTuple):
    """Token hashes in text order, each with the row index of its text in the batch."""

    rows: np.ndarray
    hashes: np.ndarray

    def ngrams(self, size: int) -> "Tokens":
        """Return the hashed n-grams of `size` tokens, excluding those that cross a text boundary."""
        count = max(len(self.rows) - size + 1, 0)
        ngram_hashes = self.hashes[:count]
        for offset in range(1, size):
            ngram_hashes = (
                ngram_hashes * _GOLDEN_RATIO + self.hashes[offset : offset + count]
            )
        same_row = self.rows[:count] == self.rows[size - 1 :]
        return Tokens(self.rows[:count][same_row], mix64(ngram_hashes[same_row]))

    def repeats(self) -> "Tokens":
        """Return a fixed marker token for every token that equals the previous one in the same text."""
        rows = self.rows[1:][
            (self.hashes[1:] == self.hashes[:-1]) & (self.rows[1:] == self.rows[:-1])
        ]
        return Tokens(rows, np.full(len(rows), _GOLDEN_RATIO))


class WordSpans(NamedTuple):
    """Word offsets and lengths in the translated byte buffer of a batch."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def tokens(self) -> Tokens:
        """Hash each word, processing eight bytes at a time."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        block_counts = (self.lengths + 7) >> 3
        block_offsets = concat_ranges(0, block_counts) << 3
        remaining = np.repeat(self.lengths, block_counts) - block_offsets
        values = (
            windows[np.repeat(self.starts, block_counts) + block_offsets]
            & _PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        block_hashes = mix64(values + remaining.view(np.uint64) * _GOLDEN_RATIO)
        return Tokens(
            self.rows,
            np.add.reduceat(block_hashes, sizes_to_offsets(block_counts)[:-1]),
        )

    def stems(self, length: int) -> Tokens:
        """Hash the `length`-byte prefix of each longer word, inverting the bits to distinguish it from a whole word."""
        indices = np.flatnonzero(self.lengths > length)
        rows, hashes = WordSpans(
            self.data,
            self.rows[indices],
            self.starts[indices],
            np.full(len(indices), length),
        ).tokens()
        return Tokens(rows, ~hashes)


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _split_words(texts, _ASCII_LOWER_CASE)


def split_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercased runs of Unicode letters and digits."""
    return _split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "),
        _NON_ALPHANUMERIC_TO_SPACE,
    )


def word_shapes(texts: pa.Array) -> Tokens:
    """Hash each whitespace-delimited word's first and last character class: `Aa` for "Rain", `A!` for "NOW!!"."""
    data, rows, starts, lengths = _split_words(texts, _CHARACTER_CLASSES)
    return Tokens(
        rows, mix64(data[starts].astype(np.uint64) << 8 | data[starts + lengths - 1])
    )


def _split_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    raw, offsets = concat_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    # Padding terminates the last word and keeps eight-byte reads from any offset in it within bounds.
    data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "))) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return WordSpans(data, rows, starts, ends - starts)


class SparseRows(NamedTuple):
    """A sparse matrix in COO format with `height` rows and entries sorted by row and column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return the start offset of each row, followed by the total number of entries."""
        return np.searchsorted(self.rows, np.arange(self.height + 1))

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        return np.bincount(self.rows, self.values, self.height)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def hashed_counts(
    num_rows: int, token_streams: Iterable[Tokens], bits: int
) -> SparseRows:
    """Count token occurrences in each of `num_rows` texts, using feature hashing into 2 ** `bits` columns."""
    keys = np.concatenate(
        [
            rows << bits | (hashes >> (64 - bits)).view(np.int64)
            for rows, hashes in token_streams
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return SparseRows(num_rows, keys >> bits, keys & (2**bits - 1), counts)
