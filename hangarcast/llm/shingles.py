"""Compute word shingle sets and their MinHash sketches.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the
shingle size yields a single shingle of all its words, and a text with no words yields none.
Shingles are 64-bit hashes.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hangarcast.llm.batches import (
    to_list_array,
    matrix_to_list_array,
    sizes_to_offsets,
    concat_ranges,
    apply_text_udf,
)
from hangarcast.llm.words import Tokens, mix64, split_on_whitespace

_SKETCH_SCHEMA = (
    "n_shingles long, digest long, second_digest long, signature array<short>"
)


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the distinct shingles of `shingle_size` words as a sorted `array<long>`."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        offsets, shingles = _compute_shingle_sets(texts, shingle_size)
        return to_list_array(offsets, shingles.view(np.int64))

    return apply_text_udf(compute_shingles, text, "array<long>")


def minhash_sketch(text: Column | str, shingle_size: int, num_hashes: int) -> Column:
    """Return a struct of `n_shingles`, two digests that jointly identify the set, and a MinHash `signature`."""
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        offsets, shingles = _compute_shingle_sets(texts, shingle_size)
        counts = np.diff(offsets)
        non_empty = np.flatnonzero(counts)
        starts = offsets[non_empty]
        high_bits = (shingles >> 32).astype(np.uint32)
        digests = np.zeros((2, len(texts)), np.uint64)
        signatures = np.zeros((len(texts), num_hashes), np.uint16)
        digests[:, non_empty] = np.add.reduceat(shingles, starts), np.add.reduceat(
            mix64(shingles), starts
        )
        for position, multiplier in enumerate(multipliers):
            signatures[non_empty, position] = np.minimum.reduceat(
                high_bits * multiplier, starts
            )
        fields = [
            counts,
            *digests.view(np.int64),
            matrix_to_list_array(signatures.view(np.int16)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "digest", "second_digest", "signature"]
        )

    return apply_text_udf(compute_sketches, text, _SKETCH_SCHEMA)


def _compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts).tokens()
    counts = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad short texts to one full shingle; zero represents a missing word.
    padded_counts = np.where(counts > 0, np.maximum(counts, shingle_size), 0)
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[concat_ranges(sizes_to_offsets(padded_counts)[:-1], counts)] = words.hashes
    rows, shingles = Tokens(
        np.repeat(np.arange(len(texts)), padded_counts), padded
    ).ngrams(shingle_size)

    row_indices = np.arange(len(texts) + 1)
    for start, stop in pairwise(np.searchsorted(rows, row_indices).tolist()):
        shingles[start:stop].view(np.int64).sort()
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return np.searchsorted(rows[is_first], row_indices), shingles[is_first]
