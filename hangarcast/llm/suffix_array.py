"""Find all occurrences of many short patterns in a text by binary search over its suffix array."""

from collections.abc import Sequence

import numpy as np

from hangarcast.llm.batches import concat_ranges


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of the text's suffixes, sorted by at least their first `depth` bytes.

    Each iteration packs as many of the previous ranks as fit into one 64-bit key, multiplying the sorted depth.
    """
    byte_ranks = np.cumsum(
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) > 0
    )
    ranks = byte_ranks[np.frombuffer(text, np.uint8)]
    sorted_depth = 1
    while True:
        bits = int(ranks.max(initial=1)).bit_length()
        keys = np.zeros(len(text), np.int64)
        for shift in range(0, sorted_depth * (63 // bits), sorted_depth):
            keys <<= bits
            keys[: max(len(text) - shift, 0)] |= ranks[shift:]
        order = np.argsort(keys)
        sorted_depth = sorted_depth * (63 // bits)
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0)


class Patterns:
    """Patterns prepared for multi-pattern search. Each must be non-empty UTF-8 with no NUL bytes."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        self.width = max(map(len, patterns))
        # Matching suffixes sort between the pattern itself and the pattern padded with 0xFF.
        self.least = np.array(patterns, f"S{self.width}")
        self.greatest = np.array(
            [pattern.ljust(self.width, b"\xff") for pattern in patterns]
        )

    def occurrences(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match."""
        suffixes = build_suffix_array(text, self.width)
        prefixes = np.ndarray(
            len(text), self.least.dtype, text + bytes(self.width), strides=(1,)
        )[suffixes]
        range_starts = np.searchsorted(prefixes, self.least)
        counts = np.searchsorted(prefixes, self.greatest, "right") - range_starts
        return suffixes[concat_ranges(range_starts, counts)], np.repeat(
            np.arange(len(counts)), counts
        )
