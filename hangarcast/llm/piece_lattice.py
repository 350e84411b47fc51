"""Segment text by relaxing the edges of a lattice of matching pieces in order of end position.

Both model types compute `backpointers`, the last piece in the encoding of each prefix. A position with
no incoming edge stays `NO_PIECE`, and encoding restarts after it.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

NO_PIECE = -1

_MAX_CACHED_PAIRS = 500_000


class UnigramLattice:
    """Viterbi search for a unigram model: selects the path with the highest total score."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]) -> None:
        self.widths = [len(piece.encode()) for piece in pieces]
        self.scores = scores

    def relax(self, edges: Iterable[tuple[int, int]], length: int) -> list[int]:
        """Compute the backpointers for a text of `length` bytes from its (end, piece) edges."""
        backpointers = [NO_PIECE] * (length + 1)
        best_scores = [0.0] * (length + 1)
        for end, piece in edges:
            path_score = best_scores[end - self.widths[piece]] + self.scores[piece]
            if backpointers[end] == NO_PIECE or path_score > best_scores[end]:
                backpointers[end], best_scores[end] = piece, path_score
        return backpointers


class BpeLattice:
    """Lattice search for a BPE model: selects the unique path whose adjacent pieces are all compatible.

    Two pieces are compatible if merging their concatenated characters, highest score first, yields those same
    two pieces. A path of compatible pieces equals the BPE encoding of the whole text (Berglund and van der Merwe,
    "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]) -> None:
        self.pieces = pieces
        self.widths = [len(piece.encode()) for piece in pieces]
        self.scores = dict(zip(pieces, scores, strict=True))
        self.histories: dict[int, list[tuple[str, str, float]]] = {}
        self.fitting: dict[int, bool] = {}

    def relax(self, edges: Iterable[tuple[int, int]], length: int) -> list[int]:
        """Compute the backpointers for a text of `length` bytes from its (end, piece) edges."""
        if len(self.fitting) > _MAX_CACHED_PAIRS:
            self.fitting.clear()
        backpointers = [NO_PIECE] * (length + 1)
        resolved_end = 0
        widths = self.widths
        pair_cache = self.fitting
        vocab_size = len(self.pieces)
        for end, piece in edges:
            if end != resolved_end:
                prev_piece = backpointers[end - widths[piece]]
                if (
                    is_compatible := pair_cache.get(
                        pair_key := prev_piece * vocab_size + piece
                    )
                ) is None:
                    is_compatible = pair_cache[pair_key] = self._fit(prev_piece, piece)
                if is_compatible:
                    backpointers[end], resolved_end = piece, end
        return backpointers

    def _fit(self, prev_piece: int, piece: int) -> bool:
        """Check compatibility by replaying both pieces' merges in score order; no cross-boundary merge may win."""
        right = self._history(piece)
        if right[-1][0] != self.pieces[piece]:
            return False
        if prev_piece == NO_PIECE:
            return True
        left = self._history(prev_piece)
        left_step = 0
        right_step = 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left[left_step],
                right[right_step],
            )
            boundary_score = self.scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_step += 1
            elif left_score > -math.inf:
                left_step += 1
            else:
                return True

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        if piece not in self.histories:
            self.histories[piece] = _trace_merges(self.pieces[piece], self.scores)
        return self.histories[piece]


def _trace_merges(
    text: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Return (first symbol, last symbol, next merge score) for each BPE merge step of `text`."""
    symbols, steps = list(text), []
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        steps.append(
            (symbols[0], symbols[-1], best_score := max(pair_scores, default=-math.inf))
        )
        if best_score == -math.inf:
            return steps
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
