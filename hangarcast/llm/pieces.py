"""SentencePiece encoding and decoding by suffix-array matching.

Each batch of texts is split at boundaries that no piece can span. The distinct segments are concatenated
and indexed in a suffix array. A binary search for each piece yields the lattice edges, which are sorted
by position and relaxed. The sentencepiece library is only used to load the model and normalise the texts.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hangarcast.llm.batches import (
    split_into_batches,
    concat_bytes,
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
)
from hangarcast.llm.piece_lattice import NO_PIECE, BpeLattice, UnigramLattice
from hangarcast.llm.suffix_array import Patterns

# Larger batches contain more duplicate segments, which only need to be encoded once.
BATCH_BYTES = 8 * 1024 * 1024

_PART_BYTES = 256 * 1024
_INDEX_BYTES = 128 * 1024
# Segment length is unbounded (e.g. a run of spaces), so cap the number of bytes indexed at a time.
_WINDOW_BYTES = 2 * _INDEX_BYTES
_DECODE_BATCH_IDS = 256 * 1024
# This byte never occurs in valid UTF-8, so no piece can contain it.
_SEGMENT_END_BYTE = 0xFF


class PieceCodec:
    """A codec for a BPE or unigram `.model` file without user-defined pieces, read on the driver and sent to executors.

    Encoding and decoding are row-wise, so duplicate rows and other columns don't affect the result.
    """

    def __init__(self, model_path: str | Path) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )

    def encode(
        self, text: Column | str = "text", batch_bytes: int = BATCH_BYTES
    ) -> Column:
        """Encode the full text as `array<int>` token ids, without BOS or EOS. Empty or null text gives an empty array.

        Score ties go to the leftmost merge (BPE) or to the path with the longer last piece (unigram).
        """
        return apply_text_udf(
            _Encoder(self._processor), text, "array<int>", batch_bytes
        )

    def encode_verified(
        self, text: Column | str = "text", batch_bytes: int = BATCH_BYTES
    ) -> Column:
        """Return a struct of the `ids` from `encode` and a `round_trip` flag, true if decoding restores the text."""
        encoder = _Encoder(self._processor)
        decoder = _Decoder(self._processor)

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, pc.equal(decoder(ids), texts)], ["ids", "round_trip"]
            )

        return apply_text_udf(
            encode_and_verify, text, "ids array<int>, round_trip boolean", batch_bytes
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. An empty or null array gives an empty string.

        Control ids are skipped, null or out-of-vocabulary ids are treated as unknown, and invalid UTF-8
        becomes U+FFFD. With byte fallback, any normalised text round-trips, except that
        SentencePiece's whitespace marker, U+2581, decodes to a space.
        """
        decoder = _Decoder(self._processor)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return decoder(id_lists)

        return arrow_udf(decode_batch, "string")(ids)


class _Encoder:
    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            i
            for i in range(processor.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        pieces_by_id = {
            i: processor.id_to_piece(i).replace("▁", " ") for i in regular_ids
        }
        # Index pieces longest first, which is the order in which edges are tried at each position.
        regular_ids.sort(key=lambda i: -len(pieces_by_id[i].encode()))
        pieces = [pieces_by_id[i] for i in regular_ids]
        lattice_cls = UnigramLattice if _is_unigram(processor) else BpeLattice
        self.processor = processor
        self.ids = np.array(regular_ids, np.int32)
        self.lattice = lattice_cls(
            pieces, [processor.get_score(i) for i in regular_ids]
        )
        self.patterns = Patterns([piece.encode() for piece in pieces])
        # Without byte fallback, every byte maps to the unknown id.
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.is_cut = np.ones(2**16, bool)
        self.is_cut[
            _byte_pairs(
                bytes([_SEGMENT_END_BYTE]).join(piece.encode() for piece in pieces)
            )
        ] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        parts = split_into_batches(pc.binary_length(texts).to_numpy(), _PART_BYTES)
        chunks, segment_offsets = zip(
            *(self._stretches(texts[part]) for part in parts), strict=True
        )
        unique_segments = pa.chunked_array(chunks).unique()
        batches = split_into_batches(
            pc.binary_length(unique_segments).to_numpy(), _INDEX_BYTES
        )
        encodings = pa.concat_arrays(
            [self._encode(unique_segments[batch]) for batch in batches]
        )

        indices = pc.index_in(pa.chunked_array(chunks), unique_segments)
        results = []
        for offsets in segment_offsets:
            encoded = encodings.take(indices[: offsets[-1]].combine_chunks())
            indices = indices[offsets[-1] :]
            results.append(
                self._with_single_unknowns(
                    encoded.offsets.to_numpy()[offsets], encoded.values.to_numpy()
                )
            )
        return pa.concat_arrays(results)

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split texts at byte pairs found in no piece. Return the segments and per-text offsets."""
        normalised = [
            self.processor.normalize(text).replace("▁", " ") for text in texts.tolist()
        ]
        data, text_offsets = concat_bytes(pa.array(normalised, pa.large_string()))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self.is_cut[_byte_pairs(data)]
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, buffers
        ), np.searchsorted(starts, text_offsets)

    def _encode(self, segments: pa.Array) -> pa.Array:
        data, offsets = concat_bytes(segments)
        text = np.insert(np.frombuffer(data, np.uint8), offsets[1:], _SEGMENT_END_BYTE)
        windows = (
            self._edges(text, start) for start in range(0, len(text), _WINDOW_BYTES)
        )
        backpointers = self.lattice.relax(chain.from_iterable(windows), len(text))

        # Backtrack one byte at a time wherever no piece matches.
        widths, ends, end = [*self.lattice.widths, 1], [], len(text)
        while end:
            ends.append(end)
            end -= widths[backpointers[end]]
        ends.reverse()
        path = np.array([backpointers[end] for end in ends], np.int64)
        last_bytes = text[np.array(ends, np.int64) - 1]
        ids = np.where(path == NO_PIECE, self.byte_ids[last_bytes], self.ids[path])
        separators = np.flatnonzero(last_bytes == _SEGMENT_END_BYTE)
        return to_list_array(
            np.append(0, separators - np.arange(len(separators))),
            np.delete(ids, separators),
        )

    def _edges(self, text: np.ndarray, start: int) -> Iterator[tuple[int, int]]:
        """Return the sorted (end, piece) edges ending in the window at `start`. Edges may begin before the window."""
        search_start = max(start - self.patterns.width, 0)
        starts, pieces = self.patterns.occurrences(
            text[search_start : start + _WINDOW_BYTES].tobytes()
        )
        edges = np.sort(
            (search_start + starts + np.array(self.lattice.widths)[pieces]) << 32
            | pieces
        )
        edges = edges[np.searchsorted(edges, (start + 1) << 32) :]
        return zip(memoryview(edges >> 32), memoryview(edges & 0xFFFFFFFF), strict=True)

    def _with_single_unknowns(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        unk_positions = np.flatnonzero(ids == self.processor.unk_id())
        duplicates = np.setdiff1d(
            unk_positions[1:][np.diff(unk_positions) == 1], offsets
        )
        return to_list_array(
            offsets - np.searchsorted(duplicates, offsets), np.delete(ids, duplicates)
        )


class _Decoder:
    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        def id_to_bytes(piece_id: int) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            is_special = processor.is_control(piece_id) or processor.is_unknown(
                piece_id
            )
            return (
                processor.decode([piece_id]) if is_special else piece.replace("▁", " ")
            ).encode()

        self.surfaces = pa.array(
            [id_to_bytes(i) for i in range(processor.get_piece_size())],
            pa.large_binary(),
        )
        self.unknown = processor.unk_id()
        self.added_prefix = b" " if processor.normalize("a").startswith("▁") else b""

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                self._decode(id_lists[batch], sizes[batch])
                for batch in split_into_batches(sizes, _DECODE_BATCH_IDS)
            ]
        )

    def _decode(self, id_lists: pa.Array, sizes: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        data, piece_offsets = concat_bytes(self.surfaces.take(ids))
        offsets = piece_offsets[sizes_to_offsets(sizes)].tolist()
        texts = (
            data[start:end]
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        )
        return pa.array(
            [
                text.removeprefix(self.added_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )


def _byte_pairs(data: bytes) -> np.ndarray:
    return np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))


def _is_unigram(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support, as the library doesn't expose the model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
