"""Count tokens with a tokenizer's native library, using Arrow UDFs that return only the counts.

Long texts are split at boundaries that no token can span, and the parts are encoded in batches of
roughly equal byte size. Memory usage is therefore independent of row count and text length.
"""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column

from hangarcast.llm.batches import BATCH_BYTES, split_into_batches, apply_text_udf

PART_CHARS = 2048

# A single space between two letters or digits.
_WORD_GAP = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_PROBE_TEXT = (
    "One of the 2 cafés in the U.S. is a part of it, as it is in 3 of the 14 others"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    text: Column | str,
    tokenizer_path: str | Path,
    part_chars: int = PART_CHARS,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Count the tokens in the full text, excluding BOS and EOS tokens. Empty or null text gives 0.

    The tokenizer is a sentencepiece `.model` or a tokenizers `.json` file, loaded on the driver and serialised
    with the job. Text is split at the first space between words after every `part_chars` characters. Runs with
    no such space are not split, and nothing is split if the tokenizer's tokens can span a space. Rows are
    counted independently, so duplicate rows and other columns do not affect the result.
    """
    path = Path(tokenizer_path)
    counter = (
        _SentencePieceCounter(path)
        if path.suffix == ".model"
        else _HuggingFaceCounter(path)
    )
    can_split = not counter.spans_gaps and (
        sum(counter.lengths(list(_split_text(_PROBE_TEXT, 1, counter.adds_space))))
        == sum(counter.lengths([_PROBE_TEXT]))
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        parts_by_row = [
            (
                list(_split_text(doc, part_chars, counter.adds_space))
                if can_split
                else [doc]
            )
            for doc in texts.tolist()
        ]
        parts = [part for row_parts in parts_by_row for part in row_parts]
        sizes = pc.binary_length(pa.array(parts, pa.large_string())).to_numpy()
        lengths = [
            length
            for batch in split_into_batches(sizes, batch_bytes)
            for length in counter.lengths(parts[batch])
        ]
        rows = np.repeat(
            np.arange(len(parts_by_row)), [len(row_parts) for row_parts in parts_by_row]
        )
        return pa.array(np.bincount(rows, lengths, len(parts_by_row)).astype(np.int64))

    return apply_text_udf(count_batch, text, "long", batch_bytes)


def _split_text(text: str, part_chars: int, drop_space: bool) -> Iterator[str]:
    start = 0
    while separator := _WORD_GAP.search(text, start + part_chars):
        yield text[start : separator.start()]
        start = separator.end() if drop_space else separator.start()
    yield text[start:]


class _SentencePieceCounter:
    def __init__(self, path: Path) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(
            model_proto=path.read_bytes()
        )
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        self.spans_gaps = any("▁" in piece.lstrip("▁") for piece in pieces)
        # If SentencePiece prepends a space to each part, it replaces the space at the split point.
        self.adds_space = self.processor.normalize("a").startswith("▁")

    def lengths(self, parts: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(parts, num_threads=1)]


class _HuggingFaceCounter:
    adds_space = False

    def __init__(self, path: Path) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Vocabularies encode a space literally, as U+0120 (byte-level BPE), or as U+2581 (metaspace).
        self.spans_gaps = any(
            re.search("[A-Za-z0-9][ Ġ▁]", token) for token in self.tokenizer.get_vocab()
        )

    def lengths(self, parts: list[str]) -> list[int]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            len(encoding)
            for encoding in self.tokenizer.encode_batch_fast(
                parts, add_special_tokens=False
            )
        ]
