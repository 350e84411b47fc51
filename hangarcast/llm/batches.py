"""Helpers for Arrow UDFs that process text in batches of roughly equal byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from hangarcast.llm.frames import sanitize_text

BATCH_BYTES = 512 * 1024

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 * 1024 * 1024


def limit_arrow_batches(spark: SparkSession) -> None:
    """From now on, let the session hand rows to Python in small batches, unless it is configured otherwise.

    By default a batch has up to 64 MB, of which every task holds several copies outside the heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def apply_text_udf(
    func: Callable[..., pa.Array],
    text_col: Column | str,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
    beside: Sequence[Column] = (),
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, treating null text as empty.

    `func` takes an array of texts, plus one array per column in `beside`, and returns one value per text. Results
    are yielded per batch, so memory usage scales with `batch_bytes` or the longest text, not Spark's batch size.
    """

    def process_batches(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(pa.StructArray.flatten, input_batches):
            for batch_slice in split_into_batches(
                pc.binary_length(columns[0]).to_numpy(), batch_bytes
            ):
                yield func(*(column[batch_slice] for column in columns))
        # Python workers are reused, so release this task's buffers before the worker goes idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return arrow_udf(process_batches, return_type)(
        struct(sanitize_text(text_col), *beside)
    )


def split_into_batches(sizes: np.ndarray, batch_size: int) -> list[slice]:
    """Return contiguous slices whose item sizes sum to roughly `batch_size`. Items are never split."""
    starts = sizes_to_offsets(sizes + 1)[:-1]
    boundaries = np.flatnonzero(np.diff(starts // batch_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    _, offset_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an Arrow array of lists of length `width` to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)
