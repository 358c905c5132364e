"""Run vectorized text processing in Spark tasks, in size-bounded slices of each Arrow batch."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tastemill.llm.frames import or_empty

# Approximate slice size in bytes, which may be exceeded by one text. Each row adds a fixed
# overhead, which also caps the number of rows per slice.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 512

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Text data fills the default 64 MB batch, and each task holds several copies of it off-heap.
    The setting is left in place because plans are evaluated lazily. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_unused_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses Python workers, and their allocators retain freed memory. Without this call, one
    task's peak usage counts against the executor's memory limit in all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(or_empty(text))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a text column. It must return one `return_type` value per text."""

    @arrow_udf(return_type)
    def map_slices_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slices(texts, slice_bytes)]
        )

    prefer_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return map_slices_udf.asNondeterministic()(sanitize_text(text))


def row_weights(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus the per-row overhead, for sizing slices."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts into slices of bounded size."""
    return equal_stretches(lengths_to_offsets(row_weights(texts))[:-1] // slice_bytes)


def equal_stretches(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pad_texts(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides, so that words never span adjacent texts."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(space, texts, space, separator)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view of a non-null string or binary array, and the value offsets into it."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at the given element offsets into Arrow binary values."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
