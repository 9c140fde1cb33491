"""Helpers for processing Arrow string arrays within a task in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from staymix.llm.documents import sanitized_text

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def slice_by_size(
    rows: Rows, sizes: pa.Array, max_size: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split ``rows`` into slices whose ``sizes`` total at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes.to_numpy() + 1)
    start = 0
    while start < len(rows):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield rows.slice(start, end - start)
        start = end


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Each batch is copied several times, off-heap and in Python, and the default size allows 10,000 long texts.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, in slices of whole texts to limit memory usage."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(
                func, slice_by_size(texts, pc.binary_length(texts), slice_bytes)
            )
            # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    return arrow_udf(process_batches, return_type)(sanitized_text())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently, so rounding errors do not carry across segments. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def wrap_with_markers(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Return each text as bytes, wrapped in ``prefix`` and ``suffix``."""
    prefix, suffix, separator = (
        pa.scalar(marker, pa.large_binary()) for marker in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )


def byte_membership_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ``separators``, returning a flat array of non-empty words and each text's offsets into it."""
    data, text_offsets = flatten_bytes(texts)
    in_word = ~byte_membership_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return unflatten_bytes(
        data[in_word], lengths_to_offsets(ends - starts + 1)
    ), np.searchsorted(starts, text_offsets)


def as_list(values: pa.Array) -> list:
    """Convert a string array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
