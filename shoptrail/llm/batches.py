"""Helpers for processing the byte buffers of Arrow string columns on executors with bounded memory."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoptrail.functions.kernels import Batches

# Kernels allocate several arrays with one element per text byte, so they process slices much smaller than a batch.
SLICE_BYTES = 2 << 20

# Limit the Arrow batch size so that neither the JVM nor the Python worker buffers much more than one slice.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 7 // 4)
}


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a flat array, split at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounded_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` index ranges spanning at most ``max_size``. An oversized value gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def split_text_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches to at most ``max_bytes`` of ``text`` each. An oversized text gets its own batch, untruncated."""
    for batch in batches:
        if batch.num_rows:
            for start, end in bounded_ranges(
                to_byte_buffer(batch["text"])[1], max_bytes
            ):
                yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
