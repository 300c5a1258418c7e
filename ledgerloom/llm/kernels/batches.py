"""Helpers for processing an Arrow batch in bounded-size chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.kernels.arrays import unflatten, start_offsets


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized element gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused memory to the OS. An idle worker would hold it for the executor's lifetime."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value. Values must not be null."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[str]]:
    """Yield Python strings in chunks of about `chunk_bytes` bytes. Invalid UTF-8 becomes U+FFFD."""
    for chunk in chunk_slices(byte_lengths(texts), chunk_bytes):
        encoded = texts[chunk].cast(pa.large_binary()).to_pylist()
        yield [text.decode(errors="replace") for text in encoded]
    release_memory()


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its own list, for concatenated lists of these lengths."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length lists to matrix rows. The input must be non-empty and have no nulls."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array. The inverse of `lists_to_matrix`."""
    return unflatten(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
