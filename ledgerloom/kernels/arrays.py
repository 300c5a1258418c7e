"""Conversions between Arrow list columns and flat numpy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and the length of each list."""
    values = pc.list_flatten(lists)
    lengths = pc.list_value_length(lists)
    return values.to_numpy(zero_copy_only=False), lengths.to_numpy().astype(np.int64)


def unflatten(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths; the inverse of `flatten`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array."""
    return np.cumsum(lengths) - lengths


def split(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Split the flat array into one view per list."""
    return [
        values[start : start + length]
        for start, length in zip(start_offsets(lengths), lengths)
    ]


def distinct_rows(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows in first-seen order and each input row's index into them."""
    index_by_row: dict[bytes, int] = {}
    # Adding zero normalizes -0.0 to 0.0, so that equal rows have identical bytes.
    inverse = np.array(
        [
            index_by_row.setdefault(row.tobytes(), len(index_by_row))
            for row in points + 0.0
        ]
    )
    return points[np.unique(inverse, return_index=True)[1]], inverse
