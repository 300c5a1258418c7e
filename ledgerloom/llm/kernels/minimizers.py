"""Minimizers (Roberts et al., 2004): per-window keys that adjacent windows tend to share."""

import numpy as np

from ledgerloom.kernels.arrays import start_offsets
from ledgerloom.llm.kernels.batches import positions_in_lists

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _substring_hashes(data: bytes, length: int, seed: int) -> np.ndarray:
    """Hash the `length` bytes at every position by repeatedly doubling the hashed span."""
    span = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    hashes = _mix_hashes(hashes + np.uint64(seed + 1))
    while span < length:
        step = min(span, length - span)
        hashes = _mix_hashes(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        span = span + step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def minimizer_runs(
    texts: list[bytes], window: int, anchor: int, longest: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split each text's windows into runs that share a minimizer (minimum `anchor`-byte hash).

    Returns each run's text index, first window offset, window count and minimizer. Every text must
    be at least one window long. Identical windows have the same minimizer, and a run that could
    contain duplicate windows is split in two, so if no other run shares a run's minimizer, all of
    its windows are unique.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = start_offsets(lengths)
    window_ends = text_starts + lengths - window + 1
    hashes = _substring_hashes(b"".join(texts), anchor, seed)
    minimizers = _sliding_minimum(hashes, window - anchor + 1)

    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[text_starts] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, sizes = boundaries[:-1], np.diff(boundaries)
    # A minimizer repeats if it slides out of the window but the next window has the same value.
    has_repeat = np.logical_or.reduceat(
        (hashes[: len(minimizers)] == minimizers) & ~is_boundary[1:], starts
    )
    text_idx = np.searchsorted(text_starts, starts, side="right") - 1

    n_parts = np.maximum(-(-sizes // longest), 1 + has_repeat) * (
        starts < window_ends[text_idx]
    )
    part_idx = positions_in_lists(n_parts)
    starts, sizes, text_idx, n_parts = (
        np.repeat(x, n_parts) for x in (starts, sizes, text_idx, n_parts)
    )
    part_starts = starts + sizes * part_idx // n_parts
    part_ends = starts + sizes * (part_idx + 1) // n_parts
    return (
        text_idx,
        part_starts - text_starts[text_idx],
        part_ends - part_starts,
        minimizers[starts],
    )
