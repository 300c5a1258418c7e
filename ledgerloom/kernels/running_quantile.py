"""Exact quantiles over an expanding window."""

import heapq
from collections.abc import Iterator

import numpy as np

from ledgerloom.kernels.arrays import split


def _iter_running_quantiles(series: list[float], probability: float) -> Iterator[float]:
    # `max_heap` holds the values up to the quantile's lower rank (negated); `min_heap` the rest.
    max_heap: list[float] = []
    min_heap: list[float] = []
    quantile = np.nan
    for max_rank, value in enumerate(series):
        yield quantile
        lower_rank, fraction = divmod(probability * max_rank, 1)
        if len(max_heap) <= lower_rank:
            heapq.heappush(max_heap, -heapq.heappushpop(min_heap, value))
        else:
            heapq.heappush(min_heap, -heapq.heappushpop(max_heap, -value))
        quantile = -max_heap[0] + (
            (min_heap[0] + max_heap[0]) * fraction if fraction else 0.0
        )


def expanding_quantiles(
    values: np.ndarray, lengths: np.ndarray, probability: float
) -> np.ndarray:
    """Return the interpolated quantile of each value's predecessors in its series (NaN if none)."""
    quantiles = (
        q
        for series in split(values, lengths)
        for q in _iter_running_quantiles(series.tolist(), probability)
    )
    return np.fromiter(quantiles, dtype=float, count=len(values))
