"""Top-k integer inner product search within score bands, using bit codes to prune candidates."""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.kernels.batches import positions_in_lists
from ledgerloom.llm.kernels.bit_codes import Codes, estimate_scores

# Number of top estimates to score first, per requested row, to tighten the pruning threshold.
_TRIALS = 8
_VALUES_PER_BATCH = 2**19


class Hits(NamedTuple):
    """Parallel arrays of the query index, band index, row index and score of each hit."""

    query: np.ndarray
    band: np.ndarray
    row: np.ndarray
    score: np.ndarray


def exact_scores(
    queries: np.ndarray, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the integer inner product for each (`query_idx`, `row_idx`) pair."""
    scores = np.empty(len(query_idx), np.int64)
    chunk_size = max(1, _VALUES_PER_BATCH // vectors.shape[1])
    for start in range(0, len(query_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i", queries[query_idx[chunk]], vectors[row_idx[chunk]]
        )
    return scores


def top_k_in_bands(
    queries: np.ndarray,
    bands: np.ndarray,
    vectors: np.ndarray,
    codes: Codes,
    is_allowed: np.ndarray,
    count: int,
) -> Hits:
    """Return the top `count` allowed rows per query and band, breaking ties by lowest row index.

    `bands[query, band]` holds the inclusive score bounds, and `is_allowed[query, row]` is a mask.
    """
    estimates, errors = estimate_scores(queries, codes)
    lower_bounds = bands[:, :, 0]
    upper_bounds = bands[:, :, 1]
    n_trials = _TRIALS * count
    if len(vectors) > n_trials:
        is_eligible = is_allowed & (
            estimates <= upper_bounds.min(axis=1, keepdims=True)
        )
        trial_rows = np.argpartition(
            np.where(is_eligible, -estimates, np.inf), n_trials
        )[:, :n_trials]
        trial_queries = np.arange(len(queries)).repeat(n_trials)
        scores = exact_scores(
            queries, vectors, trial_queries, trial_rows.ravel()
        ).reshape(-1, 1, n_trials)
        is_valid = np.take_along_axis(is_allowed, trial_rows, 1)[:, None] & (
            scores <= upper_bounds[:, :, None]
        )
        kth_scores = np.sort(np.where(is_valid, scores, lower_bounds[:, :, None]))[
            :, :, -count
        ]
        lower_bounds = np.maximum(lower_bounds, kth_scores)

    is_candidate = is_allowed & (
        estimates + errors >= lower_bounds.min(axis=1, keepdims=True)
    )
    query_idx, row_idx = np.nonzero(
        is_candidate & (estimates - errors <= upper_bounds.max(axis=1, keepdims=True))
    )
    scores = exact_scores(queries, vectors, query_idx, row_idx)[:, None]
    hit_idx, band_idx = np.nonzero(
        (lower_bounds[query_idx] <= scores) & (scores <= upper_bounds[query_idx])
    )
    hits = Hits(query_idx[hit_idx], band_idx, row_idx[hit_idx], scores[hit_idx, 0])

    group_ids = hits.query * bands.shape[1] + band_idx
    top_idx = np.lexsort([hits.row, -hits.score, group_ids])[
        positions_in_lists(np.bincount(group_ids)) < count
    ]
    return Hits(*(field[top_idx] for field in hits))
