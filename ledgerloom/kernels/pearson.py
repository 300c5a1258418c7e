"""Vectorized Pearson correlations and their p-values."""

import numpy as np


def _normalize_rows(series: np.ndarray, weights: np.ndarray) -> np.ndarray:
    centred = (series - (series @ weights / weights.sum())[:, None]) * np.sqrt(weights)
    norms = np.sqrt(np.einsum("ij,ij->i", centred, centred))
    return centred / np.where(np.ptp(series, axis=1) > 0, norms, np.nan)[:, None]


def lagged_correlations(
    series: np.ndarray, day_to_column: np.ndarray, lag: int
) -> np.ndarray:
    """Return a matrix whose entry (a, b) correlates series a with series b `lag` days later.

    An entry is NaN if either series is constant. `series` has one row per series, and several days
    may map to the same column. Each distinct (earlier, later) column pair is processed once and
    weighted by its count, so long runs of empty days add no cost.
    """
    n_columns = series.shape[1]
    pair_keys = (
        day_to_column[: len(day_to_column) - lag] * n_columns + day_to_column[lag:]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    earlier, later = (
        _normalize_rows(series[:, idx], counts)
        for idx in np.divmod(pair_keys, n_columns)
    )
    return np.clip(earlier @ later.T, -1, 1)


def p_values(r: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the two-sided p-value of each correlation `r` with sample size `n` (n >= 3).

    For integer degrees of freedom, Student's t distribution has a finite series in 1 - r^2
    (Abramowitz and Stegun, 26.7.3 and 26.7.4). Horner's rule evaluates it from the last term, so
    longer series enter the loop earlier.
    """
    order = np.argsort(-n)
    abs_r = np.abs(r[order])
    n_terms, is_odd = np.divmod(n[order] - 2, 2)
    unexplained_variance = 1 - abs_r**2
    series_sum = np.zeros(len(r))
    term_indices = np.arange(n_terms.max(initial=0), 0, -1)
    for term, n_active in zip(
        term_indices, np.searchsorted(-n_terms, -term_indices, side="right")
    ):
        ratio = unexplained_variance[:n_active] * (
            1 - 1 / (2 * term + is_odd[:n_active])
        )
        series_sum[:n_active] = 1 + series_sum[:n_active] * ratio

    odd_dof_prob = (
        2
        / np.pi
        * (np.arcsin(abs_r) + abs_r * np.sqrt(unexplained_variance) * series_sum)
    )
    p = np.empty(len(r))
    p[order] = np.maximum(1 - np.where(is_odd, odd_dof_prob, abs_r * series_sum), 0)
    return p
