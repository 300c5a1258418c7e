"""Maximum-likelihood fit of a generalized Pareto distribution using the profile likelihood.

With t = shape / scale, the optimal shape is the mean of log(1 + t * x), which reduces the fit to a
search over t (Grimshaw, 1993). The profile can have several local maxima, so every one found by the
grid search is refined.
"""

import numpy as np

GRID_STEP = 0.125
ZOOMS, POINTS_PER_ZOOM = 5, 17
CELLS_PER_BATCH = 2**20


def _profile_likelihood(
    log1p_t: np.ndarray, excesses: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return rows of mean log-likelihood, shape and scale for each t = exp(log1p_t) - 1."""
    t = np.expm1(log1p_t)
    batch_size = max(1, CELLS_PER_BATCH // len(excesses))
    shape = np.concatenate(
        [
            np.log1p(t[i : i + batch_size, None] * excesses) @ weights
            for i in range(0, len(t), batch_size)
        ]
    )
    shape = np.maximum(shape, -1)
    scale = np.divide(shape, t, out=np.full_like(t, excesses @ weights), where=t != 0)
    return np.stack([-(np.log(scale) + shape + 1), shape, scale])


def fit(excesses: np.ndarray, counts: np.ndarray) -> tuple[float, float, float]:
    """Fit `excesses` weighted by `counts` and return the mean log-likelihood, shape and scale.

    The excesses must be normalized to a maximum of 1. The shape has a lower bound of -1, since the
    likelihood has no maximum below that.
    """
    weights = counts / counts.sum()
    # Outside this range, no local maximum is meaningfully better than the uniform fit.
    lower_bound = max(np.log(1e-4 / counts.sum()), -36)
    upper_bound = np.log1p(64 / excesses.min())
    grid = np.arange(lower_bound, upper_bound + GRID_STEP, GRID_STEP)
    log_likelihood = _profile_likelihood(grid, excesses, weights)[0]
    is_increasing = np.diff(log_likelihood) > 0

    candidate_fits = [(0.0, -1.0, 1.0)]
    for peak in grid[1:-1][is_increasing[:-1] & ~is_increasing[1:]]:
        offsets = np.linspace(-GRID_STEP, GRID_STEP, POINTS_PER_ZOOM)
        for _ in range(ZOOMS):
            profile = _profile_likelihood(peak + offsets, excesses, weights)
            best_idx = profile[0].argmax()
            peak = peak + offsets[best_idx]
            offsets = offsets * 2 / (POINTS_PER_ZOOM - 1)
        candidate_fits.append(tuple(profile[:, best_idx]))
    return max(candidate_fits)
