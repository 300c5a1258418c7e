"""Robust seasonal-trend decomposition using loess (Cleveland et al., 1990) with a weekly period.

Multiple series are concatenated and smoothed together. Each window is a column of indices that
never crosses a series boundary, so one pass over all series is a gather and a weighted sum.
"""

import numpy as np

from ledgerloom.kernels.arrays import start_offsets

PERIOD = 7
SEASONAL_WINDOW = 7
TREND_WINDOW = 15
LOW_PASS_WINDOW = 9
OUTER_PASSES, INNER_PASSES = 16, 2

# Tolerance from the published algorithm: ratios this close to 0 or 1 are treated as 0 or 1.
TOLERANCE = 0.001
# If the median absolute residual is below this, the fit is exact and no day is an outlier.
EXACT_FIT = 1e-6
# Series are processed in batches of about this many days so the windows fit in the CPU cache.
DAYS_PER_GROUP = 4096


class _Loess:
    """Local linear regressions with tricube weights. Fit i is evaluated at `position[i]` of a
    series of `length[i]` values, which starts at index `start[i]` and has step `stride`.
    """

    def __init__(self, window, start, length, position, stride=1):
        width = np.minimum(window, length)
        left = np.clip(position - window // 2, 0, length - width)
        radius = (
            np.maximum(position - left, left + width - 1 - position)
            + (window - width) // 2
        )
        window_offsets = np.arange(window)[:, None]
        neighbours = left + np.minimum(window_offsets, width - 1)
        self.index = start + neighbours * stride
        self.offset = (neighbours - position).astype(float)
        ratio = np.abs(self.offset) / radius
        self.tricube = np.where(
            (window_offsets < width) & (ratio <= 1 - TOLERANCE), (1 - ratio**3) ** 3, 0
        )
        self.least_variance = (TOLERANCE * (length - 1)) ** 2
        self._solve(self.tricube.copy())

    def _solve(self, weights):
        total_weight = weights.sum(axis=0)
        self.weightless = np.flatnonzero(total_weight <= 0)
        weights /= np.where(total_weight > 0, total_weight, 1)
        mean_offset = np.einsum("ij,ij->j", weights, self.offset)
        deviation = self.offset - mean_offset
        moment = weights * deviation
        variance = np.einsum("ij,ij->j", moment, deviation)
        moment *= mean_offset / np.where(
            variance > self.least_variance, variance, np.inf
        )
        self.hat = weights - moment

    def reweigh(self, robustness_weights):
        self._solve(self.tricube * robustness_weights.take(self.index))

    def smooth(self, values):
        return np.einsum("ij,ij->j", self.hat, values.take(self.index))


def _robustness_weights(residuals, series_ids, starts, lengths):
    """Compute bisquare weights, scaling by six times each series' median absolute residual."""
    abs_residuals = np.abs(residuals)
    order = np.argsort(abs_residuals)
    sorted_residuals = abs_residuals[
        order[np.argsort(series_ids[order], kind="stable")]
    ]
    median = (
        (
            sorted_residuals[starts + (lengths - 1) // 2]
            + sorted_residuals[starts + lengths // 2]
        )
        / 2
    )[series_ids]
    ratio = abs_residuals / np.where(median < EXACT_FIT, np.inf, 6 * median)
    return np.where(
        ratio <= TOLERANCE, 1, np.where(ratio > 1 - TOLERANCE, 0, (1 - ratio**2) ** 2)
    )


def _series_indices(lengths):
    """Map each flat index to its series id and its position within that series."""
    series_ids = np.repeat(np.arange(len(lengths), dtype=np.int16), lengths)
    return series_ids, np.arange(len(series_ids)) - start_offsets(lengths)[series_ids]


def _decompose_group(values, lengths):
    starts = start_offsets(lengths)
    series_ids, day = _series_indices(lengths)
    trend_loess = _Loess(TREND_WINDOW, starts[series_ids], lengths[series_ids], day)
    low_pass_loess = _Loess(
        LOW_PASS_WINDOW, starts[series_ids], lengths[series_ids], day
    )

    # Smooth each weekday's cycle-subseries and extrapolate it by one week at both ends.
    padded_series_ids, padded_day = _series_indices(lengths + 2 * PERIOD)
    week, weekday = np.divmod(padded_day - PERIOD, PERIOD)
    n_weeks = (lengths[padded_series_ids] - weekday + PERIOD - 1) // PERIOD
    weekday_start = starts[padded_series_ids] + weekday
    cycle_loess = _Loess(SEASONAL_WINDOW, weekday_start, n_weeks, week, PERIOD)
    nearest_week = np.clip(week, 0, n_weeks - 1)
    nearest_day_idx = weekday_start + nearest_week * PERIOD
    nearest_fit_idx = np.arange(len(week)) + (nearest_week - week) * PERIOD
    unpadded_idx = np.flatnonzero(week == nearest_week)

    weekly_kernel = np.full(PERIOD, 1 / PERIOD)
    low_pass_kernel = np.convolve(
        np.convolve(weekly_kernel, weekly_kernel), np.full(3, 1 / 3)
    )

    trend = seasonal = np.zeros_like(values)
    for outer_pass in range(OUTER_PASSES):
        if outer_pass:
            robustness_weights = _robustness_weights(
                values - trend - seasonal, series_ids, starts, lengths
            )
            cycle_loess.reweigh(robustness_weights)
            trend_loess.reweigh(robustness_weights)
        for _ in range(INNER_PASSES):
            detrended = values - trend
            cycle = cycle_loess.smooth(detrended)
            # Zero-weight windows fall back to the input value, or to the nearest fit in the padding.
            cycle[cycle_loess.weightless] = detrended[
                nearest_day_idx[cycle_loess.weightless]
            ]
            cycle[cycle_loess.weightless] = cycle[
                nearest_fit_idx[cycle_loess.weightless]
            ]
            low_pass = low_pass_loess.smooth(
                np.convolve(cycle, low_pass_kernel, "same")[unpadded_idx]
            )
            seasonal = cycle[unpadded_idx] - low_pass
            deseasonalized = values - seasonal
            trend = trend_loess.smooth(deseasonalized)
            trend[trend_loess.weightless] = deseasonalized[trend_loess.weightless]
    return trend, seasonal


def decompose(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of concatenated series.

    Each series must be empty or span at least two periods.
    """
    lengths = lengths[lengths > 0]
    starts = start_offsets(lengths)
    group_ids = starts // DAYS_PER_GROUP
    trend = np.empty_like(values)
    seasonal = np.empty_like(values)
    for group_id in np.unique(group_ids):
        group_start = starts[group_ids == group_id][0]
        group_lengths = lengths[group_ids == group_id]
        group_slice = slice(group_start, group_start + group_lengths.sum())
        trend[group_slice], seasonal[group_slice] = _decompose_group(
            values[group_slice], group_lengths
        )
    return trend, seasonal
