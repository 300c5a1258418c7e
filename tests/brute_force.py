"""Naive single-series reference implementations of the fitted models, used as test oracles."""

import numpy as np


def _fit_local_linear(values, weights, window, x0):
    """Fit a tricube-weighted linear regression to the nearest points and evaluate it at `x0`."""
    length = len(values)
    candidates = range(max(x0 - window, 0), min(x0 + window + 1, length))
    neighbors = sorted(candidates, key=lambda x: abs(x - x0))[:window]
    radius = abs(neighbors[-1] - x0) + max(window - length, 0) // 2
    points = [
        (x, values[x], (1 - (abs(x - x0) / radius) ** 3) ** 3 * weights[x])
        for x in neighbors
        if abs(x - x0) <= 0.999 * radius
    ]
    total_weight = sum(w for _, _, w in points)
    if total_weight <= 0:
        return None
    mean_x = sum(w * x for x, _, w in points) / total_weight
    mean_y = sum(w * y for _, y, w in points) / total_weight
    variance = sum(w * (x - mean_x) ** 2 for x, _, w in points) / total_weight
    if variance**0.5 <= 0.001 * (length - 1):
        return mean_y
    covariance = (
        sum(w * (x - mean_x) * (y - mean_y) for x, y, w in points) / total_weight
    )
    return mean_y + covariance / variance * (x0 - mean_x)


def _loess(values, weights, window):
    values, weights = list(map(float, values)), list(map(float, weights))
    fits = [_fit_local_linear(values, weights, window, x0) for x0 in range(len(values))]
    return np.array([value if fit is None else fit for value, fit in zip(values, fits)])


def _moving_average(values, window):
    return np.lib.stride_tricks.sliding_window_view(values, window).mean(axis=1)


def stl_decompose(series):
    """Return the trend and seasonal components of a series, using robust STL with period 7."""
    trend = np.zeros(len(series))
    weights = np.ones(len(series))
    for _ in range(16):
        for _ in range(2):
            cycle = np.empty(len(series) + 14)
            for weekday in range(7):
                subseries = (series - trend)[weekday::7]
                subseries_weights = weights[weekday::7]
                smoothed = _loess(subseries, subseries_weights, 7)
                left_fit = _fit_local_linear(subseries, subseries_weights, 7, -1)
                right_fit = _fit_local_linear(
                    subseries, subseries_weights, 7, len(subseries)
                )
                first = smoothed[0] if left_fit is None else left_fit
                cycle[weekday::7] = [
                    first,
                    *smoothed,
                    smoothed[-1] if right_fit is None else right_fit,
                ]
            low_pass = _moving_average(_moving_average(_moving_average(cycle, 7), 7), 3)
            seasonal = cycle[7:-7] - _loess(low_pass, np.ones(len(series)), 9)
            trend = _loess(series - seasonal, weights, 15)
        abs_residuals = np.abs(series - trend - seasonal)
        ratio = (
            abs_residuals / (6 * np.median(abs_residuals))
            if np.median(abs_residuals) >= 1e-6
            else 0 * abs_residuals
        )
        weights = np.select(
            [ratio <= 0.001, ratio <= 0.999], [1, (1 - ratio**2) ** 2], 0
        )
    return trend, seasonal


def pareto_log_likelihood(excess, shape, scale):
    """Return the mean log-likelihood of `excess` under a generalized Pareto distribution."""
    if shape == -1:
        return -np.log(scale) if excess.max() <= scale * (1 + 1e-12) else -np.inf
    if shape == 0:
        return -np.log(scale) - excess.mean() / scale
    if shape * excess.max() / scale <= -1:
        return -np.inf
    return -np.log(scale) - (1 / shape + 1) * np.log1p(shape * excess / scale).mean()


def max_pareto_log_likelihood(excess):
    """Maximize the log-likelihood by grid search over shapes, finding each scale by bisection."""
    shape = np.concatenate([np.arange(-0.9995, 3, 0.001), np.arange(3, 20, 0.01)])[
        :, None
    ]
    low = np.log(np.maximum(-shape * excess.max() * (1 + 1e-13), excess.min() * 1e-3))
    high = np.full_like(low, np.log(excess.max() * 10))
    for _ in range(45):
        mid = (low + high) / 2
        score_term = ((1 + shape) * excess / (np.exp(mid) + shape * excess)).mean(
            axis=1
        )[:, None]
        low = np.where(score_term > 1, mid, low)
        high = np.where(score_term > 1, high, mid)
    log_densities = -high - (1 / shape + 1) * np.log1p(shape * excess / np.exp(high))
    return max(log_densities.mean(axis=1).max(), -np.log(excess.max()))


def distances(points, other_points):
    """Return the pairwise Euclidean distances between two sets of points."""
    return np.sqrt(((points[:, None] - other_points[None]) ** 2).sum(axis=2))


def kmeans_inertia(points, k, rng):
    """Return the lowest inertia over ten standard k-means++ runs."""
    best_inertia = np.inf
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(300):
            labels = distances(points, centroids).argmin(axis=1)
            new_centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
        best_inertia = min(
            best_inertia, (distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return best_inertia


def silhouette(points, labels):
    """Return the mean silhouette coefficient over all points."""
    scores = []
    for row, label in zip(distances(points, points), labels):
        in_cluster = labels == label
        intra_dist = row[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(row[labels == other].mean() for other in set(labels) - {label})
        max_dist = max(intra_dist, inter_dist)
        scores.append(
            (inter_dist - intra_dist) / max_dist
            if in_cluster.sum() > 1 and max_dist
            else 0
        )
    return np.mean(scores)
