"""Weighted k-means (Lloyd, 1982) with k-means++ seeding (Arthur and Vassilvitskii, 2007).

All values of k and all restarts for a ledger are vectorized as one batch of runs. Ties go to the
lowest index, so the result depends only on the distances and not on floating-point noise.
"""

import numpy as np

INIT_TRIALS = 3
# Squared distances (or their means) within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9
# Centroid shifts smaller than this are treated as floating-point noise.
CONVERGENCE_TOLERANCE = 1e-11
# Sentinel score that prevents points from being assigned to an unused centroid slot.
UNREACHABLE_SCORE = -1e300


def _argmax_with_tolerance(values, axis=0):
    return (values >= values.max(axis=axis, keepdims=True) - TIE_TOLERANCE).argmax(
        axis=axis
    )


def _init_centroid_indices(points, weights, n_clusters, restarts, rng):
    """Pick `n_clusters` k-means++ seed indices per restart; any prefix is valid for a smaller k."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    restart_idx = np.arange(restarts)
    min_sq_dists = np.full((restarts, 1, len(points)), np.inf)
    sampling_weights = np.tile(weights, (restarts, 1, 1))
    n_trials = 1
    centroid_indices = []
    for _ in range(n_clusters):
        cum_weights = sampling_weights.cumsum(axis=2)
        draws = rng.random((restarts, n_trials, 1)) * cum_weights[:, :, -1:]
        candidates = np.minimum((cum_weights <= draws).sum(axis=2), len(points) - 1)
        sq_dists = np.maximum(
            sq_norms[candidates][:, :, None]
            + sq_norms
            - 2 * points[candidates] @ points.T,
            0,
        )
        sq_dists = np.minimum(sq_dists, min_sq_dists)
        best_trial = _argmax_with_tolerance(-sq_dists @ weights / weights.sum(), axis=1)
        centroid_indices.append(candidates[restart_idx, best_trial])
        min_sq_dists = sq_dists[restart_idx, best_trial][:, None]
        sampling_weights = min_sq_dists * weights
        n_trials = INIT_TRIALS
    return np.stack(centroid_indices, axis=1)


def _assign_clusters(points, centroids):
    """Assign each point to its nearest centroid, filling empty clusters with the farthest point."""
    scores = centroids @ points.T - (centroids**2).sum(axis=1, keepdims=True) / 2
    labels = _argmax_with_tolerance(scores)
    for empty_cluster in np.flatnonzero(
        np.bincount(labels, minlength=len(centroids)) == 0
    ):
        half_sq_dists = (points**2).sum(axis=1) / 2 - scores.max(axis=0)
        is_non_singleton = np.bincount(labels)[labels] > 1
        labels[
            _argmax_with_tolerance(np.where(is_non_singleton, half_sq_dists, -np.inf))
        ] = empty_cluster
    return labels


class _LloydStep:
    """The assignment step of Lloyd's algorithm, vectorized over many runs.

    Arrays have shape (dimension, cluster slot, run), so that numpy's inner loops cover long rows
    instead of a handful of dimensions.
    """

    def __init__(self, points, weights, capacity):
        self.points = points
        self.total_weight = weights.sum()
        self.lifted = np.vstack([points.T, np.ones(len(points))]).copy(order="C")
        self.weighted = self.lifted * weights
        self.scratch = np.empty((capacity, len(points)))

    def __call__(self, centroids, slot_mask):
        """Return the weighted sum and total weight of the points assigned to each centroid."""
        n_slots = slot_mask.size
        # The nearest centroid c maximizes dot(c, x) - |c|^2 / 2, so one matmul scores all pairs.
        bias = np.where(
            slot_mask, (centroids * centroids).sum(axis=0) / -2, UNREACHABLE_SCORE
        )
        hyperplanes = np.concatenate([centroids, bias[None]]).reshape(-1, n_slots)
        membership = np.matmul(hyperplanes.T, self.lifted, out=self.scratch[:n_slots])
        scores = membership.reshape(*slot_mask.shape, -1)
        scores[:] = scores >= scores.max(axis=0) - TIE_TOLERANCE
        sums = (self.weighted @ membership.T).reshape(-1, *slot_mask.shape)
        cluster_sums = sums[:-1]
        cluster_weights = sums[-1]

        has_tie = cluster_weights.sum(axis=0) > self.total_weight
        has_empty_cluster = (slot_mask & (cluster_weights == 0)).any(axis=0)
        for run in (has_tie | has_empty_cluster).nonzero()[0]:
            labels = _assign_clusters(
                self.points, centroids[:, slot_mask[:, run], run].T
            )
            sums[:, :, run] = self.weighted @ (
                labels[:, None] == np.arange(len(slot_mask))
            )
        return cluster_sums, cluster_weights


def fit_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k_values: list[int],
    restarts: int,
    seed: int,
) -> np.ndarray:
    """Fit k-means and return one row of labels per k, from the restart with the lowest inertia.

    Points must be distinct and mean-centred, and there must be at least `max(k_values)` of them.
    Weights must be whole numbers.
    """
    k_per_run = np.repeat(k_values, restarts)
    slot_mask = np.arange(max(k_values))[:, None] < k_per_run
    init_indices = _init_centroid_indices(
        points, weights, max(k_values), restarts, np.random.default_rng(seed)
    )
    centroids = points.T.take(np.tile(init_indices.T, len(k_values)), axis=1)
    # The total sum of squares (SS) is fixed, so maximizing the explained SS minimizes inertia.
    explained_ss = np.full(len(k_per_run), -np.inf)

    step = _LloydStep(points, weights, slot_mask.size)
    active_runs, active_centroids, prev_ss = (
        np.arange(len(k_per_run)),
        centroids.copy(),
        explained_ss.copy(),
    )
    while len(active_runs):
        cluster_sums, cluster_weights = step(active_centroids, slot_mask)
        means = cluster_sums / np.maximum(cluster_weights, 1)
        shift = means - active_centroids
        new_ss = np.einsum("jsr,jsr->r", means, cluster_sums)
        has_moved = np.einsum("jsr,jsr->r", shift, shift) > CONVERGENCE_TOLERANCE**2
        # Each real update improves the objective, so no assignment repeats and the loop terminates.
        is_active = has_moved & (new_ss > prev_ss)
        active_centroids, prev_ss = means, new_ss
        if not is_active.all():
            converged = (~is_active).nonzero()[0]
            centroids[:, :, active_runs[converged]], explained_ss[active_runs] = (
                means.take(converged, axis=2),
                new_ss,
            )
            active_runs, active_centroids, prev_ss, slot_mask = (
                array.compress(is_active, axis=-1)
                for array in (active_runs, active_centroids, prev_ss, slot_mask)
            )

    explained_variance = explained_ss.reshape(-1, restarts) / weights.sum()
    best_runs = np.arange(len(k_values)) * restarts + _argmax_with_tolerance(
        explained_variance, axis=1
    )
    return np.stack(
        [
            _assign_clusters(points, centroids[:, :k, run].T)
            for k, run in zip(k_values, best_runs)
        ]
    )
