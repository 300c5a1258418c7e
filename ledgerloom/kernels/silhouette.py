"""Euclidean silhouette scores (Rousseeuw, 1987) for weighted, distinct points."""

import numpy as np

DISTANCES_PER_BLOCK = 2**21


def _distance_sums(points, membership, sample_indices):
    """Sum the distances from each sampled point to each cluster, in blocks to bound memory use."""
    sq_norms = np.einsum("ij,ij->i", points, points)
    n_blocks = 1 + len(sample_indices) * len(points) // DISTANCES_PER_BLOCK
    block_sums = []
    for block in np.array_split(sample_indices, n_blocks):
        sq_dists = np.maximum(
            sq_norms[block, None] + sq_norms - 2 * points[block] @ points.T, 0
        )
        sq_dists[np.arange(len(block)), block] = 0
        block_sums.append(np.sqrt(sq_dists) @ membership)
    return np.concatenate(block_sums)


def scores(
    points: np.ndarray,
    weights: np.ndarray,
    labelings: np.ndarray,
    sample_indices: np.ndarray,
) -> np.ndarray:
    """Return the silhouette score of each sampled point against all points, one row per labeling.

    A point's weight is the number of identical days it represents. Labels must be consecutive
    integers from 0, with at least two clusters. Distances are computed once for all labelings.
    """
    cluster_ids = np.arange(labelings.max() + 1)
    membership = (labelings.T[:, :, None] == cluster_ids) * weights[:, None, None]
    cluster_sizes = membership.sum(axis=0)
    dist_sums = _distance_sums(
        points - points.mean(axis=0),
        membership.reshape(len(points), -1),
        sample_indices,
    )
    dist_sums = dist_sums.reshape(len(sample_indices), *cluster_sizes.shape)

    is_own_cluster = membership[sample_indices] > 0
    n_other_members = (cluster_sizes * is_own_cluster).sum(axis=2) - 1
    intra_dist = (dist_sums * is_own_cluster).sum(axis=2) / np.maximum(
        n_other_members, 1
    )
    inter_dist = np.where(
        is_own_cluster | (cluster_sizes == 0),
        np.inf,
        dist_sums / np.maximum(cluster_sizes, 1),
    ).min(axis=2)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (n_other_members > 0) & (max_dist > 0)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros_like(max_dist), where=is_defined
    ).T
