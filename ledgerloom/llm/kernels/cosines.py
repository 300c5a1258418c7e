"""Cosine similarity within many small groups of vectors and between two blocks of vectors."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.kernels.batches import lists_to_matrix, positions_in_lists

_VALUES_PER_BATCH = 2**19


class NeighbourCandidates(NamedTuple):
    """Candidate neighbour pairs as row indices, with their cosine similarities."""

    member: np.ndarray
    neighbour: np.ndarray
    cosine: np.ndarray


def to_scaled_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors to doubles, each scaled by a power of two so squaring cannot overflow."""
    vectors = lists_to_matrix(embeddings)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between left and right rows. Supports stacked matrices."""
    left_norms, right_norms = (np.linalg.norm(side, axis=-1) for side in (left, right))
    return (
        left
        @ right.swapaxes(-1, -2)
        / (left_norms[..., :, None] * right_norms[..., None, :])
    )


def orthogonal_components(points: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return each point's component orthogonal to its axis, or the point itself if the axis is zero."""
    coefficients = (points * axes).sum(axis=1) / (axes * axes).sum(axis=1).clip(
        np.finfo(float).tiny
    )
    return points - coefficients[:, None] * axes


def iter_link_masks(
    left: pa.Table | pa.RecordBatch, right: pa.Table | pa.RecordBatch, threshold: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of the left rows, each with a mask of the right rows they link to.

    Two rows are linked if their `vec_id` differs and their cosine similarity meets the threshold.
    """
    if not (len(left) and len(right)):
        return
    left_vectors, right_vectors = (
        to_scaled_vectors(side["embedding"]) for side in (left, right)
    )
    left_ids, right_ids = (side["vec_id"].to_numpy() for side in (left, right))
    chunk_size = max(1, _VALUES_PER_BATCH // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield chunk, (
            cosine_similarities(left_vectors[chunk], right_vectors) >= threshold
        ) & (left_ids[chunk, None] != right_ids)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], max_group_size: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables that end on a group boundary, each with its group sizes.

    The input must be sorted by `keys`. Groups with more than `max_group_size` rows are split.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0
        )
        run_lengths = np.diff(
            np.flatnonzero(key_changed) + 1, prepend=0, append=len(table)
        )
        group_starts = np.flatnonzero(
            positions_in_lists(run_lengths) % max_group_size == 0
        )
        pending = table.slice(group_starts[-1]).to_batches()
        if group_starts[-1]:
            yield table.slice(0, group_starts[-1]), np.diff(group_starts)
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([len(table)])


def find_group_candidates(
    table: pa.Table,
    group_sizes: np.ndarray,
    threshold: float,
    n_nearest: int,
    n_links: int,
) -> Iterator[NeighbourCandidates]:
    """Yield each row's `n_nearest` neighbours in its group, or up to `n_links` that meet the threshold.

    A pair is eligible only if at least one row has `is_new` set, and its similarity meets the
    threshold or exceeds the `worst` similarity in the row's neighbour list. A row with more than
    `n_links` links keeps those that follow it in cyclic order, so dense clusters stay connected
    and no row becomes a hub.
    """
    vectors = to_scaled_vectors(table["embedding"])
    group_ends = np.cumsum(group_sizes)
    is_new, worst_cosine = (table[name].to_numpy() for name in ("is_new", "worst"))
    for size in np.unique(group_sizes[group_sizes > 1]):
        positions = np.arange(size)
        link_priority = 2.0 + (positions[:, None] - positions) % size
        groups = group_ends[group_sizes == size, None] - size + positions
        chunk_size = max(1, _VALUES_PER_BATCH // (size * max(size, vectors.shape[1])))
        for members in np.split(groups, range(chunk_size, len(groups), chunk_size)):
            stacked = vectors[members]
            cosines = cosine_similarities(stacked, stacked)
            is_link = cosines >= threshold
            is_eligible = (is_link | (cosines > worst_cosine[members, None])) & (
                positions[:, None] != positions
            )
            is_eligible &= is_new[members, None] | is_new[members][:, None]
            scores = np.where(
                is_eligible, np.where(is_link, link_priority, cosines), -np.inf
            )
            top_idx = np.argsort(-scores)[:, :, :n_links]
            scores = np.take_along_axis(scores, top_idx, 2)
            is_nearest = (scores > -np.inf) & (positions[:n_links] < n_nearest)
            group, src, rank = np.nonzero(is_nearest | (scores >= 2))
            dst = top_idx[group, src, rank]
            yield NeighbourCandidates(
                members[group, src], members[group, dst], cosines[group, src, dst]
            )
