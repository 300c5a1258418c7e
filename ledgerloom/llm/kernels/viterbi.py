"""Batched Viterbi decoding of a character lattice under the character n-gram model.

A path's state is its last three letters. All runs advance in lockstep, one character per step, so
long runs are split into pieces that are decoded in parallel. Boundary states are propagated to the
next piece, and pieces are recomputed until those states converge (Maleki et al., 2014). This takes
few iterations because paths quickly become independent of their initial state. Costs are integers,
and splitting never changes the result.
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.kernels.batches import positions_in_lists
from ledgerloom.llm.kernels.characters import (
    NUM_CONTEXTS,
    MAX_COST,
    NGRAM_ORDER,
    CharacterModel,
    followed_by,
)

EMPTY_OUTPUT = "\0"
PIECE_LENGTH = 64

_PIECES_PER_BATCH = 2**12
# A state affects only the next three symbols, so a path trailing by more than this is never optimal.
_PRUNING_MARGIN = (NGRAM_ORDER - 1) * MAX_COST
# A path is packed into one integer: its position, its context, and a cost below this limit.
_COST_RANGE = 2**16
_POSITION_STRIDE = NUM_CONTEXTS * _COST_RANGE


class Lattice(NamedTuple):
    """A character lattice stored as flat arrays.

    `first_arcs`, `arc_counts` and `ends_run` are indexed by position; `outputs` and `costs` by arc.
    The last position of a run must have a single arc, which is a word boundary.
    """

    first_arcs: np.ndarray
    arc_counts: np.ndarray
    ends_run: np.ndarray
    outputs: np.ndarray
    costs: np.ndarray


class _Step(NamedTuple):
    """The best path into each state after one step. `is_over` flags paths at the end of their piece."""

    paths: np.ndarray
    parents: np.ndarray
    outputs: np.ndarray
    is_over: np.ndarray


def _advance_paths(
    paths: np.ndarray, lattice: Lattice, ends_piece: np.ndarray, model: CharacterModel
) -> _Step:
    positions = paths // _POSITION_STRIDE
    fan_out = lattice.arc_counts[positions]
    parents = np.repeat(np.arange(len(paths)), fan_out)
    positions = positions[parents]
    paths = paths[parents]
    arcs = lattice.first_arcs[positions] + positions_in_lists(fan_out)
    contexts = paths // _COST_RANGE & NUM_CONTEXTS - 1
    outputs = lattice.outputs[arcs]
    symbols = model.symbol_of[outputs]
    has_output = outputs != ord(EMPTY_OUTPUT)
    costs = (
        (paths & _COST_RANGE - 1)
        + lattice.costs[arcs]
        + has_output * model.cost(contexts, symbols)
    )
    states = (positions + 1) * NUM_CONTEXTS + np.where(
        has_output, followed_by(contexts, symbols), contexts
    )
    paths = states * _COST_RANGE + costs
    order = np.argsort(paths, kind="stable")
    states = states[order]
    best = order[np.append(True, states[1:] != states[:-1])]
    return _Step(paths[best], parents[best], outputs[best], ends_piece[positions[best]])


def _find_exit_paths(
    entry_paths: np.ndarray,
    lattice: Lattice,
    ends_piece: np.ndarray,
    model: CharacterModel,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each piece's end position to its surviving paths and the contexts they started from."""
    paths = entry_paths
    origins = entry_paths // _COST_RANGE % NUM_CONTEXTS
    exits = {}
    while len(paths):
        step = _advance_paths(paths, lattice, ends_piece, model)
        origins = origins[step.parents]
        finished = step.paths[step.is_over]
        finished_origins = origins[step.is_over]
        ends, offsets, counts = np.unique(
            finished // _POSITION_STRIDE, return_index=True, return_counts=True
        )
        for pos, group in zip(ends.tolist(), map(slice, offsets, offsets + counts)):
            normalized = finished[group] - (finished[group] % _COST_RANGE).min()
            within_margin = normalized % _COST_RANGE <= _PRUNING_MARGIN
            exits[pos] = (
                normalized[within_margin],
                finished_origins[group][within_margin],
            )
        paths = step.paths[~step.is_over]
        origins = origins[~step.is_over]
    return exits


def _piece_start_contexts(
    lattice: Lattice, ends_piece: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the context of the lowest-cost path at the start position of each piece."""
    splits = (np.flatnonzero(ends_piece & ~lattice.ends_run) + 1).tolist()
    entries = {
        pos: np.array([pos * _POSITION_STRIDE])
        for split in splits
        for pos in (split - PIECE_LENGTH, split)
    }
    pending, exits = list(entries), {}
    while pending:
        batch, pending = pending[:_PIECES_PER_BATCH], pending[_PIECES_PER_BATCH:]
        batch_exits = _find_exit_paths(
            np.concatenate([entries[pos] for pos in batch]), lattice, ends_piece, model
        )
        for pos, (paths, _) in batch_exits.items():
            if not lattice.ends_run[pos - 1] and not np.array_equal(
                paths, entries[pos]
            ):
                entries[pos] = paths
                pending.append(pos)
        exits |= batch_exits
        pending = sorted(set(pending))

    contexts = np.zeros(len(ends_piece) + 1, np.int64)
    for start, stop in zip(reversed(entries), sorted(exits, reverse=True), strict=True):
        paths, origins = exits[stop]
        contexts[start] = origins[
            np.searchsorted(paths // _COST_RANGE % NUM_CONTEXTS, contexts[stop])
        ]
    return contexts


def viterbi_decode(lattice: Lattice, model: CharacterModel) -> np.ndarray:
    """Return the output of the lowest-cost path at each position."""
    run_lengths = np.diff(np.flatnonzero(lattice.ends_run), prepend=-1)
    ends_piece = lattice.ends_run | (
        (positions_in_lists(run_lengths) + 1) % PIECE_LENGTH == 0
    )
    contexts = _piece_start_contexts(lattice, ends_piece, model)
    starts = np.flatnonzero(np.roll(ends_piece, 1))
    is_ambiguous = np.maximum.reduceat(lattice.arc_counts, starts) > 1
    # Balance batches by character count, so a batch of long pieces holds fewer of them.
    cumulative_lengths = np.cumsum(
        np.diff(starts, append=len(ends_piece))[is_ambiguous]
    )
    batch_ends = (
        np.flatnonzero(np.diff(cumulative_lengths // (8 * _PIECES_PER_BATCH))) + 1
    )

    outputs = lattice.outputs[lattice.first_arcs]
    for batch in np.split(starts[is_ambiguous], batch_ends):
        paths = (batch * NUM_CONTEXTS + contexts[batch]) * _COST_RANGE
        steps = []
        while len(paths):
            steps.append(_advance_paths(paths, lattice, ends_piece, model))
            paths = steps[-1].paths[~steps[-1].is_over]
        selected = np.empty(0, np.int64)
        for step in reversed(steps):
            finished = np.flatnonzero(step.is_over)
            end_positions, end_contexts = np.divmod(
                step.paths[finished] // _COST_RANGE, NUM_CONTEXTS
            )
            best_exits = finished[end_contexts == contexts[end_positions]]
            selected = np.append(np.flatnonzero(~step.is_over)[selected], best_exits)
            outputs[step.paths[selected] // _POSITION_STRIDE - 1] = step.outputs[
                selected
            ]
            selected = step.parents[selected]
    return outputs
