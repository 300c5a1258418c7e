"""Batched byte-pair encoding (Sennrich, Haddow and Birch, 2016)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ledgerloom.kernels.arrays import start_offsets

# Sentinel that terminates each sequence in the flat array. It never merges, so no merge spans two sequences.
_END_SYMBOL = 2**31 - 1
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable(NamedTuple):
    """BPE lookup tables: symbol per byte, sorted `pairs` with their `ranks`, and merged symbol per rank."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray


def build_merge_table(
    byte_symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> MergeTable:
    """Build the lookup tables from (left, right, merged) symbol triples in ascending rank order."""
    left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
    pairs, ranks = np.unique(left << 32 | right, return_index=True)
    # Append a sentinel larger than any pair so binary search always returns a valid index.
    pairs = np.append(pairs, np.iinfo(np.int64).max)
    ranks = np.append(ranks, _NO_MERGE)
    return MergeTable(
        np.array(byte_symbols, np.int32), pairs, ranks.astype(np.int32), merged
    )


def _lookup_ranks(table: MergeTable, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    pairs = left.astype(np.int64) << 32 | right
    idx = np.searchsorted(table.pairs, pairs)
    return np.where(table.pairs[idx] == pairs, table.ranks[idx], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs such as `aaaa`."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def count_symbols_after_merges(
    table: MergeTable, sequences: Sequence[bytes]
) -> np.ndarray:
    """Count the symbols remaining in each sequence once no more merges apply.

    The sequences are concatenated into one ragged array. In each iteration, every sequence merges
    all occurrences of its lowest-ranked pair, and sequences with no mergeable pairs are removed.
    """
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    symbols = table.byte_symbols[np.frombuffer(b"".join(sequences), np.uint8)]
    symbols = np.insert(symbols, np.cumsum(lengths), _END_SYMBOL)
    lengths = lengths + 1
    ranks = _lookup_ranks(table, symbols, np.roll(symbols, -1))
    counts = np.zeros_like(lengths)
    active = np.arange(len(lengths))
    while len(active):
        starts = start_offsets(lengths)
        min_ranks = np.minimum.reduceat(ranks, starts)
        can_merge = min_ranks != _NO_MERGE
        counts[active] = lengths - 1

        keep_mask = np.repeat(can_merge, lengths)
        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )
        symbols[merge_idx] = table.merged[ranks[merge_idx]]
        keep_mask[merge_idx + 1], ranks[merge_idx] = False, -1
        lengths = np.add.reduceat(keep_mask, starts)[can_merge]
        active = active[can_merge]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]

        # Only the pairs on either side of a new symbol have changed.
        new_idx = np.flatnonzero(ranks < 0)
        ranks[new_idx] = _lookup_ranks(table, symbols[new_idx], symbols[new_idx + 1])
        ranks[new_idx - 1] = _lookup_ranks(
            table, symbols[new_idx - 1], symbols[new_idx]
        )
    return counts
