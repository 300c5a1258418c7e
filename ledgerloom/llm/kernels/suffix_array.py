"""Suffix array construction with the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np

_KEY_BITS = 63


def _packed_argsort(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Argsort the keys, packing each index into its key when it fits, which is several times faster."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > _KEY_BITS:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)


def _dense_ranks(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Return the 1-based dense rank of each key."""
    order = _packed_argsort(keys, key_bits)
    ranks = np.empty_like(keys)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return ranks


def _triple_ranks(symbols: np.ndarray, positions: np.ndarray, bits: int) -> np.ndarray:
    pairs = symbols[positions] << bits | symbols[positions + 1]
    pair_bits = 2 * bits
    if 3 * bits + len(positions).bit_length() > _KEY_BITS:
        pairs = _dense_ranks(pairs, pair_bits)
        pair_bits = len(positions).bit_length()
    return _dense_ranks(pairs << bits | symbols[positions + 2], pair_bits + bits)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix offsets in lexicographic order. Symbols must be positive 64-bit integers."""
    size = len(text)
    if size < 2:
        return np.arange(size)
    symbols = np.append(text, [0, 0, 0])
    bits = int(text.max()).bit_length()

    # Sort the sample suffixes (positions 1 and 2 mod 3) by ranking their triples, recursing on ties.
    # Where needed, the empty suffix terminates the first half so no comparison runs into the second.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    rank_bits = size.bit_length()
    labels = _triple_ranks(symbols, sample, bits)
    order = (
        build_suffix_array(labels)
        if labels.max() < len(labels)
        else _packed_argsort(labels, rank_bits)
    )
    sample = sample[order[size % 3 == 1 :]]
    rank = np.zeros(size + 3, dtype=np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def sort_key(positions: np.ndarray) -> np.ndarray:
        return symbols[positions] << rank_bits | rank[positions + 1]

    # Each mod-0 suffix is one symbol followed by a sample suffix, whose rank is already known.
    mod0 = np.arange(0, size, 3)
    mod0 = mod0[_packed_argsort(sort_key(mod0), bits + rank_bits)]

    # Merge. Mod-0 and mod-1 suffixes are comparable because both continue with a sample suffix.
    is_mod1 = sample % 3 == 1
    mod1, mod2 = sample[is_mod1], sample[~is_mod1]
    mod1_before = np.searchsorted(sort_key(mod1), sort_key(mod0))
    # Rank mod-0 and mod-1 suffixes jointly, since mod-2 and mod-0 suffixes continue with those.
    rank[np.insert(mod1, mod1_before, mod0)] = np.arange(1, len(mod1) + len(mod0) + 1)
    mod2_before = np.searchsorted(sort_key(mod2), sort_key(mod0))
    return np.insert(sample, mod1_before + mod2_before, mod0)


def has_earlier_occurrence(
    data: bytes, starts: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Flag each `length`-byte window in `starts` that equals a window with a lower `positions` value."""
    window_index = np.full(len(data), -1)
    window_index[starts] = np.arange(len(starts))
    order = window_index[
        build_suffix_array(np.frombuffer(data, np.uint8).astype(np.int64) + 1)
    ]
    order = order[order >= 0]

    all_prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    prefixes = all_prefixes[starts[order]]
    is_group_start = np.append(True, prefixes[1:] != prefixes[:-1])
    min_positions = np.minimum.reduceat(
        positions[order], np.flatnonzero(is_group_start)
    )
    is_duplicate = np.empty(len(starts), dtype=bool)
    is_duplicate[order] = (
        positions[order] > min_positions[np.cumsum(is_group_start) - 1]
    )
    return is_duplicate
