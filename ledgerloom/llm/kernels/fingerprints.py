"""SimHash fingerprints (Charikar, 2002) and near-duplicate clustering within buckets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import xxhash

from ledgerloom.kernels.arrays import start_offsets
from ledgerloom.llm.kernels.batches import positions_in_lists

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Common shingles bias the bits of real fingerprints, so even a small corpus needs wide keys.
_MIN_KEY_BITS = 32
# Wider keys require more keys per fingerprint. They pay off once about a quarter of the buckets are occupied.
_SPARE_KEY_BITS = 2


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def compute_simhashes(texts: list[bytes], shingle_size: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its word shingle hashes."""
    hashes_per_text = [_shingle_hashes(text, shingle_size) for text in texts]
    counts = np.fromiter(map(len, hashes_per_text), np.int64, len(hashes_per_text))
    hashes = np.concatenate([*hashes_per_text, np.zeros(1, np.uint64)])
    starts = start_offsets(counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in map(np.uint64, range(FINGERPRINT_BITS)):
        set_counts = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        fingerprints |= ((2 * set_counts > counts) & (counts > 0)).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


@dataclass(frozen=True)
class Pigeonring:
    """Splits a fingerprint into a ring of equal segments for pigeonring filtering (Qin and Xiao, 2018).

    If two fingerprints are within Hamming distance `max_distance`, there is a starting segment from
    which every chain of consecutive segments stays within its proportional share of that distance.
    """

    max_distance: int
    segments: int

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return the bit mask of the segments at the given offsets from segment `start`."""
        width = FINGERPRINT_BITS // self.segments
        return sum(
            (2**width - 1) << (start + offset) % self.segments * width
            for offset in offsets
        )

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that any viable chain of this length matches under one."""
        within_budget = [
            mismatches
            for mismatches in combinations(
                range(length), min(self.budget(length), length)
            )
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(mismatches, 1)
            )
        ]
        return [
            (start, self.mask(start, set(range(length)) - set(mismatches)))
            for start in range(self.segments)
            for mismatches in within_budget
        ]

    def key_bits(self, length: int) -> int:
        """Return the number of bits in each of the `key_masks` for a chain of this length."""
        return (length - self.budget(length)) * (FINGERPRINT_BITS // self.segments)

    def key_length(self, n_fingerprints: int) -> int:
        """Return the shortest chain length whose keys rarely collide, or else the one with the widest keys."""
        target_bits = max(_MIN_KEY_BITS, n_fingerprints.bit_length() + _SPARE_KEY_BITS)
        lengths = range(1, self.segments + 1)
        return max(lengths, key=lambda length: min(self.key_bits(length), target_bits))

    def chain_masks(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the per-start masks and the budget for each chain length shorter than the full ring."""
        for length in range(1, self.segments):
            masks = [self.mask(start, range(length)) for start in range(self.segments)]
            yield np.array(masks, np.uint64), self.budget(length)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every element at the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def find_component_roots(
    fingerprints: np.ndarray,
    bucket_sizes: np.ndarray,
    ring_starts: np.ndarray,
    ring: Pigeonring,
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, given concatenated buckets.

    A pair is pruned as soon as a chain from the bucket's starting segment exceeds its budget, so the
    full Hamming distance is computed only for pairs with viable chains. Matching pairs are merged
    as they are found.
    """
    fingerprints = fingerprints.view(np.uint64)
    ring_starts = np.repeat(ring_starts, bucket_sizes)
    n_following = (
        np.repeat(bucket_sizes, bucket_sizes) - positions_in_lists(bucket_sizes) - 1
    )
    roots = np.arange(len(fingerprints))
    chains = list(ring.chain_masks())
    active = roots.copy()
    for offset in range(1, bucket_sizes.max()):
        left = active = active[n_following[active] >= offset]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for masks, budget in chains:
            is_viable = np.bitwise_count(diff_bits & masks[ring_starts[left]]) <= budget
            left = left[is_viable]
            diff_bits = diff_bits[is_viable]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        _union_pairs(roots, left, left + offset)
    return roots
