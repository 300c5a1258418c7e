"""Inner product bounds from rotated 1-bit quantization, based on RaBitQ (Gao and Long, 2024).

A rotated vector is decomposed into its sign vector times a scale factor (the alignment), plus a
residual. The inner product of a query with the signs takes a few popcounts, and by Cauchy-Schwarz
its inner product with the residual is at most the product of their norms. The true score is
therefore guaranteed to lie within a known interval.

A single code leaves a residual of 0.6 times the norm, too large to separate most scores. The
residual is therefore rotated and quantized again, and each additional layer narrows the interval
by that factor.
"""

from typing import NamedTuple

import numpy as np

QUERY_BITS = 6
# Floating-point rounding errors are far below this fraction of the product of the norms.
_ROUNDING_TOLERANCE = 1e-9


class Codes(NamedTuple):
    """Packed sign bits and scale factors per vector and layer, and the final residual norms."""

    signs: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray


def _zero_pad(vectors: np.ndarray) -> np.ndarray:
    padded_dim = max(64, 1 << (vectors.shape[1] - 1).bit_length())
    return np.pad(vectors.astype(float), ((0, 0), (0, padded_dim - vectors.shape[1])))


def rotate(vectors: np.ndarray, layer: int) -> np.ndarray:
    """Rotate each row with random sign flips seeded by `layer`, then a Hadamard transform."""
    n_vectors, dim = vectors.shape
    rotated = vectors * np.random.RandomState(layer).choice([-1, 1], dim) / np.sqrt(dim)
    for step in range(dim.bit_length() - 1):
        halves = rotated.reshape(n_vectors, -1, 2, 2**step)
        rotated = np.stack(
            [halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2
        )
    return rotated.reshape(n_vectors, dim)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


def encode(vectors: np.ndarray, n_layers: int) -> Codes:
    """Quantize each row of a matrix into `n_layers` layers of 1-bit codes."""
    residuals = _zero_pad(vectors)
    signs = []
    alignments = []
    for layer in range(n_layers):
        residuals = rotate(residuals, layer)
        signs.append(_pack_bits(residuals > 0))
        alignments.append(np.abs(residuals).mean(axis=1))
        residuals -= np.where(residuals > 0, 1, -1) * alignments[-1][:, None]
    return Codes(
        np.stack(signs, 1), np.stack(alignments, 1), np.linalg.norm(residuals, axis=1)
    )


def _sign_inner_products(
    queries: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return popcount-based query-code inner products and an error bound for each query.

    Each query is quantized to odd multiples of a scale, which can be written as sums of signed
    powers of two.
    """
    max_level = 2**QUERY_BITS - 1
    scale = np.abs(queries).max(axis=1, keepdims=True) / max_level
    quantized = np.rint(
        (queries / np.where(scale > 0, scale, 1) + max_level) / 2
    ).astype(np.uint8)
    weighted_hamming = np.zeros((len(queries), len(signs)), np.int32)
    sign_words = np.ascontiguousarray(signs.T)
    for bit in reversed(range(QUERY_BITS)):
        weighted_hamming <<= 1
        for query_word, sign_word in zip(
            _pack_bits(quantized >> bit & 1).T, sign_words
        ):
            weighted_hamming += np.bitwise_count(query_word[:, None] ^ sign_word)
    errors = np.abs(queries - scale * (2.0 * quantized - max_level)).sum(axis=1)
    return scale * (max_level * queries.shape[1] - 2 * weighted_hamming), errors


def estimate_scores(queries: np.ndarray, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated inner product and its error bound for each query and encoded vector."""
    rotated = _zero_pad(queries)
    estimates = 0
    errors = []
    norms = np.linalg.norm(rotated, axis=1)
    for layer, alignments in enumerate(codes.alignments.T):
        rotated = rotate(rotated, layer)
        products, error = _sign_inner_products(rotated, codes.signs[:, layer])
        estimates += products * alignments
        errors.append(error + _ROUNDING_TOLERANCE * norms * np.sqrt(rotated.shape[1]))
    factors = np.column_stack([codes.alignments, codes.residuals])
    return estimates, np.column_stack([*errors, norms]) @ factors.T
