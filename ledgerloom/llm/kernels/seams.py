"""Classify whitespace as either a seam (possibly inside a word) or a definite word boundary.

The decoder can delete any whitespace, but a deletion only affects the cost of the next three
symbols. Where the savings on those cannot offset the deletion cost, the lowest-cost path has a
boundary. This holds for nearly all whitespace, so the text is split there and identical runs
between the splits are decoded only once.

The check evaluates the original letters and each homoglyph substitution, with and without the
neighbouring boundaries.
"""

from functools import reduce

import numpy as np

from ledgerloom.llm.kernels.channel import (
    HOMOGLYPHS,
    SEAM,
    SEAM_DELETION_COST,
    SPACING,
    TEXT_END,
)
from ledgerloom.llm.kernels.characters import (
    BOUNDARY,
    NGRAM_ORDER,
    CharacterModel,
    CharType,
    code_points,
    followed_by,
)

_CONTEXT_LENGTH = NGRAM_ORDER - 1
# No word repeats a letter more than this many times in a row, so further repeats add no information.
_MAX_REPEAT = 4
_MAX_CANDIDATES = max(map(len, HOMOGLYPHS.values()))


def _max_join_savings(
    contexts: np.ndarray,
    next_symbols: np.ndarray,
    may_end: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return the maximum cost saved by continuing `contexts` across a seam into `next_symbols`."""
    savings = model.cost(contexts, BOUNDARY)
    split_contexts = np.zeros_like(contexts)
    max_savings = np.zeros_like(savings)
    for i, symbols in enumerate(next_symbols):
        if i:
            end_savings = model.cost(split_contexts, BOUNDARY) - model.cost(
                contexts, BOUNDARY
            )
            max_savings = np.maximum(max_savings, (savings + end_savings) * may_end[i])
        savings = (
            savings
            + model.cost(split_contexts, symbols)
            - model.cost(contexts, symbols)
        )
        contexts = followed_by(contexts, symbols)
        split_contexts = followed_by(split_contexts, symbols)
    return np.maximum(max_savings, savings)


def _may_join(
    symbols: np.ndarray, may_start_word: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return whether joining across each gap can save more than the deletion cost.

    Each column of `symbols` holds the symbols around one gap. `may_start_word` flags those that
    can begin a word.
    """
    next_symbols = symbols[_CONTEXT_LENGTH:]
    may_end = may_start_word[_CONTEXT_LENGTH:]
    savings = _max_join_savings(
        reduce(followed_by, symbols[:_CONTEXT_LENGTH]), next_symbols, may_end, model
    )
    for start in range(1, _CONTEXT_LENGTH):
        gap_idx = np.flatnonzero(may_start_word[start])
        contexts = reduce(followed_by, symbols[start:_CONTEXT_LENGTH, gap_idx])
        suffix_savings = _max_join_savings(
            contexts, next_symbols[:, gap_idx], may_end[:, gap_idx], model
        )
        savings[gap_idx] = np.maximum(savings[gap_idx], suffix_savings)
    return savings > SEAM_DELETION_COST


def _gap_contexts(
    is_scored: np.ndarray, gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of the nearest scored positions per gap, and whether each follows a skipped one."""
    scored_idx = np.flatnonzero(is_scored)
    positions = scored_idx.take(
        scored_idx.searchsorted(gaps)
        + np.arange(-_CONTEXT_LENGTH, _CONTEXT_LENGTH)[:, None],
        mode="clip",
    )
    return positions, np.roll(~is_scored, 1).take(positions)


def _find_joinable_gaps(
    chars: np.ndarray, gaps: np.ndarray, model: CharacterModel
) -> np.ndarray:
    is_repeat = chars == np.roll(chars, 1)
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    symbols = model.symbol_of.take(chars).astype(np.int32)
    is_end = chars == ord(TEXT_END)
    is_scored = (symbols != BOUNDARY) & ~is_elongated | is_end
    symbols[is_end] = BOUNDARY
    positions, may_start_word = _gap_contexts(is_scored, gaps)
    may_join = _may_join(symbols.take(positions), may_start_word, model)

    homoglyphs = np.sort(code_points("".join(HOMOGLYPHS)))
    is_homoglyph = np.isin(chars, homoglyphs) & ~is_elongated
    homoglyph_positions = np.flatnonzero(is_homoglyph)
    n_nearby = homoglyph_positions.searchsorted(
        positions[-1], "right"
    ) - homoglyph_positions.searchsorted(positions[0])
    gap_idx = np.flatnonzero(n_nearby)
    positions, may_start_word = _gap_contexts(is_scored | is_homoglyph, gaps[gap_idx])
    homoglyph_ids = np.searchsorted(homoglyphs, chars[homoglyph_positions])
    for candidate_idx in range(_MAX_CANDIDATES):
        letters = [
            (HOMOGLYPHS[chr(code_point)] * _MAX_CANDIDATES)[candidate_idx]
            for code_point in homoglyphs
        ]
        symbols[homoglyph_positions] = model.symbol_of[code_points("".join(letters))][
            homoglyph_ids
        ]
        may_join[gap_idx] |= _may_join(symbols.take(positions), may_start_word, model)
    return may_join


def mark_gaps(texts: list[str], model: CharacterModel) -> list[str]:
    """Replace each whitespace run in case-folded texts with a single marker.

    The marker is `SPACING` within a sequence of three or more single characters, `SEAM` wherever
    else the whitespace may be inside a word, and a space otherwise. Invisible characters and excess
    repeats are removed.
    """
    # The separator is as long as the lookahead, so adjacent texts cannot affect each other.
    separator = TEXT_END * _CONTEXT_LENGTH
    chars = code_points(separator.join(["", *texts, ""]))
    chars = chars[model.kind_of.take(chars) != CharType.INVISIBLE]
    is_blank = model.kind_of.take(chars) == CharType.BLANK
    is_excess_repeat = np.all(
        [chars == np.roll(chars, n + 1) for n in range(_MAX_REPEAT)], axis=0
    )
    chars = chars[
        ~(is_blank & np.roll(is_blank, 1) | is_excess_repeat & (chars != ord(TEXT_END)))
    ]
    char_types = model.kind_of.take(chars)
    gaps = np.flatnonzero(char_types == CharType.BLANK)

    is_end = chars == ord(TEXT_END)
    is_interior = ~is_end[gaps - 1] & ~is_end[gaps + 1]
    is_alnum = (
        (char_types == CharType.LETTER) | (char_types == CharType.DIGIT)
    ) & ~is_end
    between_single_chars = np.zeros(len(chars), bool)
    between_single_chars[gaps] = is_interior & ~is_alnum[gaps - 2] & ~is_alnum[gaps + 2]
    is_spacing = between_single_chars[gaps] & (
        between_single_chars[gaps - 2] | between_single_chars[gaps + 2]
    )
    is_seam = is_interior & _find_joinable_gaps(chars, gaps, model)
    chars[gaps] = np.select([is_spacing, is_seam], [ord(SPACING), ord(SEAM)], ord(" "))
    return chars.tobytes().decode("utf-32-le").split(separator)[1:-1]
