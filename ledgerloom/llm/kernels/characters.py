"""Character-level 4-gram language model over the letters within words."""

import sys
import unicodedata
from enum import IntEnum
from typing import NamedTuple

import numpy as np

NGRAM_ORDER = 4
SYMBOL_BITS = 6
NUM_SYMBOLS = 2**SYMBOL_BITS
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)
# Symbol shared by all non-letters. It ends a word and resets the context to 0.
BOUNDARY = 0
# Costs are negative log probabilities in integer units of 1/16 nat. Probabilities are floored at exp(-16).
COST_PER_NAT = 16
MAX_COST = 16 * COST_PER_NAT

# Pseudocount weight given to the lower-order estimate.
_SMOOTHING = 8.0


class CharType(IntEnum):
    SIGN, LETTER, DIGIT, BLANK, INVISIBLE = range(5)


class CharacterModel(NamedTuple):
    """Lookup tables for each code point's type and symbol, and each context's symbol costs."""

    kind_of: np.ndarray
    symbol_of: np.ndarray
    row_of_context: np.ndarray
    costs: np.ndarray

    def cost(self, contexts: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
        return self.costs.take(
            self.row_of_context.take(contexts) * NUM_SYMBOLS + symbols
        )


def followed_by(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the contexts that result from appending one symbol to each."""
    return ((contexts << SYMBOL_BITS | symbols) & NUM_CONTEXTS - 1) * (
        symbols != BOUNDARY
    )


def build_char_type_table() -> np.ndarray:
    """Build a lookup table from code point to `CharType`."""
    category_types = dict.fromkeys(
        ("Lu", "Ll", "Lt", "Lm", "Lo", "Mn", "Mc", "Me"), CharType.LETTER
    )
    category_types |= {"Nd": CharType.DIGIT, "Cf": CharType.INVISIBLE}

    def classify(char: str) -> CharType:
        return (
            CharType.BLANK
            if char.isspace()
            else category_types.get(unicodedata.category(char), CharType.SIGN)
        )

    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8)


def build_symbol_table(char_types: np.ndarray) -> np.ndarray:
    """Build a lookup table from code point to symbol.

    The letters a-z have dedicated symbols and all other letters share the rest. Consecutive code
    points get different symbols, so letters of the same alphabet remain distinguishable.
    """
    shared_symbols = 27 + np.arange(len(char_types)) % (NUM_SYMBOLS - 27)
    symbols = np.where(char_types == CharType.LETTER, shared_symbols, BOUNDARY).astype(
        np.uint8
    )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols


def folded(text: str) -> str:
    """Lowercase the text after NFKC-normalizing full-width, bold and similar forms."""
    return unicodedata.normalize("NFKC", text).lower()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def count_ngrams(
    texts: list[str], symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct within-word n-grams, as `context * NUM_SYMBOLS + symbol`, and their counts."""
    symbols = symbol_table[code_points(" ".join(map(folded, texts)) + " ")].astype(
        np.int32
    )
    ngrams = symbols.copy()
    previous = np.roll(symbols, 1)
    for lag in range(1, NGRAM_ORDER):
        ngrams |= previous << SYMBOL_BITS * lag
        previous = np.roll(symbols, lag + 1) * (previous != BOUNDARY)
    return np.unique(ngrams[ngrams != 0], return_counts=True)


def estimate_model(
    ngrams: np.ndarray, counts: np.ndarray, char_types: np.ndarray
) -> CharacterModel:
    """Fit an interpolated n-gram model. Unseen contexts back off to their longest seen suffix."""
    probs = np.full((1, NUM_SYMBOLS), 1 / NUM_SYMBOLS, np.float32)
    context_to_row = np.zeros(1, np.int32)
    for n_contexts in NUM_SYMBOLS ** np.arange(NGRAM_ORDER):
        seen_contexts, context_idx = np.unique(
            ngrams // NUM_SYMBOLS % n_contexts, return_inverse=True
        )
        observed = np.zeros((len(seen_contexts), NUM_SYMBOLS), np.float32)
        np.add.at(observed, (context_idx, ngrams % NUM_SYMBOLS), counts)
        context_to_row = np.resize(context_to_row, n_contexts)
        smoothed = observed + _SMOOTHING * probs[context_to_row[seen_contexts]]
        context_to_row[seen_contexts] = len(probs) + np.arange(len(seen_contexts))
        probs = np.concatenate([probs, smoothed / smoothed.sum(axis=1, keepdims=True)])
    # Repeated boundaries between words have zero cost.
    probs = np.concatenate([probs, probs[context_to_row[:1]]])
    context_to_row[0], probs[-1, BOUNDARY] = len(probs) - 1, 1
    costs = np.rint(
        -COST_PER_NAT * np.log(np.maximum(probs, np.exp(-MAX_COST / COST_PER_NAT)))
    ).astype(np.int16)
    return CharacterModel(
        char_types, build_symbol_table(char_types), context_to_row, costs
    )
