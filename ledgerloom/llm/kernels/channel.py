"""Noisy channel model: candidate decodings and their costs for each observed character."""

from ledgerloom.llm.kernels.characters import BOUNDARY, COST_PER_NAT, CharacterModel
from ledgerloom.llm.kernels.viterbi import EMPTY_OUTPUT

# Maps digits, symbols and Cyrillic letters to the Latin letters they commonly replace.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "t",
    },
    **{
        "8": "b",
        "9": "g",
        "!": "i",
        "$": "s",
        "(": "c",
        "*": "aeiou",
        "+": "t",
        "@": "a",
    },
    **{"|": "il", "€": "e", "а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c"},
    **{"у": "y", "х": "x"},
}
# Markers for whitespace that may be inside a word, whitespace between spaced-out letters, and the
# end of a text. They are uppercase, so they cannot occur in case-folded text.
SEAM, SPACING, TEXT_END = "S", "G", "E"
RUN_END = "\n"

SEAM_DELETION_COST = 3 * COST_PER_NAT
_SPACING_AS_BOUNDARY_COST = 5 * COST_PER_NAT // 2
_HOMOGLYPH_COST = COST_PER_NAT
_DIGIT_AS_BOUNDARY_COST = 4 * COST_PER_NAT
_PUNCTUATION_INSERTION_COST = 2 * COST_PER_NAT
_DOUBLED = 4 * COST_PER_NAT
_STRETCHED = COST_PER_NAT // 5


def candidate_costs(
    char: str, repeat_level: int, in_word: bool, model: CharacterModel
) -> dict[str, int]:
    """Return the cost of each candidate decoding of a character. A space denotes a word boundary.

    `repeat_level` is 1 for the second character of a pair and 2 for a repeat within a longer run.
    `in_word` distinguishes a digit among letters from a digit in a number.
    """
    marker_costs = {
        RUN_END: {RUN_END: 0},
        SEAM: {" ": 0, EMPTY_OUTPUT: SEAM_DELETION_COST},
        SPACING: {EMPTY_OUTPUT: 0, " ": _SPACING_AS_BOUNDARY_COST},
    }
    if char in marker_costs:
        return marker_costs[char]
    letters = HOMOGLYPHS.get(char, "")
    # A long run of one homoglyph elongates a single letter; it does not encode several different ones.
    costs = dict.fromkeys(
        "" if repeat_level == 2 and letters[1:] else letters, _HOMOGLYPH_COST
    )
    if model.symbol_of[ord(char)] == BOUNDARY:
        digit_cost = _DIGIT_AS_BOUNDARY_COST * char.isdigit()
        costs |= {
            " ": digit_cost * in_word,
            EMPTY_OUTPUT: digit_cost + _PUNCTUATION_INSERTION_COST,
        }
    else:
        costs[char] = 0
    if repeat_level:
        repeat_cost = _DOUBLED if repeat_level == 1 else _STRETCHED
        costs[EMPTY_OUTPUT] = min(costs.get(EMPTY_OUTPUT, repeat_cost), repeat_cost)
    return costs
