"""Text deobfuscation: find the decoding with the lowest combined channel and language model cost."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.kernels.arrays import unflatten, start_offsets
from ledgerloom.llm.kernels.batches import byte_lengths
from ledgerloom.llm.kernels.channel import (
    HOMOGLYPHS,
    RUN_END,
    SEAM,
    SPACING,
    candidate_costs,
)
from ledgerloom.llm.kernels.characters import (
    BOUNDARY,
    CharacterModel,
    code_points,
    folded,
)
from ledgerloom.llm.kernels.seams import mark_gaps
from ledgerloom.llm.kernels.viterbi import EMPTY_OUTPUT, Lattice, viterbi_decode

_LETTER = rf"[^\PL{SEAM}{SPACING}]"
# At either end of a run, punctuation that is not a homoglyph can only be a word boundary.
_NON_HOMOGLYPH_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in HOMOGLYPHS
)


def build_lattice(runs: list[str], model: CharacterModel) -> Lattice:
    """Build a lattice with one arc per candidate decoding of each character.

    Identical characters with the same repeat level and in-word flag share their arcs.
    """
    chars = code_points(RUN_END.join(runs) + RUN_END)
    is_repeat = chars == np.roll(chars, 1)
    repeat_level = is_repeat * (1 + (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))
    is_run_end = chars == ord(RUN_END)
    is_word_end = is_run_end | (chars == ord(SEAM))
    is_letter = (
        (model.symbol_of[chars] != BOUNDARY) & ~is_word_end & (chars != ord(SPACING))
    )
    word_lengths = np.diff(np.flatnonzero(is_word_end), prepend=-1)
    in_word = np.repeat(
        np.logical_or.reduceat(is_letter, start_offsets(word_lengths)), word_lengths
    )

    keys = (chars * 3 + repeat_level) * 2 + in_word
    distinct_keys = np.flatnonzero(np.bincount(keys)).tolist()
    arcs = [
        candidate_costs(chr(key // 6), key // 2 % 3, key % 2, model)
        for key in distinct_keys
    ]
    arc_counts = np.zeros(distinct_keys[-1] + 1, np.int64)
    arc_counts[distinct_keys] = list(map(len, arcs))
    outputs = code_points("".join(map("".join, arcs)))
    costs = np.array([cost for candidates in arcs for cost in candidates.values()])
    return Lattice(
        start_offsets(arc_counts)[keys], arc_counts[keys], is_run_end, outputs, costs
    )


def decode(runs: list[str], model: CharacterModel) -> list[str]:
    """Decode each run of characters and gap markers, of any length, into its most likely words."""
    if not runs:
        return []
    outputs = viterbi_decode(build_lattice(runs, model), model)
    outputs = outputs[outputs != ord(EMPTY_OUTPUT)]
    # Collapse consecutive spaces and strip them from both ends of each run.
    outputs = outputs[(outputs != ord(" ")) | (np.roll(outputs, 1) > ord(" "))]
    outputs = outputs[(outputs != ord(" ")) | (np.roll(outputs, -1) > ord(" "))]
    return outputs.tobytes().decode("utf-32-le").split(RUN_END)[:-1]


def deobfuscate_texts(texts: list[str], model: CharacterModel) -> list[str]:
    """Return the most likely words of each text, lowercased and separated by single spaces."""
    runs_per_text = pc.split_pattern(
        pa.array(mark_gaps(list(map(folded, texts)), model)), " "
    )
    runs = pc.ascii_trim(
        runs_per_text.flatten(), _NON_HOMOGLYPH_PUNCTUATION
    ).dictionary_encode()
    has_letter = pc.match_substring_regex(runs.dictionary, _LETTER)
    decodable_runs = pc.if_else(has_letter, runs.dictionary, "").to_numpy(
        zero_copy_only=False
    )
    words = pa.array(decode(decodable_runs.tolist(), model)).take(runs.indices)
    is_word = byte_lengths(words) > 0
    counts = np.add.reduceat(is_word, runs_per_text.offsets.to_numpy()[:-1], dtype=int)
    return pc.binary_join(unflatten(words.filter(is_word), counts), " ").to_pylist()
