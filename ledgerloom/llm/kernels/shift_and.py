"""Multi-pattern glob matching with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each state of each glob is one bit in a vector of 64-bit words. Consuming a byte shifts the vector,
keeps the states that can be entered on that byte, and adds the active states that self-loop on it.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ledgerloom.kernels.arrays import start_offsets

# Field delimiter within a subject. This byte never occurs in UTF-8, and no wildcard matches it.
FIELD_END = b"\xff"

_ALL_BYTES = frozenset(range(0xFF))
_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))
_GLOB_TOKEN_PATTERN = re.compile(
    r"\[(?P<negated>!?)(?P<members>[ -\\^-~]+)\]|\\(?P<escaped>.)|.", re.DOTALL
)
_EARLY_EXIT_CHECK_INTERVAL = 64


class _State(NamedTuple):
    enters_on: frozenset[int]
    stays_on: frozenset[int] = frozenset()


class Automaton(NamedTuple):
    """Bit masks over all states. `enters` (transitions) and `stays` (self-loops) have one row per byte."""

    initial: np.ndarray
    accepting: np.ndarray
    enters: np.ndarray
    stays: np.ndarray
    glob_of_state: np.ndarray


def _parse_char_class(char_class: str) -> frozenset[int]:
    ranges = re.findall(r"(.)(?:-(.))?", char_class)
    return frozenset(
        byte for low, high in ranges for byte in range(ord(low), ord(high or low) + 1)
    )


def _build_states(fields: Sequence[str]) -> list[_State]:
    """Build the chain of states for one glob, from its initial state to its accepting state."""
    states = []
    for field in fields:
        states.append(_State(frozenset(FIELD_END if states else ())))
        for token in _GLOB_TOKEN_PATTERN.finditer(field):
            if token[0] == "*":
                states[-1] = states[-1]._replace(stays_on=_ALL_BYTES)
            elif token[0] == "?" or token["negated"]:
                excluded = _CONTINUATION_BYTES | _parse_char_class(
                    token["members"] or ""
                )
                states.append(_State(_ALL_BYTES - excluded, _CONTINUATION_BYTES))
            elif token["members"]:
                states.append(_State(_parse_char_class(token["members"])))
            else:
                literal = (token["escaped"] or token[0]).encode()
                states += [_State(frozenset([byte])) for byte in literal]
    return states


def compile_globs(globs: Sequence[Sequence[str]]) -> Automaton:
    r"""Compile globs, each given as a sequence of per-field patterns, into one automaton.

    `*` matches any sequence of characters, `?` matches one character, `[a-z]` and `[!a-z]` match one
    character in or not in a set of ASCII characters, and `\` escapes the next character.
    """
    chains = [_build_states(glob) for glob in globs]
    lengths = np.array([len(chain) for chain in chains], dtype=np.int64)
    n_words = int(lengths.sum()) // 64 + 1
    initial, accepting = np.zeros((2, n_words), np.uint64)
    transitions, self_loops = np.zeros((2, 256, n_words), np.uint64)
    for offset, chain in zip(start_offsets(lengths).tolist(), chains):
        for i, state in enumerate(chain):
            word_idx = (offset + i) // 64
            bit = np.uint64(1 << (offset + i) % 64)
            transitions[list(state.enters_on), word_idx] |= bit
            self_loops[list(state.stays_on), word_idx] |= bit
            initial[word_idx] |= bit * (i == 0)
            accepting[word_idx] |= bit * (i == len(chain) - 1)
    return Automaton(
        initial,
        accepting,
        transitions,
        self_loops,
        np.repeat(np.arange(len(chains)), lengths),
    )


def first_match(automaton: Automaton, subjects: Sequence[bytes]) -> np.ndarray:
    """Return the index of the first glob that fully matches each subject, or -1 if none does.

    All subjects are processed in lockstep, one byte at a time.
    """
    data = np.frombuffer(b"".join(subjects), np.uint8)
    lengths = np.fromiter(map(len, subjects), np.int64, len(subjects))
    length_order = np.argsort(lengths)
    starts = start_offsets(lengths)[length_order]
    lengths = lengths[length_order]
    states = np.tile(automaton.initial, (len(subjects), 1))
    absorbing = automaton.accepting & np.bitwise_and.reduce(
        automaton.stays[list(_ALL_BYTES)]
    )
    for step in range(lengths.max(initial=0)):
        n_finished = np.searchsorted(lengths, step, side="right")
        active = states[n_finished:]
        current_bytes = data[starts[n_finished:] + step]
        if step % _EARLY_EXIT_CHECK_INTERVAL == 0 and not (active & ~absorbing).any():
            break
        shifted = active << np.uint64(1)
        shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
        active &= automaton.stays[current_bytes]
        active |= shifted & automaton.enters[current_bytes]

    states &= automaton.accepting
    matched = np.flatnonzero(states.any(axis=1))
    word_idx = (states[matched] != 0).argmax(axis=1)
    bits = states[matched, word_idx]
    lowest_bit = np.bitwise_count(~bits & (bits - np.uint64(1)))
    glob_idx = np.full(len(subjects), -1)
    glob_idx[length_order[matched]] = automaton.glob_of_state[
        word_idx * 64 + lowest_bit
    ]
    return glob_idx
