r"""Byte-level BPE pre-tokenization as a deterministic transducer, evaluated with a parallel prefix scan.

The pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`` looks at most one character
ahead, so nine states suffice. A transition can start a piece at the current character, the previous one, or both.

The text is split into chunks, and each chunk is run from every state to build its state map. Map composition is
associative, so a prefix scan finds each chunk's actual entry state, and all chunks are then replayed in parallel
(Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines", ASPLOS 2014).
"""

from __future__ import annotations

from enum import IntEnum

import numpy as np

CHUNK_LENGTH = 64
_CUT_HERE, _CUT_BEFORE = 1, 2


class CharClass(IntEnum):
    """Character classes that the pattern distinguishes. ``BREAK`` marks the end of a text or a special token."""

    (
        LETTER,
        S_T_M_D,
        R_V,
        E,
        L,
        NUMBER,
        APOSTROPHE,
        SYMBOL,
        SPACE,
        OTHER_SPACE,
        BREAK,
    ) = range(11)


class State(IntEnum):
    """Transducer state, describing the contents of the current piece so far."""

    (
        NOTHING,
        LETTERS,
        NUMBERS,
        SYMBOLS,
        SPACE,
        OTHER_SPACE,
        APOSTROPHE,
        APOSTROPHE_R_V,
        APOSTROPHE_L,
    ) = range(9)


def _transition(state: State, char_class: CharClass) -> tuple[State, int]:
    new_piece_state = {
        CharClass.NUMBER: State.NUMBERS,
        CharClass.APOSTROPHE: State.APOSTROPHE,
        CharClass.SYMBOL: State.SYMBOLS,
        CharClass.SPACE: State.SPACE,
        CharClass.OTHER_SPACE: State.OTHER_SPACE,
        CharClass.BREAK: State.NOTHING,
    }.get(char_class, State.LETTERS)
    continuation_state = (
        State.SYMBOLS if char_class == CharClass.APOSTROPHE else new_piece_state
    )
    match state, char_class:
        case (
            (State.APOSTROPHE, CharClass.S_T_M_D)
            | (State.APOSTROPHE_R_V, CharClass.E)
            | (State.APOSTROPHE_L, CharClass.L)
        ):
            return State.NOTHING, 0
        case State.APOSTROPHE, CharClass.R_V:
            return State.APOSTROPHE_R_V, 0
        case State.APOSTROPHE, CharClass.L:
            return State.APOSTROPHE_L, 0
        case State.APOSTROPHE, CharClass.APOSTROPHE | CharClass.SYMBOL:
            return State.SYMBOLS, 0
        case State.APOSTROPHE_R_V | State.APOSTROPHE_L, _:
            # Not a contraction, so the previous letter started a new word.
            next_state, cut_flags = _transition(State.LETTERS, char_class)
            return next_state, cut_flags | _CUT_BEFORE
        case _, CharClass.BREAK:
            return new_piece_state, _CUT_HERE
        case State.SPACE | State.OTHER_SPACE, CharClass.SPACE | CharClass.OTHER_SPACE:
            return new_piece_state, 0
        case State.SPACE, _:
            return continuation_state, _CUT_BEFORE
        case State.OTHER_SPACE, _:
            return new_piece_state, _CUT_BEFORE | _CUT_HERE
    return (state, 0) if continuation_state == state else (new_piece_state, _CUT_HERE)


# Both tables are indexed by ``char_class * len(State) + state``.
_NEXT, _CUTS = np.array(
    [_transition(state, char_class) for char_class in CharClass for state in State],
    np.uint8,
).T.copy()


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compute an inclusive scan where row i composes state maps 0 to i in order, with linear work and log depth."""
    if len(state_maps) <= 1:
        return state_maps
    prefixes = state_maps.copy()
    prefixes[1::2] = compose_prefixes(
        np.take_along_axis(state_maps[1::2], state_maps[:-1:2], axis=1)
    )
    prefixes[2::2] = np.take_along_axis(state_maps[2::2], prefixes[1:-1:2], axis=1)
    return prefixes


def find_piece_starts(char_classes: np.ndarray) -> np.ndarray:
    """Return the start index of each piece, given the class of each character."""
    padding = np.full(
        CHUNK_LENGTH - len(char_classes) % CHUNK_LENGTH, CharClass.BREAK, np.uint8
    )
    table_offsets = (
        (np.concatenate((char_classes, padding)) * np.uint8(len(State)))
        .reshape(-1, CHUNK_LENGTH)
        .T.copy()
    )

    state_maps = np.arange(len(State), dtype=np.uint8)[:, None]
    for step_offsets in table_offsets:
        state_maps = _NEXT.take(state_maps + step_offsets)
    exit_states = compose_prefixes(state_maps.T)[:, State.NOTHING]

    states = np.insert(exit_states[:-1], 0, State.NOTHING)
    cut_flags = np.empty_like(table_offsets)
    for step, step_offsets in enumerate(table_offsets):
        cut_flags[step], states = _CUTS.take(states + step_offsets), _NEXT.take(
            states + step_offsets
        )
    cut_flags = cut_flags.T.ravel()
    return np.flatnonzero(
        (cut_flags[: len(char_classes)] & _CUT_HERE)
        | (cut_flags[1 : len(char_classes) + 1] & _CUT_BEFORE)
    )
