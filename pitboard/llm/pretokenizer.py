r"""Pre-tokenize texts into pieces for byte-level BPE without a regex engine.

The pieces are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a symbol: its character class, refined by a two-character lookahead. A small
state machine over these symbols detects piece boundaries. Each symbol defines a state transition
function, and composition is associative, so a prefix scan computes all states in a few array passes.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from pitboard.llm.arrays import to_ragged_bytes
from pitboard.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    character_classes,
    to_code_points,
)

# Suffixes that form a single piece with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Symbols in addition to the four character classes: a space or other whitespace before a
# non-whitespace character, an apostrophe before a one- or two-letter contraction, and end of text.
LEADING_BLANK, LAST_SPACE, SHORT_APOSTROPHE, LONG_APOSTROPHE, END = range(
    SPACE + 1, SPACE + 6
)
SYMBOLS = range(END + 1)

# Additional states. Each character class also serves as the state "inside a run of this class".
BETWEEN, AFTER_BLANK, ONE_LETTER_DUE, TWO_LETTERS_DUE = range(SPACE + 1, SPACE + 5)
STATES = range(TWO_LETTERS_DUE + 1)


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bounds of all pieces and the piece-index bounds of each text."""
    code_points, bounds = to_code_points(texts)
    symbols = _classify_code_points(code_points, bounds[1:] - 1)
    function_ids, composition_table, end_states, starts_piece = (
        _build_transition_tables()
    )
    states = np.full(len(symbols), BETWEEN, np.uint8)
    states[1:] = end_states.take(
        _prefix_scan(function_ids.take(symbols[:-1]), composition_table)
    )
    is_start = starts_piece.take(states * np.uint8(len(SYMBOLS)) + symbols)

    data, byte_bounds = to_ragged_bytes(texts)
    is_boundary = np.append(data & 0xC0 != 0x80, False)
    is_boundary[is_boundary] = is_start[symbols != END]
    is_boundary[-1] = True
    piece_bounds = np.flatnonzero(is_boundary)
    return piece_bounds, np.searchsorted(piece_bounds, byte_bounds)


def _classify_code_points(code_points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    symbols = character_classes().take(code_points)
    is_space = symbols == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    symbols[last_spaces] = np.where(
        code_points[last_spaces] == ord(" "), LEADING_BLANK, LAST_SPACE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        symbols[matches] = (
            SHORT_APOSTROPHE if len(contraction) == 1 else LONG_APOSTROPHE
        )
    symbols[ends] = END
    return symbols


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether ``symbol`` starts a new piece."""
    if symbol in (END, LAST_SPACE):
        return BETWEEN, True
    if symbol == LEADING_BLANK:
        return AFTER_BLANK, True
    if symbol in (SHORT_APOSTROPHE, LONG_APOSTROPHE):
        if state in (OTHER, AFTER_BLANK):
            return OTHER, False
        return (ONE_LETTER_DUE if symbol == SHORT_APOSTROPHE else TWO_LETTERS_DUE), True
    if symbol == LETTER and state in (ONE_LETTER_DUE, TWO_LETTERS_DUE):
        return (BETWEEN if state == ONE_LETTER_DUE else ONE_LETTER_DUE), False
    follows_blank = state == AFTER_BLANK and symbol in (LETTER, NUMBER, OTHER)
    return symbol, not (state == symbol or follows_blank)


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate the few dozen transition functions that symbol sequences can produce.

    Returns the function id of each symbol, the pairwise composition table, the state each function
    reaches from ``BETWEEN``, and piece-start flags indexed by state and symbol.
    """

    def compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    symbol_functions = [
        tuple(_transition(state, symbol)[0] for state in STATES) for symbol in SYMBOLS
    ]
    closure = set(symbol_functions)
    while (
        new_functions := {
            compose(first, second) for first in closure for second in symbol_functions
        }
        - closure
    ):
        closure |= new_functions
    function_ids = {function: idx for idx, function in enumerate(sorted(closure))}
    composition_table = [
        [function_ids[compose(first, second)] for second in function_ids]
        for first in function_ids
    ]
    return (
        np.array([function_ids[function] for function in symbol_functions], np.uint16),
        np.array(composition_table, np.uint16),
        np.array([function[BETWEEN] for function in function_ids], np.uint8),
        np.array(
            [[_transition(state, symbol)[1] for symbol in SYMBOLS] for state in STATES]
        ),
    )


def _prefix_scan(function_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compose every prefix in linear work: combine adjacent pairs, recurse, then fill in the rest."""
    if len(function_ids) < 2:
        return function_ids

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return composition_table.take(
            first[: len(second)] * np.uint16(len(composition_table)) + second
        )

    prefixes = function_ids.copy()
    prefixes[1::2] = pair_prefixes = _prefix_scan(
        compose(function_ids[0::2], function_ids[1::2]), composition_table
    )
    prefixes[2::2] = compose(pair_prefixes, function_ids[2::2])
    return prefixes
