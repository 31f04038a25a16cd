"""Conversion of text to code point arrays, and lookup tables for Unicode properties."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitboard.llm.arrays import lengths_to_bounds, to_ragged_bytes

LETTER, NUMBER, OTHER, SPACE = range(4)

# The code points with the Unicode property White_Space.
ASCII_WHITESPACE = (*range(0x09, 0x0E), 0x20)
NON_ASCII_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null texts to a ragged array of code points, appending a newline to each row.

    The newline prevents a run of letters from spanning two texts.
    """
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    joined = str(to_ragged_bytes(terminated)[0], "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, lengths_to_bounds(pc.utf8_length(terminated).to_numpy())


@cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point, using the interpreter's Unicode version."""
    characters = _all_characters()
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[np.char.isnumeric(characters)] = NUMBER
    classes[np.char.isalpha(characters)] = LETTER
    classes[[*ASCII_WHITESPACE, *NON_ASCII_WHITESPACE]] = SPACE
    return classes


@cache
def capitals() -> np.ndarray:
    """Return a mask of the code points that are uppercase letters."""
    return np.char.isupper(_all_characters()) & (character_classes() == LETTER)


@cache
def folding(*included_classes: int) -> np.ndarray:
    """Return a table mapping code points in the given classes to lowercase and all others to 0."""
    folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase = np.flatnonzero(capitals())
    folded[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    folded[~np.isin(character_classes(), included_classes)] = 0
    return folded


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
