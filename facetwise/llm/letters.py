"""Normalize text into arrays of lowercase code points."""

import unicodedata

import numpy as np

SPACE = ord(" ")
# Unicode has no letters or digits beyond its fourth plane.
_CODE_POINT_LIMIT = 0x40000


class CharacterNormalizer:
    """Lowercases characters in the given Unicode general categories and replaces all others with spaces.

    ``categories`` holds category initials, such as L for letters, M for marks and N for numbers. Each
    character maps to exactly one code point, so offsets in the output match offsets in the input.
    """

    def __init__(self, categories: str) -> None:
        characters = map(chr, range(_CODE_POINT_LIMIT))
        normalized = (
            (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in categories
                else SPACE
            )
            for char in characters
        )
        self._table = np.fromiter(normalized, "<u4")

    def __call__(self, text: str) -> np.ndarray:
        return self._table.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
