"""Case and punctuation normalization and n-gram hashing on arrays of Unicode code points."""

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np

SPACE_CODE_POINT = ord(" ")

_BMP_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class TextNormalizer:
    """Normalizes text to lowercase words separated by single spaces. Instantiate once per task.

    Words consist of letters, combining marks and, unless ``digits`` is false, digits.
    """

    def __init__(self, digits: bool = True):
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = codes.view("<U1")
        is_word_char = (
            np.char.isalnum(characters) if digits else np.char.isalpha(characters)
        )
        for code in np.flatnonzero(~is_word_char[:_BMP_SIZE]).tolist():
            is_word_char[code] = unicodedata.category(chr(code)).startswith("M")
        self._table = np.where(is_word_char, codes, np.uint32(SPACE_CODE_POINT))
        for code in np.flatnonzero(is_word_char & np.char.istitle(characters)).tolist():
            self._table[code] = ord(chr(code).lower()[0])

    def locate(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized, space-padded code points and a mask of their source positions.

        The boolean mask applies to the input text with one space added at each end.
        """
        codes = self._table.take(code_points(f" {text} "))
        keep_mask = codes != SPACE_CODE_POINT
        keep_mask[1:] |= codes[:-1] != SPACE_CODE_POINT
        keep_mask[0] = True
        return codes[keep_mask], keep_mask

    def codes(self, text: str) -> np.ndarray:
        """Return the normalized code points with a leading and a trailing space."""
        return self.locate(text)[0]

    def text(self, text: str) -> str:
        """Return the normalized text with a leading and a trailing space."""
        return self.codes(text).tobytes().decode("utf-32-le")


def iter_ngram_hashes(codes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield n-gram hashes in order for n from 1 to ``max_n``. Only the high bits are well mixed."""
    codes = codes.astype(np.uint64)
    hashes = np.ones(len(codes) + 1, np.uint64)
    for offset in range(max_n):
        hashes = hashes[:-1] + codes[offset:]
        hashes *= _HASH_MULTIPLIER
        yield hashes
