"""Vectorized tokenization of text into 64-bit word hashes, and sliding-window operations over them."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from etalage.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark regex for a word: a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITE_SPACE = " \t\n\v\f\r"
_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def as_written(character: str) -> str:
    """Map ASCII whitespace to a space and leave other characters unchanged."""
    return " " if character in _WHITE_SPACE else character


def ascii_lower_case(character: str) -> str:
    """Like ``as_written``, but also lowercase A to Z."""
    return as_written(character).lower() if character.isascii() else character


def letters_and_digits(character: str) -> str:
    """Lowercase alphanumeric characters of any script and map everything else to a space."""
    return character.lower()[0] if character.isalnum() else " "


class Words(NamedTuple):
    """The word hashes of a text, with the start and end character offsets of each word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordTokenizer:
    """Splits text into words. ``normalize_char`` maps a character to its normalized form, or a delimiter to a space."""

    def __init__(self, normalize_char: Callable[[str], str]):
        self._fold = normalize_char
        self._folded_codes = np.zeros(0, np.uint32)

    def words(self, text: str) -> Words:
        """Tokenize ``text`` into word hashes and offsets."""
        code_points = self._codes(text)
        in_word = code_points != _SPACE_CODE_POINT
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        lengths = ends - starts
        word_offsets = lengths.cumsum() - lengths
        word_chars = code_points[in_word]
        char_positions = np.arange(len(word_chars)) - word_offsets.repeat(lengths)
        packed_chars = (char_positions << _CODE_POINT_BITS | word_chars).view(np.uint64)
        return Words(
            np.add.reduceat(splitmix64(packed_chars), word_offsets), starts, ends
        )

    def spaced(self, text: str) -> str:
        """Return the normalized words of ``text``, separated and surrounded by single spaces."""
        code_points = self._codes(text)
        in_word = code_points != _SPACE_CODE_POINT
        return " " + code_points[1:][in_word[1:] | in_word[:-1]].tobytes().decode(
            "utf-32-le"
        )

    def _codes(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        if uncached := range(len(self._folded_codes), code_points.max() + 1):
            normalized = np.array(
                [ord(self._fold(chr(code_point))) for code_point in uncached], np.uint32
            )
            self._folded_codes = np.concatenate([self._folded_codes, normalized])
        return self._folded_codes.take(code_points)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash every window of ``width`` words, given the hashes of all windows of ``current_width`` words."""
    return _widen_windows(hashes, current_width, width, _combine_hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes. Identical windows select the same offset."""
    packed_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    return (_widen_windows(packed_keys, 1, width, np.minimum) & _LOW_32_BITS_MASK).view(
        np.int64
    )


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that are present in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _widen_windows(
    values: np.ndarray, current_width: int, width: int, combine: Callable
) -> np.ndarray:
    """Widen windows to ``width`` by repeatedly combining each with a later adjacent or overlapping window."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * np.uint64(0xBF58476D1CE4E5B9) + right
    return combined ^ combined >> np.uint64(29)
