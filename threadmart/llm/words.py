"""Vectorized, case-insensitive word tokenization of text batches into arrays of 64-bit hashes and offsets."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from threadmart.llm.arrays import mix64

_HASH_BASE = 0x9FB21C651E98DF25
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_POWER_CACHE_SIZE = 1 << 20

_GAP, _LETTER, _IDEOGRAPH = 0, 1, 2
# Kana and Han, which are written without spaces.
_UNSPACED_SCRIPTS = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x323B0))


@cache
def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def _lowercase_table() -> np.ndarray:
    """Map each code point to its lowercase code point plus one, so that no character hashes to zero."""
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint64)
    uppercase_codes = np.flatnonzero(np.strings.isupper(_all_characters()))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) + 1 for code in uppercase_codes]
    return table


@cache
def _char_class_table(punctuation: bool) -> np.ndarray:
    if punctuation:
        return np.where(np.strings.isspace(_all_characters()), _GAP, _LETTER).astype(
            np.uint8
        )
    table = np.where(np.strings.isalnum(_all_characters()), _LETTER, _GAP).astype(
        np.uint8
    )
    table[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = _LETTER
    for start, end in _UNSPACED_SCRIPTS:
        table[start:end] *= _IDEOGRAPH
    return table


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_POWER_CACHE_SIZE, base, np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else np.cumprod(np.full(count, base, np.uint64))
    )


class TokenizedTexts:
    """The words of ``texts`` as one flat sequence, where text ``i`` covers indices ``bounds[i]:bounds[i + 1]``.

    A word is a run of letters, combining marks and digits, or a single ideograph. If ``punctuation``
    is set, texts are split on whitespace instead.
    """

    def __init__(self, texts: Sequence[str], punctuation: bool = False) -> None:
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.int32
        )
        char_classes = _char_class_table(punctuation).take(code_points)
        boundaries = np.flatnonzero(
            (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _IDEOGRAPH)
        )
        self._starts = boundaries[char_classes[1:][boundaries] != _GAP] + 1
        self._ends = boundaries[char_classes[boundaries] != _GAP] + 1
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._starts, self._origins)
        # Prefix sums give the polynomial hash of any substring with one subtraction and one multiplication.
        self._sums = _lowercase_table().take(code_points)
        self._sums *= _powers(_HASH_BASE, len(code_points))
        np.cumsum(self._sums, out=self._sums)
        self._before = self._sums[self._starts - 1]
        self._scales = _powers(_HASH_BASE_INVERSE, len(code_points))[self._starts]

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._hashes_up_to(self._ends)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word."""
        return self._hashes_up_to(np.minimum(self._ends, self._starts + length))

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        remaining = self.bounds[1:][self.owners] - np.arange(len(self))
        grams = self.hashes.copy()
        for step in range(1, n):
            grams[:-step] += (
                self.hashes[step:]
                * np.uint64(pow(_HASH_BASE, step, 1 << 64))
                * (remaining[:-step] > step)
            )
        return mix64(grams)

    def span(self, start_word: int, end_word: int) -> dict[str, int]:
        """Convert a word range to ``start`` and exclusive ``end`` code point offsets within its text."""
        offset = self._origins[self.owners[start_word]]
        return {
            "start": int(self._starts[start_word] - offset),
            "end": int(self._ends[end_word - 1] - offset),
        }

    def touched_by(self, spans: Sequence[Sequence[dict[str, int]]]) -> np.ndarray:
        """Return a mask of the words that overlap any span listed for their text."""
        overlaps = np.zeros(len(self), bool)
        for offset, end_word, text_spans in zip(self._origins, self.bounds[1:], spans):
            for span in text_spans:
                start_word = np.searchsorted(
                    self._ends, offset + span["start"], "right"
                )
                overlaps[
                    start_word : min(
                        end_word, np.searchsorted(self._starts, offset + span["end"])
                    )
                ] = True
        return overlaps

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends - 1] - self._before) * self._scales)
