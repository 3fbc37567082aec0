"""Vectorized word tokenization for batches of texts, producing arrays of offsets and hashes.

A word is a run of Unicode letters, marks and digits. Case and separators are ignored.
"""

import functools
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np

from evenkeel.llm.arrays import prefix_sums, mix64

# An odd base is invertible modulo 2**64, which allows position-independent polynomial hashes.
_HASH_BASE = 0x9E3779B97F4A7C15

# All letters and digits are in the first four Unicode planes.
LETTER_PLANES_END = 0x40000


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = 1 + prefix_sums(np.array([len(text) + 1 for text in texts]))
        lowercased = self._folded = _lowercase_table().take(self.codes)
        in_word = lowercased != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first_of_text = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first_of_text)
        powers, self._inverse_powers = _powers(len(lowercased).bit_length())
        self._sums = prefix_sums(lowercased * powers[: len(lowercased)], np.uint64)

    @functools.cached_property
    def text_numbers(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(
        self, prefix_length: int | None = None, chosen: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a 64-bit hash of each selected word, or its first ``prefix_length`` characters."""
        starts = self.starts[chosen]
        ends = self.ends[chosen]
        if prefix_length is not None:
            ends = np.minimum(ends, starts + prefix_length)
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def spellings(self, chosen: np.ndarray) -> list[str]:
        """Return the selected words lowercased. Each retokenizes to one word with the same hash."""
        lowercased = self._folded.tobytes().decode("utf-32-le")
        spans = zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())
        return [lowercased[start:end] for start, end in spans]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width``-word shingle hash at each position and a mask of valid starts.

        A text shorter than ``width`` words is treated as a single shingle.
        """
        hashes = self.hashes()
        n_remaining = self.first_of_text[1:][self.text_numbers] - np.arange(len(hashes))
        shingles = hashes.copy()
        for offset in range(1, width):
            shingles *= np.uint64(_HASH_BASE)
            shingles[:-offset] += hashes[offset:] * (n_remaining[:-offset] > offset)
        is_start = n_remaining >= width
        is_start[self.first_of_text[:-1][self.counts > 0]] = True
        return mix64(shingles), is_start


@functools.cache
def _lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or 0 for separators."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in range(LETTER_PLANES_END):
        if unicodedata.category(chr(code_point))[0] in "LMN":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


@functools.lru_cache(maxsize=2)
def _powers(n_bits: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(2**n_bits, base, np.uint64)) for base in bases)
