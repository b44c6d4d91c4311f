"""Texts as NumPy arrays: words, hashes of words and hashes of sequences.

A batch of texts is one array of UTF-8 bytes with document boundaries.  All
hashes are polynomials over 64-bit codes, taken from one running sum, so the
hash of any stretch costs a few array operations whatever its length.
Equal stretches have equal hashes; different ones collide with a chance of
about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(2024)
#: A random code for each byte value.
BYTE_CODES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(1, 2**63, dtype=np.uint64)) * 2 + 1
_POWERS: dict[int, np.ndarray] = {}
_byte = np.arange(256)
WHITE_SPACE = np.isin(_byte, [0x20, *range(0x09, 0x0E)])
#: Also every byte of a non-ASCII character.
LETTERS_AND_DIGITS = (((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x41) & (_byte <= 0x5A))
                      | ((_byte >= 0x61) & (_byte <= 0x7A)) | (_byte >= 0x80))
#: The codes with A-Z taken as a-z.
LOWERED = BYTE_CODES[np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte)]


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n, modulo 2**64."""
    if len(_POWERS.get(base, ())) <= n:
        steps = np.full(n + 1, base % 2**64, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][: n + 1]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset where each begins, with the
    total length at the end.  Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of documents with at most ``most`` bytes; a longer one is alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the word index where each document
    begins.  ``in_word`` tells for each byte value whether it belongs to a word."""
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(begin, offsets)


def mixed_bits(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Hasher:
    """Hashes of any stretches of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, len(codes))[:-1], out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 2**64), len(codes))

    def stretch(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed_bits((self.sums[end] - self.sums[first]) * self.back[first])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` codes from each position that has as many."""
        n = max(0, len(self.sums) - length)
        return mixed_bits((self.sums[length:] - self.sums[:n]) * self.back[:n])


def word_codes(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
               codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """One 64-bit code per word."""
    return Hasher(codes[data]).stretch(begin, end)
