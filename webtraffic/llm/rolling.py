"""Rabin-Karp fingerprints of words and of word sequences, for many texts at once.

A sequence's fingerprint is a difference of two prefix polynomials, divided by
the power at its start, so any window costs the same however long it is.
Arithmetic is modulo 2**64, where every odd base has an inverse.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
BLOCK_BYTES = 1 << 20
WORD, BLANK, BREAK = 0, 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of a list of texts, in order."""

    hashes: tuple[np.ndarray, ...]  # one fingerprint per base
    text: np.ndarray  # number of the word's text
    piece: np.ndarray  # breaks before the word: words of one piece follow each other
    start: np.ndarray  # first byte, counted over the texts joined by one byte each
    end: np.ndarray


def byte_classes(blanks: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte is: part of a word, a blank between words, or a break between pieces."""
    classes = np.zeros(256, np.uint8)
    classes[list(blanks)] = BLANK
    classes[list(breaks)] = BREAK
    return classes


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Windows:
    """Fingerprints of any windows ``[start, end)`` over a sequence of values."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, base: int):
        powers, self.inverses = self._up_to(len(values), base)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    @classmethod
    def _up_to(cls, n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse; those for usual blocks are kept."""
        if base in cls._powers and n < len(cls._powers[base][0]):
            return cls._powers[base]
        both = []
        for factor in (base, pow(base, -1, 1 << 64)):
            powers = np.full(max(n, BLOCK_BYTES + 256) + 1, factor, np.uint64)
            powers[0] = 1
            both.append(np.multiply.accumulate(powers))
        if n <= BLOCK_BYTES + 256:
            cls._powers[base] = tuple(both)
        return tuple(both)


def hashed_words(texts: Sequence[str | None], classes: np.ndarray, bases: Sequence[int] = BASES[:1]) -> Words:
    """Fingerprints of all words, with A-Z in lower case; null texts have none.

    A line feed must not be part of a word.  Texts are read in blocks of about
    1 MB that end between words, so a long text needs little more memory than
    the arrays returned.
    """
    encoded = [(text or "").encode() for text in texts]
    text_ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
    data = b"\n".join(encoded)
    parts, at, breaks = [], 0, 0
    while at < len(data):
        stop = min(at + BLOCK_BYTES, len(data))
        while stop < len(data) and classes[data[stop]] == WORD:
            stop += 1
        values = _LOWER[np.frombuffer(data, np.uint8, stop - at, at)]
        kinds = classes[values]
        edges = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        pieces = np.cumsum(kinds == BREAK)
        # One more than the byte, or a word would equal itself with zero bytes at its end.
        numbers = values.astype(np.uint64) + np.uint64(1)
        parts.append((start + at, end + at, pieces[start] + breaks, *(Windows(numbers, base)(start, end) for base in bases)))
        breaks += int(pieces[-1])
        at = stop
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(tuple(np.zeros(0, np.uint64) for _ in bases), none, none, none, none)
    start, end, piece, *hashes = (np.concatenate(column) for column in zip(*parts))
    return Words(tuple(hashes), np.searchsorted(text_ends, start, "right"), piece, start, end)
