"""Hashed words, word shingles and MinHash values of one text, with numpy.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Every
word gets a 64-bit polynomial hash from prefix sums over the whole text, so no
Python object is made per word. Very long texts are hashed in slabs.
"""

from __future__ import annotations

import numpy as np

_SLAB = 1 << 20
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[list(b" \t\n\v\f\r")] = False
# Letters, digits and all bytes of other characters: words without punctuation.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[list(b"abcdefghijklmnopqrstuvwxyz0123456789") + list(range(128, 256))] = True
_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(size: int) -> None:
    """Powers of the hash base and of its inverse, for texts of ``size`` bytes."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 1 << 14)
        for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slab_runs(data: bytes, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(data, np.uint8)
    padded = np.zeros(len(codes) + 2, np.int8)
    padded[1:-1] = inside[codes]
    edges = np.diff(padded)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    _grow(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _powers[:len(codes)], out=sums[1:])
    scale = _inverses[np.minimum(starts, max(len(codes) - 1, 0))]
    return mix((sums[ends] - sums[starts]) * scale + (ends - starts).astype(np.uint64)), starts, ends


def runs(text: bytes, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the longest runs of bytes that ``inside``, a
    table of 256 booleans, allows. A-Z count as a-z; offsets are in bytes."""
    text = text.lower()  # on bytes: A-Z only
    if len(text) <= _SLAB:
        return _slab_runs(text, inside)
    parts, start = [], 0
    while start < len(text):
        end = min(start + _SLAB, len(text))
        while end < len(text) and inside[text[end]]:
            end += 1
        hashes, starts, ends = _slab_runs(text[start:end], inside)
        parts.append((hashes, starts + start, ends + start))
        start = end
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of the UTF-8 ``text``, in order."""
    return runs(text, _WORD_BYTES)[0]


def shingle_sequence(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order. Fewer words make one
    shingle together; no words make none."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    total = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k:n - width + 1 + k] * _POSITION[k]
    return mix(total)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct shingles of a text; empty for NULL."""
    return np.unique(shingle_sequence(word_hashes(text or b""), size))


class MinHasher:
    """``count`` hash functions over 64-bit shingles."""

    def __init__(self, count: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.flips = rng.integers(0, 2**63, count, dtype=np.uint64)
        self.factors = rng.integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def values(self, shingles: np.ndarray) -> np.ndarray:
        """A row per shingle, a column per function."""
        return (shingles[:, None] ^ self.flips) * self.factors

    def minima(self, shingles: np.ndarray, rows: int = 4096) -> np.ndarray:
        """The smallest value of each function over a set that is not empty."""
        return np.min([self.values(shingles[i:i + rows]).min(axis=0)
                       for i in range(0, len(shingles), rows)], axis=0)
