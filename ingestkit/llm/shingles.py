"""Hash the words and word shingles of a text with whole-array arithmetic."""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 4
_draw = np.random.default_rng(11)
#: Random value of every byte, an odd base for positions, and an odd factor per word of a shingle; any fixed values do.
BYTE_VALUES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
WORD_FACTORS = _draw.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[*b"\t\n\v\f\r "]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(text: bytes) -> np.ndarray:
    """Sums from which :func:`span_hashes` takes the hash of any stretch of the text."""
    data = np.frombuffer(text, np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches ``start .. end``; equal bytes give equal hashes anywhere."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def word_edges(text: bytes) -> np.ndarray:
    """Start and end of every run of characters other than ASCII white space, in turn."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = SPACE[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(space[1:] != space[:-1])


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of every such run, in order."""
    if not text:
        return np.zeros(0, np.uint64)
    edges = word_edges(text)
    return span_hashes(prefix_sums(text), edges[::2], edges[1::2])


def shingle_set(text: str | None, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; the letters A-Z are lower-cased.

    A text with fewer words is one shingle, a text without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += words[k:k + n] * WORD_FACTORS[k]
    return np.unique(mix(total))
