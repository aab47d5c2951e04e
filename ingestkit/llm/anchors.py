"""Choose positions of a text by its content, so that equal passages get equal positions."""

from __future__ import annotations

import numpy as np

from ingestkit.llm.shingles import prefix_sums, span_hashes

#: Bits that hold a position while minima are taken; longer texts go piece by piece.
POSITION_BITS = 24


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Sorted positions of the smallest value of every ``width`` neighbouring ones, the last one of equals."""
    piece = 1 << POSITION_BITS
    if len(values) > piece:
        step = piece - width
        return np.unique(np.concatenate([a + window_minima(values[a:a + piece], width) for a in range(0, len(values) - width, step)]))
    n = len(values)
    if not n:
        return np.zeros(0, int)
    width = min(width, n)
    mask = np.uint64(piece - 1)
    grid = np.full((-(-n // width), width), np.iinfo("u8").max, np.uint64)
    grid.ravel()[:n] = values & ~mask | mask - np.arange(n, dtype=np.uint64)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    low = np.minimum(back[:n - width + 1], ahead[width - 1:n])
    low = low[np.r_[True, low[1:] != low[:-1]]]
    return np.unique((mask - (low & mask)).astype("i8"))


def anchors(text: bytes, gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of chosen ``gram``-byte strings, one at least in every ``window`` bytes; and the text's prefix sums."""
    sums = prefix_sums(text)
    start = np.arange(max(0, len(text) - gram + 1))
    hashes = span_hashes(sums, start, start + gram)
    at = window_minima(hashes, window - gram + 1)
    return at, hashes[at], sums
