"""Sort all suffixes of a sequence and tell how much neighbours in that order have in common.

Sequences hold numbers from 0 on and end with a 0 that stands nowhere else.
"""

from __future__ import annotations

import numpy as np


def induced(text: np.ndarray, rising: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from the order of those that start at a local minimum."""
    ends = np.cumsum(np.bincount(text))
    first = text[chosen]
    by_symbol = np.argsort(first, kind="stable")
    first = first[by_symbol]
    order = np.full(len(text), -1)
    order[ends[first] - np.searchsorted(first, first, "right") + np.arange(len(first))] = chosen[by_symbol]
    # the symbol before each suffix, if it starts a falling or a rising one; the last entry stands for an empty place
    before, rises = np.append(-1, text[:-1]), np.append(False, rising[:-1])
    falling, rising = (np.append(np.where(wanted, before, -1), -1).tolist() for wanted in (~rises, rises))
    order, head, tail = order.tolist(), [0, *ends[:-1].tolist()], ends.tolist()
    for i in order:  # grows while it is read
        if (symbol := falling[i]) >= 0:
            order[head[symbol]] = i - 1
            head[symbol] += 1
    for i in reversed(order):
        if (symbol := rising[i]) >= 0:
            tail[symbol] = place = tail[symbol] - 1
            order[place] = i - 1
    return np.array(order)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by induced sorting."""
    n = len(text)
    if n == 1:
        return np.zeros(1, int)
    step = np.diff(text)
    change = np.minimum.accumulate(np.where(step != 0, np.arange(n - 1), n)[::-1])[::-1]
    rising = np.append(step[change] > 0, True)
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    is_minimum = np.zeros(n, bool)
    is_minimum[minima] = True

    order = induced(text, rising, minima)
    order = order[is_minimum[order]]
    size = np.zeros(n, int)
    size[minima] = np.diff(minima, append=n - 1) + 1
    new = np.append(True, size[order[1:]] != size[order[:-1]])
    alike = np.flatnonzero(~new)  # of equal length: compared symbol by symbol
    if len(alike):
        sizes = size[order[alike]]
        begin = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(begin, sizes)
        differs = text[np.repeat(order[alike], sizes) + inside] != text[np.repeat(order[alike - 1], sizes) + inside]
        new[alike] = np.logical_or.reduceat(differs, begin)
    if not new.all():
        names = np.zeros(n, int)
        names[order] = np.cumsum(new) - 1
        order = minima[suffix_array(names[minima])]
    return induced(text, rising, order)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each start in the text, how many symbols its suffix shares with the one before it in ``order``.

    A suffix shares one symbol less than the suffix that begins a place earlier, unless the symbols
    before the two compared suffixes differ; only then are symbols read.
    """
    before = np.zeros(len(text), int)
    before[order[1:]] = order[:-1]
    at = np.arange(len(text))
    fresh = (at == 0) | (before == 0) | (text[at - 1] != text[before - 1])
    fresh[-1] = True
    shared, live, length = np.zeros(len(text), int), np.flatnonzero(fresh[:-1]), 0
    while len(live):
        live = live[text[live + length] == text[before[live] + length]]
        length += 1
        shared[live] = length
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return shared[last] - (at - last)
