"""Groups of equal strings in a text by breadth-first backward extension on its
Burrows-Wheeler transform.

Suffixes in sorted order form an interval for every string that occurs.  Putting
one more character in front of a string leads to other intervals; taking strings
by increasing length, each new end of an interval tells the length of the common
prefix of the two suffixes beside it.  Lengths come out in increasing order, so
the search stops at the wanted length, and suffixes that no end separates by then
share a prefix of at least that length.
"""

from __future__ import annotations

import numpy as np


def _sorted_rotations(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text in the order of the ``depth`` or more bytes that follow
    them (around the end), and each place's position in that order."""
    n = len(data)
    around = np.concatenate([data, np.resize(data, 8)])
    keys, sorted_by = np.zeros(n, np.uint64), 8
    for k in range(8):
        keys = keys << np.uint64(8) | around[k:k + n]
    while True:
        order = np.argsort(keys)
        found = keys[order]
        new = np.concatenate([[0], (found[1:] != found[:-1]).astype(np.uint64)]).astype(np.uint64)
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new, dtype=np.uint64)
        if sorted_by >= depth:
            place = np.empty(n, np.int64)
            place[order] = np.arange(n)
            return order, place
        keys, parts = rank, 3 if n < 1 << 21 else 2  # as many ranks as 64 bits hold
        for k in range(1, parts):
            keys = keys * np.uint64(n) + np.roll(rank, -(k * sorted_by % n))
        sorted_by *= parts


def equal_strings(data: np.ndarray, length: int) -> np.ndarray:
    """A number for each place of ``data``; places have the same number if and only
    if the ``length`` bytes from there on are equal (read around the end)."""
    n = len(data)
    order, place = _sorted_rotations(data, length)
    before = order - 1  # -1 is the last place: the text is read around its end
    first = data[order]
    step = place[before]  # where a suffix leads when its character before is added
    ends = np.zeros(n + 1, bool)
    ends[[0, n]] = True
    owner = np.full(n + 1, -1)
    low, high, used = np.array([0]), np.array([n]), 0
    for _ in range(length):
        if not len(low):
            break
        width = high - low
        inside = np.arange(width.sum()) + np.repeat(low - np.cumsum(width) + width, width)
        rows = step[inside]
        owner[rows] = np.repeat(np.arange(used, used + len(low)), width)
        used += len(low)
        # neighbours belong together if they came from one interval by one character
        after, previous = np.minimum(rows + 1, n - 1), np.maximum(rows - 1, 0)
        mine = owner[rows]
        is_end = (rows == n - 1) | (owner[after] != mine) | (first[after] != first[rows])
        is_start = (rows == 0) | (owner[previous] != mine) | (first[previous] != first[rows])
        low, high = np.sort(rows[is_start]), np.sort(rows[is_end]) + 1
        new = ~ends[high]
        low, high = low[new], high[new]
        ends[high] = True
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(ends[:-1])
    return group
