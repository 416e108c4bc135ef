"""64-bit hashes of the words of many texts at once, in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.random.default_rng(5).integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of an odd factor and of its inverse, modulo 2**64."""
    if len(_tables[0]) < n:
        size = 1 << n.bit_length()
        for k, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _tables[k] = np.cumprod(steps)
    return _tables


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_prefixes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of a row of bytes, modulo 2**64."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * powers(len(data) + 1)[0][:len(data)], out=out[1:])
    return out


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a row of bytes start and end; words stand between
    ASCII blanks."""
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray) -> np.ndarray:
    """A hash of each word, equal for equal words."""
    starts, ends = word_spans(data)
    sums = byte_prefixes(data)
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1)[1][starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; none for fewer words."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n + 1 - size])


def groups_of_texts(texts: list[str | None], lower: bool = False,
                    size: int = 1 << 20) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Word hashes of each text, for groups of texts of about ``size`` bytes, with
    the number of the first text of a group."""
    at = 0
    while at < len(texts):
        first, raw, total = at, [], 0
        while at < len(texts) and (not raw or total < size):
            data = (texts[at] or "").encode("utf-8", "surrogatepass")
            raw.append(data.lower() if lower else data)
            total += len(data) + 1
            at += 1
        joined = np.frombuffer(b"\n".join(raw), np.uint8)
        starts, _ = word_spans(joined)
        ends = np.cumsum([len(r) + 1 for r in raw])
        cuts = np.searchsorted(starts, ends[:-1])
        yield first, np.split(hash_words(joined), cuts)
