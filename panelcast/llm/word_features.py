"""CRC-32 values of all runs of one to three words, for many texts at once.

The CRC of a joined string follows from that of its first part, carried over as
many zero bytes as the rest has, and that of the rest.  So each word is read once,
and each run takes a few table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np

#: Bytes that belong to words: digits, small letters and everything beyond ASCII.
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b > 127 for b in range(256)])
#: Words up to this length are read side by side, longer ones singly.
_SHORT = 24
#: Words handled at a time, and bytes of texts joined for that.
SLICE, GROUP = 1 << 17, 1 << 20


def _byte_steps() -> np.ndarray:
    """What a CRC's lowest byte adds when the CRC moves on by a byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _byte_steps()


def _carry_table() -> np.ndarray:
    """For each number of zero bytes up to a short word's and a space, and each value
    of each byte of a CRC, what it becomes over these bytes."""
    rows = [np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])]
    for _ in range(_SHORT + 1):
        rows.append(_STEPS[rows[-1] & 255] ^ (rows[-1] >> 8))
    return np.concatenate(rows)


_CARRIED = _carry_table()


def _carry(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC carried over ``lengths`` zero bytes."""
    at = np.minimum(lengths, _SHORT + 1) * 1024
    out = _CARRIED[at + (crc & 255)]
    for k in range(1, 4):
        out ^= _CARRIED[at + ((crc >> np.uint32(8 * k)) & 255) + 256 * k]
    return out


def _word_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC of each word."""
    falling = -np.minimum(lengths, _SHORT + 1).astype(np.int8)
    order = np.argsort(falling, kind="stable")
    falling, at = falling[order], starts[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(_SHORT):
        many = np.searchsorted(falling, -k)  # words that have a byte k
        crc[:many] = _STEPS[(crc[:many] ^ data[at[:many] + k]) & 255] ^ (crc[:many] >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~crc
    for k in np.flatnonzero(lengths > _SHORT):
        out[k] = crc32(data[starts[k]:starts[k] + lengths[k]])
    return out


def _runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """CRCs of the runs of one, two and three words that start at each word."""
    runs = words = _word_crcs(data, starts, lengths)
    yield runs
    after_space = words ^ _carry(np.full(len(words), crc32(b" "), np.uint32), lengths)
    long = np.flatnonzero(lengths > _SHORT)
    for size in (1, 2):
        before = runs[:-1]
        runs = _carry(before, lengths[size:] + 1) ^ after_space[size:]
        for k in long[long >= size]:
            word = data[starts[k]:starts[k] + lengths[k]]
            runs[k - size] = crc32(word, crc32(b" ", int(before[k - size])))
        yield runs


def _groups(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in small letters, in groups of about GROUP bytes, each with the number of
    its first text."""
    first, raw, total = 0, [], 0
    for k, text in enumerate(texts):
        raw.append((text or "").encode("utf-8", "surrogatepass").lower())
        total += len(raw[-1])
        if total >= GROUP or k == len(texts) - 1:
            yield first, raw
            first, raw, total = k + 1, [], 0


def run_crcs(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The CRCs of all runs of one to three words of ``texts``, in parts: the number of
    words in a run, and for each run the number of its text and its CRC.

    Words consist of digits, ASCII letters, taken as small ones, and characters
    beyond ASCII; a run's words are joined by one space.
    """
    for first, raw in _groups(texts):
        data = np.frombuffer(b"\n".join(raw), np.uint8)
        inside = np.concatenate([[False], _IN_WORD[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        text = first + np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts, side="right")
        for k in range(0, len(starts), SLICE):
            part = slice(k, k + SLICE + 2)  # runs may end in the next slice
            of = text[part]
            for size, crcs in enumerate(_runs(data, starts[part], lengths[part]), 1):
                whole = np.flatnonzero(of[:len(crcs)] == of[size - 1:])
                whole = whole[:np.searchsorted(whole, SLICE)]
                yield size, of[whole], crcs[whole]
