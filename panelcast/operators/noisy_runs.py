"""Many noisy forecasts of a district and scorer at once.

The runs of one row differ only in their noise, which hashes of texts give (see
:func:`panelcast.operators.forecast.noise_draws`).  Each task computes the hashes and
the months of all its runs as arrays; no run leaves its row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from panelcast.operators.month_paths import following, latest_values

#: Rows that are computed together; each takes about 1 MB for 100 runs of 132 months.
ROWS = 32

# Constants of MD5 (RFC 1321).
_SINES = np.floor(np.abs(np.sin(np.arange(1, 65))) * 2.0**32).astype(np.uint32)
_TURNS = [[7, 12, 17, 22], [5, 9, 14, 20], [4, 11, 16, 23], [6, 10, 15, 21]]
_WORDS = [(1, 0), (5, 1), (3, 5), (7, 0)]
_START = np.array([0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476], np.uint32)
#: Longer texts take more than one block of 64 bytes.
ONE_BLOCK = 55
#: Texts hashed together: their words stay in a processor's cache.
TOGETHER = 8192


def first_words(blocks: np.ndarray) -> np.ndarray:
    """The first 32 bits (big-endian) of the MD5 of padded texts of one block each,
    given as rows of 64 bytes."""
    return np.concatenate([_first_words(blocks[k:k + TOGETHER]) for k in range(0, len(blocks), TOGETHER)])


def _first_words(blocks: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(blocks.view("<u4").T)
    a, b, c, d = (np.full(words.shape[1], x, np.uint32) for x in _START)
    f, moved = np.empty_like(a), np.empty_like(a)
    for i in range(64):
        part = i // 16
        if part == 0:  # d ^ (b & (c ^ d))
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif part == 1:  # c ^ (d & (b ^ c))
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif part == 2:  # b ^ c ^ d
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:  # c ^ (b | ~d)
            np.invert(d, out=f)
            f |= b
            f ^= c
        step, first = _WORDS[part]
        a += f
        a += words[(step * i + first) % 16]
        a += _SINES[i]
        turn = _TURNS[part][i % 4]
        np.right_shift(a, np.uint32(32 - turn), out=moved)
        a <<= np.uint32(turn)
        a |= moved
        a += b
        a, b, c, d = d, a, b, c
    return (a + _START[0]).byteswap()


def uniforms(name: str, runs: int, months: int) -> np.ndarray:
    """Uniforms in (0, 1) from the texts ``run|name|month|draw``: runs x months x 3."""
    middle = f"|{name}|".encode()
    ends = [f"{month}|{draw}".encode() for month in range(1, months + 1) for draw in range(3)]
    starts = [str(run).encode() for run in range(1, runs + 1)]
    if len(starts[-1]) + len(middle) + len(ends[-1]) > ONE_BLOCK:
        found = np.array([int.from_bytes(hashlib.md5(s + middle + e).digest()[:4], "big")
                          for s in starts for e in ends], np.uint32)
    else:
        blocks = np.zeros((runs, len(ends), 64), np.uint8)
        for k in {len(s) for s in starts}:
            of_length = [i for i, s in enumerate(starts) if len(s) == k]
            rest = [middle + e for e in ends]
            tails = np.frombuffer(b"".join((r + b"\x80").ljust(56 - k, b"\0") + (8 * (k + len(r))).to_bytes(8, "little")
                                           for r in rest), np.uint8).reshape(len(ends), 64 - k)
            heads = np.frombuffer(b"".join(starts[i] for i in of_length), np.uint8).reshape(-1, 1, k)
            rows = slice(of_length[0], of_length[-1] + 1)
            blocks[rows, :, :k], blocks[rows, :, k:] = heads, tails
        found = first_words(blocks.reshape(-1, 64))
    return ((found + 0.5) / 4294967296.0).reshape(runs, months, 3)


def _runs(rows: list[dict], runs: int, model_share: float, length: int) -> np.ndarray:
    """The forecasts of all runs: rows x months x runs."""
    months = len(rows[0]["base"])
    varied, added = np.empty((2, months, len(rows), runs))
    for i, r in enumerate(rows):
        u = uniforms(f"{r['district_code']}|{r['model']}", runs, months).transpose(2, 1, 0)
        varied[:, i] = 1.0 + (u[0] * 2 - 1) * r["var_amp"]
        added[:, i] = np.sqrt(-2.0 * np.log(u[1])) * np.cos(2 * np.pi * u[2]) * r["noise_sd"]
    base, climate, weights = (np.array([r[c] for r in rows], float).T[..., None]
                              for c in ("base", "climate", "state_weights"))
    values, known = latest_values([r["last_values"] for r in rows], length)
    return following(np.repeat(values[..., None], runs, 2), known[:, None], weights, base, climate, model_share,
                     lambda k, p: p * varied[k] + added[k]).transpose(1, 0, 2)


def ranked_runs(runs: int, ranks: list[int], model_share: float, length: int):
    """A function for ``mapInArrow``: for each row an array per rank, the month's
    ``rank``-th smallest forecast of noisy runs with the keys 1 to ``runs``.

    Rows hold ``district_code``, ``model``, ``last_values`` (at most ``length``),
    ``base`` and ``climate`` of each month, ``state_weights``, ``noise_sd`` and ``var_amp``.
    """
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                found = np.sort(_runs(part.to_pylist(), runs, model_share, length), axis=2)
                offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("district_code"), part.column("model"),
                     *(pa.ListArray.from_arrays(offsets, found[:, :, rank - 1].ravel()) for rank in ranks)],
                    names=["district_code", "model", *(f"rank_{rank}" for rank in ranks)])
    return bands
