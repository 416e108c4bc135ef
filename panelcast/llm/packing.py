"""Packing of tokenized documents into training windows of a fixed size.

Each document goes, as it arrives, into the fill level that keeps the sum of
squared counts of partially filled windows smallest.  Levels that hold many
windows are so drawn from and levels that hold few are fed, which keeps a
partner at hand for every remainder and leaves little padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.encoding import encoder
from panelcast.llm.tables import arrow_rows, read_documents
from panelcast.session import ship_package

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class LevelArray:
    """Open windows by fill level, and the choice of a level for a length."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list]] = defaultdict(list)

    def choose(self, length: int) -> int:
        """The level (0: a new window) whose use leaves the smallest sum of
        squared counts; among equals, the fullest."""
        counts = self.counts
        top = self.size - length
        before, after = counts[:top + 1], counts[length:]
        change = 2 * (after - before) + 2
        change[top] = 1 - 2 * before[top]  # a full window no longer counts
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[length] + 1 if top else 0
        return top - int(change[::-1].argmin())

    def place(self, piece: tuple, length: int) -> list | None:
        """Put ``piece`` into a window; the window, if that fills it."""
        level = self.choose(length)
        window = self.windows[level].pop() if level else []
        if level:
            self.counts[level] -= 1
        window.append(piece)
        if level + length == self.size:
            return window
        self.counts[level + length] += 1
        self.windows[level + length].append(window)
        return None

    def rest(self) -> list[tuple]:
        """The pieces of all windows still open, fullest first."""
        return [p for level in sorted(self.windows, reverse=True)
                for w in self.windows[level] for p in w]


def _recut(pieces: list[tuple], size: int) -> Iterator[list[tuple]]:
    """Pieces laid end to end and cut anew into full windows; what is left
    makes windows whose lengths are powers of two, which need no padding."""
    left = sum(len(p[2]) for p in pieces) // 4
    room, window = 0, []
    for doc, start, ids, total in pieces:
        while ids:
            if not room:
                room = size if left >= size else 1 << (left.bit_length() - 1)
            take = min(room, len(ids) // 4)
            window.append((doc, start, ids[:4 * take], total))
            ids, start, room, left = ids[4 * take:], start + take, room - take, left - take
            if not room:
                yield window
                window = []


def _pack(batches: Iterator, tokenizer_file: str, size: int, end_id: int) -> Iterator:
    encode = encoder(tokenizer_file).encode
    end = np.array([end_id], "<u4").tobytes()
    levels = LevelArray(size)
    sequence = TaskContext.get().partitionId() << 40

    def rows(windows):
        nonlocal sequence
        out = []
        for window in windows:
            offset = 0
            for doc, start, ids, total in window:
                out.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1
        return arrow_rows(out, PIECES)

    for batch in batches:
        docs, texts = (c.to_pylist() for c in batch.columns)
        for k in range(0, len(texts), 500):
            full = []
            for doc, ids in zip(docs[k:k + 500], encode(texts[k:k + 500])):
                ids += end
                total = len(ids) // 4
                whole = total - total % size
                full += [[(doc, at, ids[4 * at:4 * (at + size)], total)]
                         for at in range(0, whole, size)]
                if total > whole:
                    window = levels.place((doc, whole, ids[4 * whole:], total), total - whole)
                    if window:
                        full.append(window)
            if full:
                yield rows(full)
    if rest := levels.rest():
        yield rows(_recut(rest, size))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Token ids of every document, cut and laid into windows of ``size``.

    Returns one row per piece: the document, where the piece starts in it, its
    ids (little-endian unsigned 32-bit), and its window and place there.  A
    document longer than a window fills whole windows; its remainder is placed
    by level.  Every task packs its own rows, so nothing is shuffled; windows
    still open at a task's end are cut anew and leave no padding.

    A null text counts as empty (its end id alone is packed); null and repeated
    doc_ids are packed like others; further columns are ignored; an empty table
    gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(lambda it: _pack(it, tokenizer_file, size, end_id), PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_documents(spark, tables_dir),
                            os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
