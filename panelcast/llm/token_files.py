"""Token ids in binary shard files with constant-time access by document key.

A shard file holds, one after the other: the raw ids of its documents, the
document keys in order, where each document's ids end, and an index.  The index
is a minimal perfect hash over the keys: every distinct key has a slot of its
own, with a stored fingerprint that tells a foreign key, and the number of the
key's first document.  Finding a document reads a few words of the index,
whatever the shard's size.  The last 8 bytes give the length of the JSON
directory before them.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.encoding import encoder
from panelcast.llm.tables import read_documents, stored
from panelcast.session import new_output_dir, ship_package

_SHARDS = "shard long, path string, n_documents long, n_tokens long, first_key long, last_key long"
#: Stands for a null key in a file; such documents cannot be looked up.
_NO_KEY = np.iinfo(np.int64).min


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
    """A minimal perfect hash of distinct ``keys`` with a value at each slot.

    Keys that fall alone into a bit array take that bit; the others try a new
    array of their own.  A key's slot is the number of set bits before its bit.
    """
    left, words, sizes = np.arange(len(keys)), [], []
    while len(left):
        size = 64 * (2 * len(left) // 64 + 1)
        at = (_mix(keys[left], len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        sizes.append(size)
        left = left[~alone[at]]
    bits = np.concatenate([*words, np.zeros(0, "<u8")])
    before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
    index = {"sizes": np.array(sizes, np.int64), "bits": bits, "before": before}
    slots = find_slots(index, keys)
    index["prints"], index["values"] = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64)
    index["prints"][slots], index["values"][slots] = _fingerprint(keys), values
    return index


def find_slots(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 where no bit array has it."""
    out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for seed, size in enumerate(index["sizes"]):
        at = _mix(keys[left], seed) % np.uint64(size)
        word, bit = base + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        bits = index["bits"][word]
        found = (bits >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
        out[left[found]] = (index["before"][word] + below)[found]
        left, base = left[~found], base + size // 64
    return out


def look_up(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The value of each key; -1 for a key that the index does not hold."""
    slots = find_slots(index, keys)
    known = slots >= 0
    known[known] = index["prints"][slots[known]] == _fingerprint(keys[known])
    out = np.full(len(keys), -1)
    out[known] = index["values"][slots[known]]
    return out


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


class TokenFile:
    """Reads one shard file on any file system that Arrow can open."""

    def __init__(self, path: str):
        system, inner = _open(path)
        self._file = system.open_input_file(inner)
        size = self._file.size()
        length = int.from_bytes(self._read(size - 8, 8), "little")
        self._parts = json.loads(self._read(size - 8 - length, length))
        self.keys, self.ends = self._array("keys"), self._array("ends")
        self.index = {n: self._array(n) for n in ("sizes", "bits", "before", "prints", "values")}

    def _read(self, at: int, length: int) -> bytes:
        self._file.seek(at)
        return self._file.read(length)

    def _array(self, name: str) -> np.ndarray:
        at, length, kind = self._parts[name]
        return np.frombuffer(self._read(at, length), kind)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` to ``last`` (excluded)."""
        a = int(self.ends[first - 1]) if first else 0
        b = int(self.ends[last - 1]) if last else 0
        at, _, kind = self._parts["ids"]
        width = np.dtype(kind).itemsize
        return np.frombuffer(self._read(at + a * width, (b - a) * width), kind)

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of each document with this key; none for an unknown key."""
        at = int(look_up(self.index, np.array([key], np.int64))[0])
        out = []
        while 0 <= at < len(self.keys) and self.keys[at] == key:
            out.append(self.ids(at, at + 1))
            at += 1
        return out


def _write_shard(batches: Iterator[pd.DataFrame], folder: str, tokenizer_file: str,
                 end_id: int) -> Iterator[pd.DataFrame]:
    """One file per task, under a name of this attempt's own: a file that a
    lost attempt leaves behind is in no list and is never read."""
    source = encoder(tokenizer_file)
    kind = "<u2" if max(end_id, source.largest_id) < 1 << 16 else "<u4"
    end = np.array([end_id], kind).tobytes()
    shard = TaskContext.get().partitionId()
    path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.ids"
    file, keys, lengths, parts = None, [], [], {}
    for batch in batches:
        if file is None:
            system, inner = _open(path)
            file = system.open_output_stream(inner)
        keys.append(batch["key"].to_numpy(np.int64))
        texts = batch["text"].tolist()
        for k in range(0, len(texts), 500):
            for ids in source.encode(texts[k:k + 500]):
                lengths.append(len(ids) // 4 + 1)
                file.write(np.frombuffer(ids, "<u4").astype(kind).tobytes())
                file.write(end)
    if file is None:
        return
    all_keys, ends = np.concatenate(keys), np.cumsum(lengths, dtype=np.int64)
    parts["ids"] = (0, file.tell(), kind)
    distinct, first = np.unique(all_keys, return_index=True)
    real = distinct != _NO_KEY
    sections = {"keys": all_keys, "ends": ends, **build_index(distinct[real], first[real])}
    for name, array in sections.items():
        parts[name] = (file.tell(), array.nbytes, array.dtype.str)
        file.write(array.tobytes())
    directory = json.dumps(parts).encode()
    file.write(directory)
    file.write(len(directory).to_bytes(8, "little"))
    file.close()
    yield pd.DataFrame([(shard, path, len(all_keys), int(ends[-1]), int(all_keys[0]),
                         int(all_keys[-1]))], columns=[c.split()[0] for c in _SHARDS.split(", ")])


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int,
                      folder: str | None = None) -> DataFrame:
    """Write every document's ids, closed by ``end_id``, in ascending doc_id order.

    Returns the list of shard files in order, with the keys and counts of each.
    A shard is one range of doc_ids, so a key's file is found by its range.
    ``folder`` (default: a new one in the shared folder) must exist on a file
    system that all executors reach.

    A null text counts as empty; documents without a doc_id come first and
    cannot be looked up; repeated doc_ids are kept side by side, in one or in
    neighbouring files; further columns are ignored; an empty table gives no
    files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if folder is None:
        folder = new_output_dir(spark, "token-files")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_KEY)).alias("key"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    in_order = rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    files = in_order.select("key", "text").mapInPandas(
        lambda it: _write_shard(it, folder, tokenizer_file, end_id), _SHARDS)
    return stored(files, "token-file-list")


def _read_shards(batches: Iterator[pd.DataFrame], step: int = 2000) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, before in zip(batch["path"], batch["before"]):
            file = TokenFile(path)
            real = file.keys != _NO_KEY
            at = np.arange(len(real))
            # each document is reached by its key; copies of a key follow its first
            first = look_up(file.index, file.keys[real])
            same = np.searchsorted(file.keys[real], file.keys[real])
            at[real] = first + np.arange(len(first)) - same
            for k in range(0, len(at), step):
                span = at[k:k + step]
                ids = file.ids(int(span[0]), int(span[-1]) + 1).astype("<u4")
                ends = file.ends[span]
                starts = np.concatenate([file.ends[span[:1] - 1] if span[0] else [0], ends[:-1]])
                base = int(starts[0])
                yield pd.DataFrame({
                    "doc_id": pd.array(file.keys[span], "Int64").copy(), "start": before + starts,
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts - base, ends - base)],
                }).assign(doc_id=lambda d: d["doc_id"].mask(d["doc_id"] == _NO_KEY))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, the number of ids in all
    documents before it, and its ids (little-endian unsigned 32-bit)."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("shard", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
                          .alias("before"))  # one row per file
    # an explicit number of tasks, as the list is small but the files aren't
    return placed.repartitionByRange(max(1, files.count()), "shard").mapInPandas(
        _read_shards, "doc_id long, start long, ids binary")


def token_file_contents(spark: SparkSession, tables_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the documents' ids to token files and reports what they hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = write_token_files(read_documents(spark, tables_dir),
                              os.path.join(folder, "byte_bpe_50k.json"), end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
