"""Removal of repeated substrings, found with sorted suffixes.

A string of 100 bytes repeats only where the smallest hash of its 32-byte pieces
does too, so that hash tells which stretches of text have to be compared.  They
are cut out, equal ones are counted once, and stretches with the same hash meet
in one shard.  There a breadth-first search on the Burrows-Wheeler transform
(:mod:`panelcast.llm.common_prefixes`) finds all places that share 100 bytes or
more; the first of them stays and the others go.

Exact copies of a whole text are represented by the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common_prefixes import equal_strings
from panelcast.llm.repeated_phrases import sliding_minimum
from panelcast.llm.tables import arrow_rows, read_documents, stored
from panelcast.llm.word_hashes import byte_prefixes, mix, powers
from panelcast.session import ship_package

PIECE = 32
#: String starts of a text that are looked at together.
BLOCK = 1 << 14
#: Bytes that are sorted in one task at a time.
SHARD_BYTES = 1 << 18
KEYS = ["key_a", "key_b"]


def text_keys(text: Column | str = "text") -> dict[str, Column]:
    """Two hashes that stand for a whole text (null: empty)."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return {"key_a": F.xxhash64(text), "key_b": F.xxhash64(text, F.lit(1))}


def _smallest_pieces(data: np.ndarray, length: int, several: bool) -> tuple[np.ndarray, ...]:
    """The smallest piece in each string of ``length`` bytes: its hash, its first
    place and, if ``several``, its last place there (else the first again)."""
    sums = byte_prefixes(data)
    pieces = mix((sums[PIECE:] - sums[:-PIECE]) * powers(len(data) + 1)[1][:len(data) + 1 - PIECE])
    low, width = np.uint64(0xFFFF), length - PIECE + 1  # the low bits hold a place
    at = np.arange(len(pieces), dtype=np.uint64)
    high = pieces & ~low
    first = (sliding_minimum(high | at, width) & low).astype(np.int64)
    last = (low - (sliding_minimum(high | (low - at), width) & low)).astype(np.int64) \
        if several else first
    return pieces[first], first, last


def _stretches(data: np.ndarray, length: int, several: bool = False) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same smallest piece.

    Returns the first start and the end of each run, the hash of its piece, and,
    if ``several``, whether the piece lies at several places of the run.
    """
    count = len(data) - length + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, bool))
    found = []
    for k in range(0, count, BLOCK):  # blocks stay in the processor's cache
        value, first, last = _smallest_pieces(data[k:k + BLOCK + length - 1], length, several)
        found.append((value, first + k, last + k))
    value, first, last = found[0] if len(found) == 1 else map(np.concatenate, zip(*found))
    starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    ends = np.concatenate([starts[1:], [count]])
    return starts, ends, value[starts], first[starts] != last[ends - 1]


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def _note(batches: Iterator, length: int) -> Iterator:
    """The pieces of each text, and whether one may repeat inside it."""
    import pyarrow as pa

    for batch in batches:
        keys, texts = (c.to_pylist() for c in batch.columns)
        for k in range(0, len(texts), 1000):
            pieces, several, sizes = [], [], []
            for text in texts[k:k + 1000]:
                _, _, value, many = _stretches(_bytes(text), length, several=True)
                value, first, counts = np.unique(value, return_index=True, return_counts=True)
                pieces.append(value)
                several.append(many[first] | (counts > 1))
                sizes.append(len(value))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(pieces).view(np.int64)),
                 pa.array(np.repeat(np.array(keys[k:k + 1000], np.int64), sizes)),
                 pa.array(np.concatenate(several))], names=["piece", "text_key", "several"])


_REGIONS = "piece long, region binary, doc_id long, text_no int, start long"


def _cut_out(batches: Iterator, length: int) -> Iterator:
    """The stretches of each text whose piece recurs."""
    for batch in batches:
        out = []
        for doc, number, text, recurring in zip(*(c.to_pylist() for c in batch.columns)):
            data = _bytes(text)
            raw = data.tobytes()
            starts, ends, value, _ = _stretches(data, length)
            known = np.isin(value, np.array(recurring, np.int64).view(np.uint64))
            out += [(piece, raw[a:b + length - 1], doc, number, a) for piece, a, b in zip(
                value[known].view(np.int64).tolist(), starts[known].tolist(), ends[known].tolist())]
            if len(out) > 20_000:
                yield arrow_rows(out, _REGIONS)
                out = []
        yield arrow_rows(out, _REGIONS)


def _first_places(length: int):
    """Runs of starts at which a string stands for the first time, in each text of
    the smallest doc_id that has it."""
    def find(regions: pd.DataFrame) -> pd.DataFrame:
        regions = regions.sort_values(["doc_id", "text_no", "start"])
        data = np.frombuffer(b"\0".join(regions["region"]), np.uint8)
        sizes = regions["region"].str.len().to_numpy()
        begins = np.cumsum(sizes + 1) - sizes - 1
        counts = sizes - length + 1  # strings that end inside their region
        region = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        group = equal_strings(data, length)[begins[region] + offset]
        doc, start = regions["doc_id"].to_numpy()[region], regions["start"].to_numpy()[region] + offset
        place = np.full(group.max() + 1, -1)
        place[group[::-1]] = np.arange(len(group))[::-1]  # the first place is written last
        number, first = regions["text_no"].to_numpy(np.int64)[region], place[group]
        others = np.flatnonzero((doc == doc[first]) & (number != number[first]))
        _, at = np.unique(group[others] * (number.max() + 1) + number[others], return_index=True)
        kept = np.sort(np.concatenate([place[place >= 0], others[at]]))
        new = np.concatenate([[True], (np.diff(kept) > 1) | (np.diff(region[kept]) > 0)])
        last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(kept) - 1]])
        return pd.DataFrame({"doc_id": doc[kept[new]], "text_no": number[kept[new]], "low": start[kept[new]],
                             "high": start[kept[last]] + 1})

    return find


_CUT = "key_a long, key_b long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator, length: int) -> Iterator:
    """Cut every string that recurs and isn't at its first place."""
    for batch in batches:
        out = []
        for key_a, key_b, text, recurring, firsts in zip(*(c.to_pylist() for c in batch.columns)):
            data = _bytes(text)
            starts, ends, value, _ = _stretches(data, length)
            known = np.isin(value, np.array(recurring, np.int64).view(np.uint64))
            late = np.repeat(known, ends - starts)
            for first in firsts or ():
                late[first["low"]:first["high"]] = False
            at = np.flatnonzero(late)
            edges = np.bincount(at, minlength=len(data) + 1)
            edges[length:] -= np.bincount(at, minlength=len(data) + 1)[:len(data) + 1 - length]
            gone = np.cumsum(edges[:-1]) > 0
            if gone.any():
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((key_a, key_b, int(gone.sum()), spans, data[~gone].tobytes()))
        yield arrow_rows(out, _CUT)


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """What becomes of every distinct text of ``docs`` (doc_id, text).

    Returns the keys of each text (see :func:`text_keys`), the smallest doc_id
    that has it, and, if that document loses something, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes).  A
    byte goes if it is covered by a string of ``length`` bytes that also starts
    earlier: in a document with a smaller doc_id, or before in the same one.
    """
    ship_package(docs.sparkSession)
    keyed = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        *(c.alias(n) for n, c in text_keys().items()))
    first = keyed.groupBy(*KEYS).agg(F.min("doc_id").alias("doc_id"))
    noted = stored(keyed.select("key_a", "text").mapInArrow(
        lambda it: _note(it, length), "piece long, text_key long, several boolean"), "noted-pieces")
    recurring = noted.groupBy("piece").agg(
        F.min("text_key").alias("low"), F.max("text_key").alias("high"),
        F.max("several").alias("several")).where("low < high or several").select("piece")
    by_text = noted.join(recurring, "piece").groupBy(F.col("text_key").alias("key_a")).agg(
        F.collect_set("piece").alias("recurring"))
    # most doc_ids have one text; the places of further ones are kept apart by number
    numbered = first.withColumn("text_no", F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*KEYS)) - 1)
    shared = stored(keyed.join(numbered.join(by_text, "key_a"), [*KEYS, "doc_id"])
                    .select("doc_id", "text_no", *KEYS, "text", "recurring"), "texts-with-pieces")

    regions = stored(shared.select("doc_id", "text_no", "text", "recurring").mapInArrow(
        lambda it: _cut_out(it, length), _REGIONS).groupBy("piece", "region", "text_no").agg(
            F.min(F.struct("doc_id", "start")).alias("place")).select(
                "piece", "region", "text_no", "place.*"), "regions")
    total = regions.agg(F.sum(F.length("region"))).first()[0] or 0
    shards = 1 + total // SHARD_BYTES
    firsts = regions.groupBy(F.pmod(F.xxhash64("piece"), F.lit(shards)).alias("shard")).applyInPandas(
        _first_places(length), "doc_id long, text_no int, low long, high long")
    by_text = firsts.groupBy("doc_id", "text_no").agg(F.collect_list(F.struct("low", "high")).alias("firsts"))
    cut = stored(shared.join(by_text, ["doc_id", "text_no"], "left").select(*KEYS, "text", "recurring", "firsts")
                 .mapInArrow(lambda it: _remove(it, length), _CUT).dropDuplicates(KEYS), "cut-texts")
    return first.withColumnRenamed("doc_id", "first_id").join(cut, KEYS, "left")


def apply_repeats(docs: DataFrame, repeats: DataFrame, n_bytes: Column, unchanged: dict[str, Column],
                  changed: dict[str, Column], length: int = 100) -> DataFrame:
    """``docs`` (with the keys of their texts) with the outcome for each row.

    Adds ``n_removed``, ``n_spans`` and the columns of ``unchanged``, which are
    taken from ``changed`` where something goes.  A later copy of a text loses
    all of it, unless it is shorter than ``length``; ``kept`` is empty then.
    """
    copy = (F.col("doc_id") > F.col("first_id")) & (n_bytes >= length)
    is_cut = (F.col("doc_id") == F.col("first_id")) & F.col("n_removed").isNotNull()
    joined = docs.join(repeats, KEYS, "left").withColumn(
        "kept", F.when(copy, F.lit(b"")).when(is_cut, F.col("kept")))
    out = joined.withColumns(
        {name: F.when(F.col("kept").isNull(), value).otherwise(changed[name])
         for name, value in unchanged.items()})
    return out.withColumns({
        "n_removed": F.when(copy, n_bytes).when(is_cut, F.col("n_removed")).otherwise(0).cast("long"),
        "n_spans": F.when(copy, 1).when(is_cut, F.col("n_spans")).otherwise(0).cast("long")}).drop(
            *KEYS, "first_id", "kept")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` without the repeated parts of ``text``.

    All other columns stay as they are.  Where a cut leaves a part of a
    character, that part goes too.  Null texts stay null.  Rows without a doc_id
    are compared with nothing and keep their text; rows that share a doc_id don't
    count as earlier than each other.  An empty table gives no rows.
    """
    names = docs.columns
    inner = docs.select(F.struct(*names).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").alias("text"),
                        *(c.alias(n) for n, c in text_keys().items()))
    valid = F.regexp_replace(F.col("kept").cast("string"), "�", "")
    out = apply_repeats(inner, find_repeats(docs, length), F.octet_length("text"),
                        {"text": F.col("text")}, {"text": valid}, length)
    return out.select(*(F.col("text") if n == "text" else F.col("row")[n].alias(n) for n in names))


def bytes_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left of every document, as counts and a digest."""
    docs = read_documents(spark, tables_dir)
    text = F.coalesce("text", F.lit(""))
    small = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("kept_sha256"),
                        *(c.alias(n) for n, c in text_keys().items()))
    return apply_repeats(small, find_repeats(docs), F.col("n_bytes"),
                         {"kept_sha256": F.col("kept_sha256")}, {"kept_sha256": F.sha2("kept", 256)}
                         ).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
