"""Document fingerprints from prefix polynomial hashes.

A prefix array holds the polynomial hash of every prefix of a text, so the hash
of any span, and with it the equality of any two spans, takes a subtraction and
a product.  How far two texts agree from given places on is found by binary
search over such spans.  A fingerprint keeps the hashes of some prefixes and
suffixes; two fingerprints alone tell how much their texts share at both ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import arrow_rows, read_documents
from panelcast.session import ship_package

#: Two primes below 2**31 and a base for each.
MODULI = ((2147483647, 911382323), (2147483629, 972663749))
#: Lengths of the prefixes and suffixes in a fingerprint: four for each doubling.
LANDMARKS = np.unique((2 ** (np.arange(0, 160) / 4)).astype(np.int64))

_powers: list[tuple[np.ndarray, np.ndarray]] = []


def _power_tables(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of each base and of its inverse, for at least ``n`` places."""
    global _powers
    if not _powers or len(_powers[0][0]) < n:
        size = 1 << max(12, n.bit_length())
        _powers = []
        for p, base in MODULI:
            pair = []
            for b in (base, pow(base, -1, p)):
                table = np.ones(1, np.uint64)
                while len(table) < size:
                    table = np.concatenate([table, table * np.uint64(pow(b, len(table), p))
                                            % np.uint64(p)])
                pair.append(table)
            _powers.append(tuple(pair))
    return _powers


class PrefixHashes:
    """Prefix arrays of one text, counted in code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.n = len(codes)
        self._sums = []
        for (p, _), (powers, _) in zip(MODULI, _power_tables(self.n + 1)):
            terms = (codes + np.uint64(1)) * powers[:self.n] % np.uint64(p)
            # residues below 2**31, so the sum of 2**32 of them still fits
            self._sums.append(np.concatenate([np.zeros(1, np.uint64),
                                              np.cumsum(terms, dtype=np.uint64) % np.uint64(p)]))

    def spans(self, start, end) -> np.ndarray:
        """Hashes of the spans [start, end); equal spans have equal hashes
        wherever they lie."""
        start, end = np.broadcast_arrays(start, end)
        high, low = ((s[end] + np.uint64(p) - s[start]) % np.uint64(p) * inverse[start]
                     % np.uint64(p)
                     for s, (p, _), (_, inverse) in zip(self._sums, MODULI,
                                                        _power_tables(self.n + 1)))
        return high << np.uint64(32) | low


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """The number of code points that agree from place i of a and j of b on."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.spans(i, i + middle) == b.spans(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint(text: str) -> str:
    """Length, hash of the whole text, and 16 bits for each landmark prefix and
    suffix, in hexadecimal."""
    hashes = PrefixHashes(text)
    at = LANDMARKS[LANDMARKS <= hashes.n]
    ends = np.concatenate([hashes.spans(0, at), hashes.spans(hashes.n - at, hashes.n)])
    marks = ((ends ^ ends >> np.uint64(32)) & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()
    return f"{hashes.n:x}-{int(hashes.spans(0, hashes.n)):016x}-{marks}"


def _shared(a: str, b: str) -> int:
    """The longest landmark up to which two rows of marks agree."""
    low, high = 0, min(len(a), len(b)) // 4
    while low < high:
        middle = (low + high + 1) // 2
        # texts that agree up to a landmark agree at every shorter one
        if a[4 * middle - 4:4 * middle] == b[4 * middle - 4:4 * middle]:
            low = middle
        else:
            high = middle - 1
    return int(LANDMARKS[low - 1]) if low else 0


def likeness(a: str, b: str) -> float:
    """The share of the longer text that two texts have in common at their
    beginning and end, as far as their fingerprints tell (0 to 1)."""
    if a == b:
        return 1.0
    (n, _, marks_a), (m, _, marks_b) = a.split("-"), b.split("-")
    half_a, half_b = len(marks_a) // 2, len(marks_b) // 2
    common = (_shared(marks_a[:half_a], marks_b[:half_b])
              + _shared(marks_a[half_a:], marks_b[half_b:]))
    return min(1.0, common / max(int(n, 16), int(m, 16), 1))


def with_next(docs: DataFrame, buckets_per_partition: int = 4) -> DataFrame:
    """Documents in ascending doc_id order, each range with the row after it.

    Returns (bucket, follows, doc_id, text), partitioned and sorted: a bucket is
    a range of doc_ids; its last row, with ``follows`` set, is a copy of the
    first document of the next bucket, or of the very first after the last.
    Rows without a doc_id come first; equal doc_ids are ordered by text.
    """
    spark = docs.sparkSession
    lowest = F.lit(np.iinfo(np.int64).min)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("key"),
                       "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = buckets_per_partition * partitions
    # quantiles are doubles and may lie beside the keys, so they only form ranges
    cuts = np.unique(rows.approxQuantile("key", [k / count for k in range(1, count)], 0.2 / count))

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.astype("float64"), side="right")).astype("int32")

    # each bucket starts at the smallest key of a range; empty ranges have none
    heads = rows.select("key", range_of("key").alias("range")).groupBy("range").agg(F.min("key"))
    bounds = np.array(sorted(head for _, head in heads.collect()), np.int64)

    @F.pandas_udf("int")
    def bucket_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key, side="right") - 1).astype("int32")

    @F.pandas_udf("boolean")
    def is_bound(key: pd.Series) -> pd.Series:
        return pd.Series(np.isin(key, bounds))

    before = F.pmod(F.col("bucket") - 1, F.lit(max(1, len(bounds))))
    places: Column = F.when(F.col("head"), F.array(
        F.struct(F.col("bucket"), F.lit(False).alias("follows")),
        F.struct(before.alias("bucket"), F.lit(True).alias("follows")))).otherwise(
        F.array(F.struct(F.col("bucket"), F.lit(False).alias("follows"))))
    placed = (rows.withColumns({"bucket": bucket_of("key"), "head": is_bound("key")})
              .withColumn("place", F.explode(places)))
    return (placed.select("place.bucket", "place.follows", "key", "doc_id", "text")
            .repartition(partitions, "bucket")
            .sortWithinPartitions("bucket", "follows", "key", "text")
            .select("bucket", "follows", "doc_id", "text"))


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _fingerprint_rows(batches: Iterator) -> Iterator:
    last = None
    for batch in batches:
        out = []
        for follows, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            if follows and last is None:
                continue
            own = fingerprint(text)
            if last is not None:
                doc, before, its = last
                half = len(before) // 2
                edited = before[:len(before) - half] + text[:half]
                changed = fingerprint(edited)
                out.append((doc, len(before),
                            hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                            its, changed, likeness(its, changed), likeness(its, own)))
            last = None if follows else (doc_id, text, own)
        if out:
            yield arrow_rows(out, _RESULT)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    The edited text has its last half replaced by the beginning of the next
    document in doc_id order (after the last: the first).  Returns both
    fingerprints, the likeness of the two, and the likeness to the next
    document's.  A null text counts as empty; documents without a doc_id come
    first; repeated doc_ids are ordered by text; a single document follows
    itself; further columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    return with_next(docs).select("follows", "doc_id", "text").mapInArrow(
        _fingerprint_rows, _RESULT)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the whole documents table, with their likeness to an
    edited text and to the next document."""
    return fingerprint_documents(read_documents(spark, tables_dir))
