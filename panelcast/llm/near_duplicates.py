"""Near-duplicate documents by an inverted join over MinHash signatures.

Each document has a signature of 40 coordinates; two documents agree in a
coordinate with a probability equal to the similarity of their shingle sets.
Documents are posted under pairs of coordinate and value.  A pair above the match
threshold agrees in at least 20 coordinates, so it meets in one of the 21 rarest
values of either document.  Only those are posted (the prefix); values that no
other document has count among them and post nothing, and a document with 21 of
them is skipped altogether.

Copies with equal sets are joined first.  In every list the others are paired with
its first and its last document.  Lists that this leaves with several components are
merged by their first document and paired block by block, so that no link between
different texts is lost; a block reports only links that join components, never all
pairs of a group.  For every pair the coordinates in which the signatures agree are
counted; pairs above the match threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.tables import arrow_rows, read_documents, stored
from panelcast.llm.word_hashes import groups_of_texts, mix, window_hashes
from panelcast.session import ship_package

COORDINATES = 40
MATCHES = 20
PREFIX = COORDINATES - MATCHES + 1
#: Documents that one task compares with as many others.
BLOCK = 1000

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**63, (COORDINATES, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = "doc_id long, text_key long, n_shingles long, set_key long, set_check long, signature binary"


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct shingles; fewer words make one shingle."""
    return np.unique(window_hashes(words, min(size, max(1, len(words)))))


def _signature(shingles: np.ndarray, step: int = 4096) -> np.ndarray:
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(shingles), step):
        values = (shingles[k:k + step] * _FACTORS) >> np.uint64(32)
        np.minimum(least, values.min(1).astype(np.uint32), out=least)
    return least


def _sign(batches: Iterator, size: int) -> Iterator:
    for batch in batches:
        ids, keys, texts = (c.to_pylist() for c in batch.columns)
        for first, group in groups_of_texts(texts, lower=True):
            out = []
            for doc, text_key, words in zip(ids[first:], keys[first:], group):
                found = _shingles(words, size)
                key = found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)
                out.append((doc, text_key, len(found), *(int(k.astype(np.int64)) for k in key),
                            _signature(found).astype("<u4").tobytes()))
            yield arrow_rows(out, _SIGNED)


def _with_sets(texts: DataFrame, size: int) -> DataFrame:
    """set_id and the full shingle set of each text."""
    import pyarrow as pa

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            for first, group in groups_of_texts(texts, lower=True):
                sets = [_shingles(w, size).view(np.int64) for w in group]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first:first + len(sets)], pa.int64()),
                     pa.array(sets, pa.list_(pa.int64()))], names=["set_id", "shingles"])

    return texts.mapInArrow(run, "set_id long, shingles array<long>")


def _agreeing(pairs: DataFrame, first: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree in at least ``MATCHES`` coordinates."""
    for side in ("a", "b"):
        pairs = pairs.join(first.select(F.col("set_id").alias(side), F.col("signature").alias(f"of_{side}")), side)
    same = F.filter(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), lambda k: (
        F.substring("of_a", 4 * k + 1, F.lit(4)) == F.substring("of_b", 4 * k + 1, F.lit(4))))
    return pairs.where(F.size(same) >= MATCHES).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _prefix_postings(first: DataFrame) -> DataFrame:
    """set_id under (coordinate, value), for the rarest values of each set."""
    place = ["coordinate", "value"]
    posted = stored(first.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(COORDINATES - 1)),
        lambda k: F.conv(F.hex(F.substring("signature", 4 * k + 1, F.lit(4))), 16, 10).cast("long")
    )).alias(*place)), "postings")
    shared = posted.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
    of_doc = Window.partitionBy("set_id")
    ranked = posted.join(shared, place).withColumns({
        "alone": COORDINATES - F.count("*").over(of_doc),
        "rank": F.row_number().over(of_doc.orderBy("n", *place))})
    return stored(ranked.where(F.col("rank") + F.col("alone") <= PREFIX).select("set_id", *place),
                  "prefix-postings")


def _common_counts(left: list[np.ndarray], right: list[np.ndarray], step: int = 4096) -> np.ndarray:
    """The number of shingles that each set on the left shares with each on the right."""
    values, columns = np.unique(np.concatenate(left + right), return_inverse=True)
    rows = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left + right])
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for k in range(0, len(values), step):
        a, b = np.searchsorted(columns, [k, k + step])
        has = np.zeros((len(left) + len(right), min(step, len(values) - k)), np.float32)
        has[rows[a:b], columns[a:b] - k] = 1
        out += has[:len(left)] @ has[len(left):].T
    return out


def _matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many coordinates each signature on the left agrees with each on the right."""
    out = np.zeros((len(left), len(right)), np.uint8)
    for a, b in zip(left.T, right.T):
        out += a[:, None] == b
    return out


def _join_components(percent: int, matches: int):
    """Links between different components in two blocks of a group."""
    def compare(key, members: pd.DataFrame) -> pd.DataFrame:
        sides = [members[members["block"] == b] for b in key[1:]]
        sets = [list(s["shingles"]) for s in sides]
        ids = [s["set_id"].to_numpy() for s in sides]
        label = dict(zip(members["set_id"], members["component"]))
        parts = np.array([label[d] for d in ids[1]])
        signed = [np.frombuffer(b"".join(s["signature"]), "<u4").reshape(-1, COORDINATES) for s in sides]
        out, own = [], np.array([label[d] for d in ids[0]])
        linked = (_matches(*signed) >= matches) & (own[:, None] != parts)
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        if len(rows):
            sets = [[side[k] for k in at] for side, at in zip(sets, (rows, columns))]
            common = _common_counts(*sets)
            sizes = [np.array([len(x) for x in side], np.float32) for side in sets]
            linked[np.ix_(rows, columns)] &= 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)
        for i in range(len(own)):
            there = np.flatnonzero(linked[i] & (parts != own[i]))
            for part, at in zip(*np.unique(parts[there], return_index=True)):
                out.append((ids[0][i], ids[1][there[at]]))
                parts[parts == part] = own[i]
                own[own == part] = own[i]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return compare


def _between_components(posted: DataFrame, first: DataFrame, sets: DataFrame, components: DataFrame,
                        percent: int) -> DataFrame:
    """Links that the comparisons with the ends of each list have not found."""
    place = ["coordinate", "value"]
    known = posted.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    mixed = known.groupBy(*place).agg(
        F.count("*").alias("n"), F.min("set_id").alias("group"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("low < high and n > 2")
    members = stored(known.join(mixed.select(*place, "group"), place).select(
        "group", "set_id", "component").distinct(), "mixed-groups")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    paired = members.join(sizes, "group").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "group", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
            "block", "set_id", "component")
    described = sets.join(first.select("set_id", "signature"), "set_id")
    return paired.join(described, "set_id").groupBy("group", "left", "right").applyInPandas(
        _join_components(percent, MATCHES), "a long, b long")


def _between_documents(links: DataFrame, first: DataFrame) -> DataFrame:
    """Links between sets as links between the documents that have them."""
    for side in ("a", "b"):
        links = links.join(first.select(F.col("set_id").alias(side), F.col("doc_id").alias(
            f"doc_{side}")), side)
    return links.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).where("a != b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Returns a row for each input row: doc_id, ``n_shingles``, ``component_id``
    (the smallest doc_id that links lead to) and ``kept`` (true for that
    document).  Two documents are linked if their sets of ``shingle_words``-word
    shingles have at least ``percent`` percent of their union in common, with
    ASCII letters in lower case; a shorter text is one shingle.

    Texts that are null or have no word are linked with nothing.  Rows without
    a doc_id have no component and are kept.  Repeated doc_ids count as one
    document with several texts and share a component.  Further columns are
    ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_key"), "text")
    signed = stored(docs.mapInArrow(lambda it: _sign(it, shingle_words), _SIGNED), "signatures")
    same = ["n_shingles", "set_key", "set_check"]
    real = signed.where("n_shingles > 0 and doc_id is not null")
    classes = real.groupBy(*same).agg(
        F.min(F.struct("doc_id", "text_key", "signature")).alias("first"))
    # a doc_id may have several texts, so sets have numbers of their own
    first = stored(classes.select(F.monotonically_increasing_id().alias("set_id"), "first.*"),
                   "distinct-sets")

    posted = _prefix_postings(first)
    lists = posted.groupBy("coordinate", "value").agg(
        F.count("*").alias("n"), F.min("set_id").alias("low"), F.max("set_id").alias("high")
    ).where("n > 1").drop("n")
    pairs = stored(posted.join(lists, ["coordinate", "value"]).select(
        "set_id", F.explode(F.array("low", "high")).alias("end")).where("set_id != end").select(
            F.least("set_id", "end").alias("a"), F.greatest("set_id", "end").alias("b")).distinct(),
        "candidate-pairs")
    in_pairs = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = first.join(in_pairs, "set_id", "left_semi").select("set_id", "doc_id", "text_key")
    texts = docs.join(wanted, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    sets = stored(_with_sets(texts.select("set_id", "text"), shingle_words),  # texts are smaller
                  "shingle-sets")
    links = stored(_confirmed(_agreeing(pairs, first), sets, percent), "confirmed-pairs")
    more = stored(_between_components(posted, first, sets, connected_components(links), percent),
                  "joining-pairs")
    copies = real.join(real.groupBy(*same).agg(F.min("doc_id").alias("b")), same).select(
        F.col("doc_id").alias("a"), "b")
    components = connected_components(
        _between_documents(links.union(more), first).union(copies))
    found = signed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on four-word shingles."""
    return near_duplicate_groups(read_documents(spark, tables_dir), shingle_words=4)
