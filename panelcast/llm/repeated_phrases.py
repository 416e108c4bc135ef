"""Removal of passages that repeat across documents, with phrase automata.

1. Recurring phrases: of every 50 consecutive words, the 16-word phrase with the
   smallest hash is noted.  Equal passages note the same phrase, so a passage can
   only repeat where a noted phrase is found in two different texts.
2. Automata: documents with recurring phrases are dealt into shards.  The phrases of a
   shard are compiled into an Aho-Corasick automaton, in which each word is one
   character, and its documents are streamed through it to locate every occurrence.
3. Confirmation: the 50-word windows around those places are compared by hash
   over all documents, and a window found in a document with a smaller id goes.

Exact copies of a whole text are represented by the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.columns import BLANK_RUN, BLANKS
from panelcast.llm.tables import arrow_rows, read_documents, stored
from panelcast.llm.word_hashes import groups_of_texts, window_hashes
from panelcast.session import ship_package

PHRASE = 16


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    out, reach = values, 1
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[:len(out) - (width - reach)], out[width - reach:])


def _as_characters(words: np.ndarray) -> str:
    """One character for each word.  Different words may share one; places found
    by mistake fall out when windows are compared."""
    return (0x100 + (words & np.uint64(0x3FF))).astype("<u4").tobytes().decode("utf-32-le")


def noted_phrases(words: np.ndarray, window: int) -> set[str]:
    """The phrases that the windows of a text note, as characters."""
    if len(words) < window:
        return set()
    hashes, line = window_hashes(words, PHRASE), _as_characters(words)
    least = np.unique(sliding_minimum(hashes, window - PHRASE + 1))
    return {line[p:p + PHRASE] for p in np.flatnonzero(np.isin(hashes, least)).tolist()}


def _note(batches: Iterator, window: int) -> Iterator:
    for batch in batches:
        keys, texts = (c.to_pylist() for c in batch.columns)
        for first, group in groups_of_texts(texts):
            yield arrow_rows([(phrase, key) for key, words in zip(keys[first:], group)
                              for phrase in noted_phrases(words, window)], "phrase string, text_key long")


def windows_with_phrases(batches: Iterator, window: int) -> Iterator:
    """Hashes and starts of all windows that hold a phrase of their shard.

    A batch has doc_id, text key, text and recurring phrases; texts of about 4 MB
    make a shard.
    """
    import ahocorasick
    import pyarrow as pa

    for batch in batches:
        ids, keys, texts, recurring = (c.to_pylist() for c in batch.columns)
        for first, group in groups_of_texts(texts, size=1 << 22):
            automaton = ahocorasick.Automaton()
            for phrase in set().union(*recurring[first:first + len(group)]):
                automaton.add_word(phrase, PHRASE)
            automaton.make_automaton()
            for doc, key, words in zip(ids[first:], keys[first:], group):
                ends = np.fromiter((end for end, _ in automaton.iter(_as_characters(words))), np.int64)
                last = len(words) - window
                # a window holds the phrase if it starts up to here and ends after it
                edges = np.zeros(last + 2, np.int64)
                np.add.at(edges, np.clip(ends + 1 - window, 0, last + 1), 1)
                np.add.at(edges, np.clip(ends + 2 - PHRASE, 0, last + 1), -1)
                starts = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                hashes = window_hashes(words, window)[starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(starts), doc)),
                     pa.array(np.full(len(starts), key)), pa.array(starts.astype(np.int32))],
                    names=["window", "doc_id", "key_a", "start"])


_CUT = "key_a long, key_b long, n_removed long, kept_text string"


def _remove(batches: Iterator, window: int) -> Iterator:
    for batch in batches:
        out = []
        for key_a, key_b, text, starts in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.encode("utf-8", "surrogatepass").split()
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, np.array(starts) + window, -1)
            keep = np.cumsum(edges[:-1]) == 0
            out.append((key_a, key_b, int(len(words) - keep.sum()),
                        b" ".join(compress(words, keep.tolist())).decode("utf-8", "surrogatepass")))
        yield arrow_rows(out, _CUT)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """The words of every document that no earlier document has in a passage of
    ``window`` words or more.

    Returns a row for each input row: doc_id, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words with single spaces.  A word goes if a
    window over it also stands in a document with a smaller doc_id, judged on
    the texts as they came.  Null texts have no words.  Rows without a doc_id
    are compared with nothing and keep their words; rows that share a doc_id
    don't count as earlier than each other.  Further columns are ignored; an
    empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.xxhash64(text).alias("key_a"),
                        F.xxhash64(text, F.lit(1)).alias("key_b"))
    keys = ["key_a", "key_b"]
    first = keyed.where("doc_id is not null").groupBy(*keys).agg(F.min("doc_id").alias("doc_id"))

    noted = stored(keyed.where("doc_id is not null").select("key_a", "text").mapInArrow(
        lambda it: _note(it, window), "phrase string, text_key long"), "noted-phrases")
    recurring = noted.groupBy("phrase").agg(
        F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low < high")
    by_text = noted.join(recurring, "phrase").groupBy(F.col("text_key").alias("key_a")).agg(
        F.collect_set("phrase").alias("recurring"))
    wanted = first.join(by_text, "key_a")
    shared = stored(keyed.join(wanted, [*keys, "doc_id"]), "texts-with-phrases")

    windows = stored(shared.select("doc_id", "key_a", "text", "recurring").mapInArrow(
        lambda it: windows_with_phrases(it, window), "window long, doc_id long, key_a long, start int"), "windows")
    earliest = windows.groupBy("window").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # a doc_id may have several texts, each with places of its own
    late = windows.join(earliest, "window").where("doc_id > low").groupBy("doc_id", "key_a").agg(
        F.collect_list("start").alias("starts"))
    cut = stored(shared.select("doc_id", *keys, "text").join(late, ["doc_id", "key_a"])
                 .select(*keys, "text", "starts").mapInArrow(lambda it: _remove(it, window), _CUT)
                 .dropDuplicates(keys), "cut-texts")

    plain = F.btrim(F.regexp_replace("text", BLANK_RUN, " "), F.lit(BLANKS))
    counted = keyed.select("doc_id", *keys, plain.alias("plain")).withColumn(
        "n_words", F.when(F.col("plain") == "", 0).otherwise(
            F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1).cast("long"))
    return _outcome(counted, first, cut, keys, window)


def _outcome(counted: DataFrame, first: DataFrame, cut: DataFrame, keys: list[str],
             window: int) -> DataFrame:
    """What is left of every document: nothing of a later copy that is long
    enough, the cut text of a first one, else all."""
    known = first.withColumnRenamed("doc_id", "first_id").join(cut, keys, "left")
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)
    is_cut = (F.col("doc_id") == F.col("first_id")) & F.col("n_removed").isNotNull()
    joined = counted.join(known, keys, "left")
    return joined.select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).when(is_cut, F.col("n_removed")).otherwise(0).alias("n_removed"),
        F.when(copy, "").when(is_cut, F.col("kept_text")).otherwise(F.col("plain")).alias("kept_text"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document, as counts and a digest of the text."""
    return remove_repeated_passages(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
