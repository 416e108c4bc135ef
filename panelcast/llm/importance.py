"""Choosing documents that resemble a target collection, by importance resampling.

Runs of one to three words fall into hashed buckets.  A bucket's gain is the logarithm
of how much more common it is in the target texts than in the corpus; a document weighs
as much as its features gain together.  Noise drawn from the document's id turns the
highest weights into a weighted sample without replacement, which is the same in
every run.  Gains lie in one array of fixed size that every task holds; the draw is
a distributed radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.radix_ranks import with_ranks
from panelcast.llm.tables import read_documents, stored
from panelcast.llm.word_features import run_crcs
from panelcast.session import ship_package, table_path


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one column) fall into each bucket."""
    import pyarrow as pa

    def run(batches: Iterator) -> Iterator:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, crcs in run_crcs(batch.column(0).to_pylist()):
                total += np.bincount(crcs % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "part"])

    counts = texts.mapInArrow(run, "bucket long, part long").groupBy("bucket").agg(
        F.sum("part").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"]] = counts["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the smoothed shares of each bucket, rounded
    down."""
    size, s_all, t_all = float(len(corpus)), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())])


def _weigh(batches: Iterator, gains: np.ndarray) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        texts = batch.column(1).to_pylist()
        sums = np.zeros((3, len(texts)), np.int64)
        for size, text, crcs in run_crcs(texts):
            if len(text):
                first, span = text[0], slice(text[0], text[-1] + 1)
                counts = np.bincount(text - first)
                sums[0, span] += counts if size == 1 else 0
                sums[1, span] += counts
                sums[2, span] += np.bincount(text - first, gains[crcs % len(gains)]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)],
                                         names=["doc_id", "n_words", "n_features", "weight"])


def _noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel draw that depends on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` percent of the documents with ``min_words`` words or more, the
    more likely the more their words resemble the ``text`` column of ``target``.

    Returns doc_id, ``n_words``, ``n_features``, ``weight``, ``score`` (weight and
    noise) and ``rank`` for each row: 1 for the highest score, ties to the smaller
    doc_id, and null for documents that aren't drawn.

    Null and empty texts have no features and weigh nothing.  Rows without a doc_id
    count in the corpus, but have no score and are never drawn.  Of repeated doc_ids
    each row counts and is drawn by itself.  Further columns are ignored; an empty
    table gives no rows, an empty target only makes common words costly.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(feature_counts(docs.select("text"), buckets),
                         feature_counts(target.select("text"), buckets))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda it: _weigh(it, gains), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scores")
    drawable = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    count = scored.where(drawable).count() * percent // 100
    ranked = with_ranks(scored.where(drawable).withColumn("falling", -F.col("score")), ["falling", "doc_id"])
    rank = F.when(F.col("rank") <= count, F.col("rank"))
    return ranked.withColumn("rank", rank).drop("falling").unionByName(
        scored.where(~drawable).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents table, drawn for its likeness to the benchmark
    table; every document with its weight and score."""
    target = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return resample(read_documents(spark, tables_dir), target).select(
        "doc_id", "n_features", "weight", "score", "rank")
