"""From raw documents to packed training windows, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before
it kept.  Every stage but the last returns the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.language import UNKNOWN, identify_languages, train, training_sample
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import clean_lines
from panelcast.llm.repeated_bytes import remove_repeats
from panelcast.llm.tables import read_documents, stored

#: A document whose bytes speak less clearly than this for one language goes.
MIN_LANGUAGE_SCORE = 0.5


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the text in one, ``document``, so that none has the
    name of a result."""
    others = [F.col(name) for name in docs.columns if name != "text"]
    return docs.select("text", "doc_id", F.struct(*others).alias("document"))


def _restored(docs: DataFrame, names: list[str], **changed: Column) -> DataFrame:
    """The columns ``names`` of documents set aside, with new values for some."""
    return docs.select(*(changed.get(n, F.col("text") if n == "text" else F.col("document")[n]).alias(n)
                         for n in names))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are short, repetitive or mostly such lines."""
    kept = clean_lines(_set_aside(docs)).where("kept")
    return _restored(kept, docs.columns, text=F.col("clean_text"),
                     n_chars=F.length("clean_text").cast("long"))


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language; drop those that show none."""
    texts, labels = training_sample(docs)
    if not labels:  # nothing tells the languages apart
        return docs
    found = identify_languages(_set_aside(docs), train(texts, labels))
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _restored(found.where(clear), docs.columns, lang=F.col("lang_pred"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 100 bytes or more that stand earlier in the corpus."""
    cut = remove_repeats(docs)
    lengths = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return cut.withColumns(lengths).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("language ID", language),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the
    one before it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
