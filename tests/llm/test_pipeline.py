"""The corpus pipeline from raw documents to packed windows, on odd input too."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from panelcast.llm.tables import stored

FIELDS = ("doc_id long, text string, lang string, source string, n_chars long, kept string, score string, "
          "clean_text string, lang_pred string, document string, row string")
WORDS = {"en": "the river runs over old stones while children watch small boats drift toward open sea",
         "xx": "zorg mip tralk vun oplex drim kasto belu fynt qora wessim plon jurt hadex"}


def rows(count: int = 160) -> list[tuple]:
    """Made-up documents in two languages, with copies, near copies and a shared passage."""
    rng, out = random.Random(7), []
    passage = " ".join(rng.choices([w + str(k) for k in range(9) for w in WORDS["en"].split()], k=60)) + "."
    for k in range(count):
        lang = "en" if k % 2 else "xx"
        text = " ".join(f"{' '.join(rng.sample(WORDS[lang].split(), 9))}.".capitalize() for _ in range(12))
        if k % 20 == 5:
            text = out[1][1]
        if k % 20 == 7:
            text = out[3][1] + " Quietly."
        if k % 20 in (9, 11):
            text = text + "\n" + passage
        out.append((k, text, lang if k % 3 else None, "web", len(text), *["own"] * 6))
    junk = ["", None, "Log in | Sign up | Read more", "*** $$$ %%%", "too short"]
    return out + [(count + k, t, None, "web", 0, *["own"] * 6) for k, t in enumerate(junk)]


@pytest.fixture(scope="module")
def stages(spark):
    docs, out = spark.createDataFrame(rows(), FIELDS), []
    for _, stage in P.STAGES:
        docs = stored(stage(spark, docs, ""), "test-stage")
        out.append(docs)
    return out


def test_stages_keep_the_columns_of_the_documents(spark, stages):
    for docs in stages[:-1]:
        assert [f.split()[0] for f in FIELDS.split(", ")] == docs.columns
        assert docs.where("kept != 'own' or score != 'own' or clean_text != 'own' or lang_pred != 'own' "
                          "or document != 'own' or row != 'own' or source != 'web'").count() == 0
        assert docs.where(F.col("n_chars") != F.length("text")).count() == 0


def test_each_stage_takes_what_it_is_for(stages):
    quality, language, near, repeats, packed = stages
    given = {r[0]: r for r in rows()}
    assert {r.doc_id for r in quality.collect()} == set(range(160))
    assert all(r.lang == ("en" if r.doc_id % 2 else "xx") for r in language.collect())
    assert language.count() >= 158
    left = {r.doc_id for r in near.collect()}
    copies = {k for k in range(160) if k % 20 in (5, 7)}
    assert copies.isdisjoint(left) and left >= {1, 3, 9, 11}
    cut = {r.doc_id: r.text for r in repeats.collect()}
    assert set(cut) == left and len(cut[9]) > len(cut[11]) + 300 and cut[2] == given[2][1]
    assert packed.select("doc_id").distinct().count() == len(left)


def test_empty_and_unlabelled_documents_pass(spark):
    nothing = spark.createDataFrame([], FIELDS)
    for _, stage in P.STAGES:
        assert stage(spark, nothing, "").count() == 0
    unlabelled = spark.createDataFrame(rows(4), FIELDS).withColumn("lang", F.lit(None).cast("string"))
    assert P.language(spark, unlabelled, "").count() == unlabelled.count()
