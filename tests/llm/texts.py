"""Small made-up documents for the tests, with rows that real tables hold too:
nulls, empty texts, repeated rows and columns whose names clash with results."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

FIELDS = ("doc_id long, text string, lang string, kept string, score string, ids string, "
          "start string, row string, n_words string, place string")


def made_up_texts(count: int = 60, seed: int = 3) -> list[str]:
    """Texts of invented words; some share passages, some differ in a few words."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=80))
    base = rng.choices(words, k=150)
    out = []
    for k in range(count):
        text = " ".join(rng.choices(words, k=rng.randint(1, 200)))
        if k % 5 == 1:
            text += "\n" + passage + " é" * (k % 3)
        if k % 5 == 2:
            near = list(base)
            for _ in range(k % 7):
                near[rng.randrange(150)] = rng.choice(words)
            text = " ".join(near)
        if k % 5 == 3:
            text = "again and " * rng.randint(1, 60)
        out.append(text)
    return out + [out[2], out[1], "", " \n\t ", "Ünï", "one two"]


def documents(spark: SparkSession, texts: list[str | None], odd: bool = False) -> DataFrame:
    """A documents table; ``odd`` adds rows without an id or a text, and a
    repeated row."""
    rows = [(k, t) for k, t in enumerate(texts)]
    if odd:
        rows += [(None, "no id here"), (None, None), (len(rows), None), rows[0]]
    return spark.createDataFrame([(k, t, "en", *["x"] * 7) for k, t in rows], FIELDS)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FIELDS)
