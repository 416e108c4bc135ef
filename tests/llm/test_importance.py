"""Importance resampling against a brute-force version."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from panelcast.llm import radix_ranks, word_features
from panelcast.llm.importance import benchmark_like_documents, resample
from panelcast.llm.radix_ranks import with_ranks
from tests.llm.texts import documents, made_up_texts, no_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[list[str]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [[" ".join(words[k:k + n]) for k in range(len(words) - n + 1)] for n in (1, 2, 3)]


def expected(texts: dict[int, str | None], target: list[str | None], percent: int) -> dict[int, tuple]:
    runs = {k: features(t) for k, t in texts.items()}
    bucket = lambda f: crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for found in runs.values() for size in found for f in size)
    t = Counter(bucket(f) for text in target for size in features(text) for f in size)
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = {}
    for k, found in runs.items():
        weight = sum(gain(bucket(f)) for size in found for f in size)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        out[k] = (sum(map(len, found)), weight,
                  weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    drawable = sorted((-out[k][2], k) for k in out if len(runs[k][0]) >= 20)
    ranks = {k: n for n, (_, k) in enumerate(drawable[:percent * len(drawable) // 100], 1)}
    return {k: (*v, ranks.get(k)) for k, v in out.items()}


def odd_texts() -> list[str | None]:
    return made_up_texts() + [None, "long " * 30_000, "x" * 24 + " " + "Y" * 25 + "-é" * 40, "ÀB c" * 9]


@pytest.mark.parametrize("slice_words", [1 << 17, 11])
def test_weights_and_draw_match_direct_computation(spark, monkeypatch, slice_words):
    monkeypatch.setattr(word_features, "SLICE", slice_words)
    texts, target = odd_texts(), made_up_texts(8, seed=9) + [None, ""]
    got = resample(documents(spark, texts), documents(spark, target), percent=30).collect()
    want = expected(dict(enumerate(texts)), target, 30)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == want
    assert sum(v[3] is not None for v in want.values()) > 10


def test_rows_without_id_and_empty_tables(spark):
    texts = made_up_texts()
    data = documents(spark, texts, odd=True)
    got = resample(data, no_documents(spark), percent=100).collect()
    assert len(got) == data.count()
    assert [(r.score, r.rank) for r in got if r.doc_id is None] == [(None, None)] * 2
    ranks = sorted(r.rank for r in got if r.rank is not None)
    assert ranks == list(range(1, sum(r.n_words >= 20 and r.doc_id is not None for r in got) + 1))
    assert resample(no_documents(spark), data).collect() == []


def test_result_of_a_tables_folder(spark, scratch):
    texts, target = odd_texts(), made_up_texts(8, seed=9)
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    documents(spark, target).write.parquet(f"{scratch}/benchmark.parquet")
    got = benchmark_like_documents(spark, scratch)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(dict(enumerate(texts)), target, 5)


@pytest.mark.parametrize("block", [1 << 16, 16])
def test_ranks_follow_all_keys(spark, monkeypatch, block):
    monkeypatch.setattr(radix_ranks, "BLOCK", block)
    rng = random.Random(2)
    rows = [(rng.choice([-5, 7, 10**12]), rng.randint(-9000, 9000), k) for k in range(600)]
    rows += [(7, 7, 600), (7, 7, 601)]
    got = with_ranks(spark.createDataFrame(rows, "a long, b long, c long").repartition(5), ["a", "b"]).collect()
    assert sorted(r.rank for r in got) == list(range(1, len(rows) + 1))
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.rank)] == sorted((a, b) for a, b, _ in rows)
    assert len({r.c for r in got}) == len(rows)
