"""Deduplication operators against brute-force versions."""

from __future__ import annotations

import re

import numpy as np

from panelcast.llm import near_duplicates
from panelcast.llm.common_prefixes import equal_strings
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.repeated_bytes import remove_repeats
from panelcast.llm.repeated_phrases import noted_phrases, remove_repeated_passages, windows_with_phrases
from panelcast.llm.tables import arrow_rows
from panelcast.llm.word_hashes import groups_of_texts
from tests.llm.texts import documents, made_up_texts, no_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_equal_strings_match_direct_comparison():
    rng = np.random.default_rng(0)
    for n, letters, length in ((1, 1, 3), (50, 2, 4), (700, 3, 9), (300, 1, 100)):
        data = rng.integers(0, letters, n).astype(np.uint8)
        around = np.concatenate([data, np.resize(data, length)])
        groups = equal_strings(data, length)
        strings = [around[k:k + length].tobytes() for k in range(n)]
        assert len(set(zip(groups.tolist(), strings))) == len(set(strings)) == len(set(groups))


def test_passages_of_earlier_documents_go(spark):
    texts = made_up_texts()
    seen, want = {}, {}
    for k, text in enumerate(texts):
        words = WORD.findall(text)
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            if seen.setdefault(window, k) < k:
                gone[at:at + 50] = True
        want[k] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))
    got = remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 0


def test_automaton_alone_supplies_the_places():
    import pyarrow as pa

    passage, other = (" ".join(f"{c}{k}" for k in range(60)) for c in "ab")
    texts = [f"one two {passage}", f"{other} three {passage} four"]
    (_, [words]), = groups_of_texts([passage])

    def starts(phrases: set[str]) -> list[tuple[int, int]]:
        batch = arrow_rows([(k, k, t) for k, t in enumerate(texts)], "doc_id long, key long, text string")
        # the phrases come with the first text only, and are found in both
        given = pa.array([sorted(phrases), []], pa.list_(pa.string()))
        found = windows_with_phrases([batch.append_column("recurring", given)], 50)
        return [(r["doc_id"], r["start"]) for b in found for r in b.to_pylist()]

    found = starts(noted_phrases(words, 50))
    assert {(0, 2 + k) for k in range(11)} | {(1, 61 + k) for k in range(11)} <= set(found)
    assert (1, 0) not in found
    assert starts({"x" * 16}) == []


def test_repeated_strings_go_also_inside_a_document(spark):
    texts, seen, want = made_up_texts(), set(), {}
    for k, text in enumerate(texts):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                gone[at:at + 100] = True
            seen.add(part)
        want[k] = np.frombuffer(data, np.uint8)[~gone].tobytes().decode(errors="ignore")
    got = remove_repeats(documents(spark, texts))
    assert got.columns == documents(spark, texts).columns
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert any(want[k] != t for k, t in enumerate(texts))


def test_groups_are_the_components_of_all_similar_pairs(spark):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = WORD.findall(text.lower())
        size = min(4, max(1, len(words)))
        sets.append({tuple(words[k:k + size]) for k in range(len(words) - size + 1)})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts), 4).collect()}
    assert [got[k].component_id for k in range(len(texts))] == group
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert len(set(group)) < len(texts)


def test_pairs_below_the_match_threshold_are_no_candidates(spark, monkeypatch):
    texts = made_up_texts()
    linked = near_duplicate_groups(documents(spark, texts), 4).where("not kept").count()
    monkeypatch.setattr(near_duplicates, "MATCHES", near_duplicates.COORDINATES + 1)
    equal = {" ".join(WORD.findall(t.lower())) for t in texts}
    alone = near_duplicate_groups(documents(spark, texts), 4).where("not kept").count()
    assert 0 < alone < linked and alone >= len(texts) - len(equal) - 2


def test_one_id_with_a_long_and_a_short_text(spark):
    words = [f"w{k}x" for k in range(1000)]

    def text(*spans: tuple[int, int]) -> str:
        return " ".join(w for a, b in spans for w in words[a:b])

    # id 2 has three texts: two hold passages of earlier ids, two share one of their own
    rows = [(0, text((0, 60))), (1, text((100, 160))),
            (2, text((300, 500), (0, 60), (600, 660))), (2, text((100, 160), (500, 510), (600, 660))),
            (2, text((700, 760))), (3, text((600, 660), (800, 805)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = [*rows[:2], (2, text((300, 500), (600, 660))), (2, text((500, 510), (600, 660))), rows[4],
            (3, text((800, 805)))]
    got = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.kept_text) for r in got) == sorted(want)
    # byte strings may take the blank or the letter beside a passage along
    left = sorted((r.doc_id, " ".join(w for w in r.text.split() if w in words))
                  for r in remove_repeats(docs).collect())
    assert left == sorted(want)


def test_links_of_every_text_of_an_id_count(spark):
    words = [f"w{k}" for k in range(1000)]
    texts = [" ".join(words[a:a + 100]) for a in (0, 200, 400, 600)]
    # id 5 has four texts, each nearly that of another id
    rows = [(5, t) for t in texts] + [(k, t + " end") for k, t in enumerate(texts, 1)] + [(9, "alone")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {*((k, 1) for k in range(1, 6)), (9, 9)}


def test_odd_rows_and_empty_tables(spark):
    odd = documents(spark, made_up_texts(10), odd=True)
    for operator in (remove_repeated_passages, remove_repeats, near_duplicate_groups):
        assert operator(odd).count() == odd.count()
        assert operator(no_documents(spark)).count() == 0
    without_id = remove_repeats(odd).where("doc_id is null").select("text").collect()
    assert {r.text for r in without_id} == {"no id here", None}
    kept = near_duplicate_groups(odd).where("doc_id is null").collect()
    assert all(r.kept and r.component_id is None for r in kept)
