"""Token files, packing and pieces: exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm.encoding import Encoder
from panelcast.llm.packing import LevelArray, pack_documents
from panelcast.llm.pieces import MARK, PieceCoder, PieceModel, decode_documents, encode_documents
from panelcast.llm.token_files import TokenFile, build_index, look_up, read_token_files, write_token_files
from tests.llm.texts import documents, made_up_texts, no_documents

BLANKS = ["", " ", "a  b   c", "a\n b \n\n c ", "x <|endoftext|>  y", "a  b\t \tc", "don't  won't\n  ok 1 ", "É, é."]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name: str, texts: list[str]) -> list[list[int]]:
    source = Tokenizer.from_file(tokenizer_file(name))
    return [e.ids for e in source.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_of_a_text_give_the_ids_of_the_whole(name):
    texts = made_up_texts() + BLANKS
    encoder = Encoder(tokenizer_file(name), max_pieces=50)
    for _ in range(3):  # the table of pieces is emptied in between
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert got == whole(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_random_characters_equal_the_library(name):
    signs = [*"abAZzéÀßÿ×÷019 ,.'<|>!&#\n\t _-\u0301İΣσœ—\x1c\xa0½²ªº$s", "'s", "the ", "The ", "\n", "<|ENDOFTEXT|>"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(5000)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(tokenizer_file(name)).encode(texts)]
    assert got == whole(name, texts)


def test_index_finds_every_key_and_no_other():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False) - 10**11
    index = build_index(keys[:4000], np.arange(4000))
    assert len(index["values"]) == 4000
    assert (look_up(index, keys[:4000]) == np.arange(4000)).all()
    assert (look_up(index, keys[4000:]) == -1).mean() > 0.99
    assert (look_up(build_index(keys[:0], keys[:0]), keys) == -1).all()


def test_token_files_hold_all_documents_in_order(spark):
    texts = made_up_texts() + BLANKS
    ids = [i + [2] for i in whole("byte_bpe_50k.json", texts)]
    files = write_token_files(documents(spark, texts), tokenizer_file("byte_bpe_50k.json"), 2)
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == list(range(len(texts)))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == ids
    assert [r.start for r in got] == [0, *np.cumsum([len(i) for i in ids])[:-1].tolist()]
    for file in files.collect():
        reader = TokenFile(file.path)
        assert reader.get(file.first_key)[0].tolist() == ids[file.first_key]
        assert reader.get(10**9) == []


def test_packed_pieces_cover_each_document_once(spark):
    texts = made_up_texts() + BLANKS
    want = {k: i + [1] for k, i in enumerate(whole("word_bpe_49k.json", texts))}
    rows = pack_documents(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), 64).collect()
    got: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got.setdefault(r.doc_id, []))
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == want
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())  # no padding


def test_level_with_the_smallest_sum_of_squares_is_chosen():
    rng = np.random.default_rng(2)
    levels = LevelArray(12)
    for length in rng.integers(1, 12, 300).tolist():
        sums = {}
        for level in [0, *np.flatnonzero(levels.counts[:13 - length]).tolist()]:
            after = levels.counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 12
            sums[level] = int((after[1:12] ** 2).sum())
        assert sums[levels.choose(length)] == min(sums.values())
        levels.place((0, 0, b"", 0), length)


def test_decoding_gives_the_text_back(spark):
    texts = made_up_texts() + BLANKS + ["日本 \U0001F600", "   "]
    model = tokenizer_file("piece_bpe_32k.model")
    odd = documents(spark, texts, odd=True)
    got = decode_documents(encode_documents(odd, model), model).collect()
    assert len(got) == odd.count() and all(r.decoded == r.text for r in got)


def test_pieces_have_the_best_score_of_all_cuts():
    model = PieceModel(tokenizer_file("piece_bpe_32k.model"))
    score = {model.bytes_of[i]: model.scores[i] for i in range(len(model.scores))
             if model.bytes_of[i] and i not in model.byte_ids}
    for word in (" hello", " xqzzy", "aaaaaaa", " tokens", "the", " Straße"):
        ids = np.frombuffer(PieceCoder(model)._best(word.replace(" ", MARK)), "<u4").tolist()
        assert b"".join(model.bytes_of[i] for i in ids) == word.encode()
        cuts = []
        for bits in range(1 << len(word) - 1):
            ends = [k + 1 for k in range(len(word) - 1) if bits >> k & 1] + [len(word)]
            parts = [word[a:b].encode() for a, b in zip([0, *ends], ends)]
            if all(part in score for part in parts):
                cuts.append(sum(score[part] for part in parts))
        assert sum(model.scores[i] for i in ids) == pytest.approx(max(cuts))


def test_odd_rows_and_empty_tables(spark):
    odd, none = documents(spark, ["a", "b c"], odd=True), no_documents(spark)
    file = tokenizer_file("byte_bpe_50k.json")
    contents = read_token_files(write_token_files(odd, file, 2))
    assert contents.count() == odd.count() and contents.where("doc_id is null").count() == 2
    assert read_token_files(write_token_files(none, file, 2)).count() == 0
    assert pack_documents(odd, file).where("doc_id is null").count() == 2
    assert pack_documents(none, file).count() == 0
