"""Fast exact encoding of many texts with one tokenizer file.

Text repeats its words far more often than a tokenizer's own small cache
remembers, so the encoder cuts a text at spaces that the tokenizer never
merges across, encodes each distinct piece once and joins the stored ids.
The ids equal those of encoding the whole text.

Two common kinds of tokenizer files split plain text (Latin letters, digits, ASCII
punctuation, single line ends) by simple rules.  Their pieces go straight to the
file's merge model, without its slower normalizer and splitter.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array

import numpy as np

#: A space between two other white-space characters, or between one and the
#: end: there a run of white space is one unit and must not be cut.
_RUN = re.compile(r"\s (?:\s|$)")
#: A single space with no other white space beside it.
_SINGLE = re.compile(r"(?<=\S) (?=\S)")
#: Words encoded in one call.
_CALL = 64
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII punctuation but for apostrophes, which start units like 's, and "<", which
#: starts special tokens.
_SIGNS = r"!-&(-/:;=-@\[-`{-~"
_PLAIN = re.compile(rf"[{_LETTERS}0-9{_SIGNS}]+(?:\n[{_LETTERS}0-9{_SIGNS}]+)*")
#: Plain characters that merge models write in other ways.
_BEYOND = re.compile("[\nÀ-ÿ]")
#: The splitting rule of files that drop white space and case.
_WORDS_ALONE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class _PlainPieces:
    """Ids of plain pieces from the merge model alone.

    ``space`` stands for a space at the start of a unit; files that drop white
    space have none.
    """

    def __init__(self, tokenizer, drops_space: bool):
        from tokenizers.pre_tokenizers import ByteLevel

        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        symbols = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in (10, 32, *range(0xC0, 0x100))}
        self._symbols, self._model, self._lower = symbols, tokenizer.model, drops_space
        self._space = "" if drops_space else symbols[32]
        number, line_end = ("[0-9]", "") if drops_space else ("[0-9]+", r"|\n")
        units = rf"[{_LETTERS}]+|{number}|[{_SIGNS}]+"
        self._units = re.compile(rf"(?:{self._space})?(?:{units}){line_end}").findall
        self._known: dict[str, bytes] = {}

    @classmethod
    def of(cls, tokenizer) -> _PlainPieces | None:
        """None for files that split text by other rules."""
        file = json.loads(tokenizer.to_str())
        normalizer, splitter = file["normalizer"] or {}, file["pre_tokenizer"] or {}
        steps = [n["type"] for n in normalizer.get("normalizers", [normalizer]) if n]
        if file["model"]["type"] != "BPE" or file["post_processor"]:
            return None
        if splitter.get("type") == "ByteLevel" and not steps:
            simple = splitter["use_regex"] and not splitter["add_prefix_space"]
            return cls(tokenizer, False) if simple else None
        first, *rest = splitter.get("pretokenizers", [{}])
        simple = (steps == ["NFC", "Replace", "Lowercase"] and first.get("pattern") == {"Regex": _WORDS_ALONE}
                  and first["invert"] and first["behavior"] == "Removed" and len(rest) == 1
                  and rest[0]["type"] == "ByteLevel" and not rest[0]["use_regex"]
                  and not rest[0]["add_prefix_space"])
        return cls(tokenizer, True) if simple else None

    def _unit(self, unit: str) -> bytes:
        found = self._known.get(unit)
        if found is None:
            text = unit.translate(self._symbols) if _BEYOND.search(unit) else unit
            found = array("I", [t.id for t in self._model.tokenize(text)]).tobytes()
            self._known[unit] = found
        return found

    def encode(self, piece: str, after_space: bool = True) -> bytes | None:
        """Ids of a piece; None if it isn't plain."""
        one_word = piece.isascii() and piece.isalpha()
        if not one_word and not _PLAIN.fullmatch(piece):
            return None
        if self._lower:
            piece = piece.lower()
        if after_space:
            piece = self._space + piece
        if one_word:
            return self._unit(piece)
        return b"".join(map(self._unit, self._units(piece)))

    def forget(self) -> None:
        self._known = {}


def _split_word(word: str) -> list[str]:
    """``word`` without its closing comma or full stop, and that sign."""
    if word[-1] in ",." and word[:-1].lstrip(" ").lower().isalnum():  # small İ ends in a mark
        return [word[:-1], word[-1]]
    return [word]


def _atoms(piece: str) -> list[str]:
    """The parts of a piece (with the space before it) that are encoded alone."""
    left, line_end, right = piece.partition("\n")
    if not line_end:
        return _split_word(piece)
    if len(left) > 1 and right and len(piece.split()) == 2 and not right[0].isspace() \
            and not left[-1].isspace() and len(left.split()) == 1:
        return [*_split_word(left), "\n", *_split_word(right)]
    return [piece]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``max_pieces`` bounds the memory of the table of encoded pieces: when it is
    full, the pieces that were not needed since the last time go.
    """

    def __init__(self, tokenizer_file: str, max_pieces: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._marks = sorted({t.content for t in
                              self._tokenizer.get_added_tokens_decoder().values()})
        self.largest_id = max(self._tokenizer.get_vocab(with_added_tokens=True).values())
        self._plain = _PlainPieces.of(self._tokenizer)
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._max_pieces = max_pieces

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that start with a space and hold no other white space."""
        out = []
        for k in range(0, len(words), _CALL):
            group = words[k:k + _CALL]
            e = self._tokenizer.encode("".join(group), add_special_tokens=False)
            ids = np.array(e.ids, "<u4").tobytes()
            ends = np.cumsum([len(w) for w in group])
            last = np.array([b for _, b in e.offsets], np.int64)
            cut = (np.searchsorted(last, ends, side="right") * 4).tolist()
            out += [ids[a:b] for a, b in zip([0, *cut], cut)]
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Put the ids of new pieces into the table."""
        recent, older = self._recent, self._older
        parts, wanted = {}, set()
        plain = self._plain.encode if self._plain else lambda piece: None
        for p in pieces:
            if p in older:
                recent[p] = older[p]
            elif (ids := plain(p)) is not None:
                recent[p] = ids
            else:
                parts[p] = _atoms(" " + p)
                wanted.update(parts[p])
        known = {}
        for a in wanted:
            if a[0] == " " and (found := recent.get(a[1:]) or older.get(a[1:])):
                known[a] = found
        wanted.difference_update(known)
        words = [a for a in wanted if a[0] == " " and len(a.split()) == 1 and not a[-1].isspace()
                 and a.isprintable() and not a[1].isspace()]
        known.update(zip(words, self._encode_words(words)))
        rest = [a for a in wanted if a not in known]
        known.update(zip(rest, self._encode_each(rest)))
        for p, atoms in parts.items():
            recent[p] = known[atoms[0]] if len(atoms) == 1 else b"".join(known[a] for a in atoms)

    def _encode_firsts(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces with nothing before them."""
        out = [self._plain.encode(p, after_space=False) if self._plain else None for p in pieces]
        rest = iter(self._encode_each([p for p, ids in zip(pieces, out) if ids is None]))
        return [next(rest) if ids is None else ids for ids in out]

    def _cut(self, text: str) -> list[str]:
        if any(m in text for m in self._marks):
            return [text]
        return _SINGLE.split(text) if _RUN.search(text) else text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        if len(self._recent) > self._max_pieces:
            self._recent, self._older = {}, self._recent
            if self._plain:
                self._plain.forget()
        cut = [self._cut(t) for t in texts]
        wanted = set()
        for c in cut:
            wanted.update(c[1:])
        gc.disable()  # the many short lists made here are no cycles
        try:
            self._learn(wanted.difference(self._recent))
        finally:
            gc.enable()
        get = self._recent.__getitem__
        # nothing stands before the first piece, so it is encoded as it is
        firsts = self._encode_firsts([c[0] for c in cut])
        return [first + b"".join(map(get, c[1:])) for first, c in zip(firsts, cut)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(tokenizer_file: str) -> Encoder:
    """One encoder per file and Python worker."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = Encoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]
