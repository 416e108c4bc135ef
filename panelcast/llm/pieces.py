"""Encoding to and decoding from SentencePiece pieces with a unigram model.

The pieces lie in a double-array trie, and the best-scored way to cut a text
into pieces is found by the Viterbi algorithm.  White space is marked by the
character U+2581 before a word; characters that no piece covers are written as
pieces for their single bytes, so decoding gives back the text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_documents
from panelcast.session import ship_package

MARK = "▁"
_ROOT = 0


class DoubleArray:
    """A trie in two arrays: the child of state s for byte c is base[s] + c, if
    check of that place is s.  ``value`` holds the key that ends at a state."""

    def __init__(self, keys: dict[bytes, int]):
        tree: dict = {}
        for key in keys:
            node = tree
            for c in key:
                node = node.setdefault(c, {})
        self.base, self.check, self.value = [0], [-2], [-1]
        # where to look for room: for one child, and for several, which gives up
        # on places that have mostly proved too tight
        free, queue = [1, 1], [(_ROOT, tree, b"")]
        for state, node, key in queue:  # grows while it is read
            self.value[state] = keys.get(key, -1)
            if not node:
                continue
            codes, several = sorted(node), len(node) > 1
            at = free[several]
            while True:
                self._grow(at + 257)
                base = at - codes[0]
                if base > 0 and all(self.check[base + c] == -1 for c in codes):
                    break
                at += 1
            if not several or at - free[1] > 30:
                free[several] = at
            self.base[state] = base
            for c in codes:
                self.check[base + c] = state
                queue.append((base + c, node[c], key + bytes([c])))
        self._grow(len(self.check) + 256)  # every step from a state stays inside

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


class PieceModel:
    """Pieces with log scores, read from a SentencePiece model file.

    A file of merges stores each piece's rank, a whole number, instead of a score;
    by Zipf's law its log probability falls with the logarithm of the rank.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = source.get_piece_size()
        self.bytes_of: list[bytes] = []
        self.scores, keys, self.byte_ids = [0.0] * size, {}, [0] * 256
        for i in range(size):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif source.is_control(i) or source.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                keys[piece.encode()] = i
                self.scores[i] = source.get_score(i)
                self.bytes_of.append(piece.replace(MARK, " ").encode())
        if all(score == int(score) for score in self.scores):
            for i in keys.values():
                self.scores[i] = -math.log(2 - self.scores[i])
        self.trie = DoubleArray(keys)
        self.fallback = min(self.scores) - 10


class PieceCoder:
    """Encodes and decodes texts.  No piece reaches past the end of a word, so
    words are cut alone and the cuts of recent ones are kept."""

    def __init__(self, model: PieceModel, max_words: int = 500_000):
        self._model = model
        self._words: dict[str, bytes] = {}
        self._max_words = max_words

    def _best(self, word: str) -> bytes:
        """Ids of the best-scored pieces of a word (with its marks)."""
        m = self._model
        base, check, value, scores = m.trie.base, m.trie.check, m.trie.value, m.scores
        data = word.encode("utf-8", "surrogatepass")
        n = len(data)
        best, origin, piece = [-math.inf] * (n + 1), [0] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        for start in range(n):
            so_far = best[start]
            if so_far == -math.inf:
                continue  # inside a character
            first = data[start]
            width = 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            covered, state = False, _ROOT
            for end in range(start, n):
                after = base[state] + data[end]
                if check[after] != state:
                    break
                state = after
                if (found := value[state]) >= 0:
                    covered = covered or end + 1 - start == width
                    if so_far + scores[found] > best[end + 1]:
                        best[end + 1] = so_far + scores[found]
                        origin[end + 1], piece[end + 1] = start, found
            if not covered and so_far + m.fallback > best[start + width]:
                best[start + width] = so_far + m.fallback
                origin[start + width], piece[start + width] = start, -1
        out, end = [], n
        while end:
            start = origin[end]
            if piece[end] >= 0:
                out.append(piece[end])
            else:
                out += [m.byte_ids[c] for c in reversed(data[start:end])]
            end = start
        return np.array(out[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if len(self._words) > self._max_words:
            self._words.clear()
        words, out, spaces = self._words, [], 0
        for part in text.split(" "):
            if not part:
                spaces += 1  # one more mark before the next word
                continue
            word = MARK * spaces + part if spaces else part
            spaces = 0
            found = words.get(word)
            if found is None:
                found = words[word] = self._best(MARK + word)
            out.append(found)
        if spaces:
            out.append(self._best(MARK * spaces))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text behind ids that :meth:`encode` gave."""
        get = self._model.bytes_of.__getitem__
        data = b"".join(map(get, np.frombuffer(ids, "<u4").tolist()))
        return data[1:].decode("utf-8", "replace")


_CODERS: dict[str, PieceCoder] = {}


def _coder(model_file: str) -> PieceCoder:
    """One coder per model file and Python worker."""
    if model_file not in _CODERS:
        _CODERS[model_file] = PieceCoder(PieceModel(model_file))
    return _CODERS[model_file]


def _mapped(df: DataFrame, source: str, target: str, kind: pa.DataType, apply) -> DataFrame:
    """``df`` with a column computed from another in Arrow batches."""
    ship_package(df.sparkSession)
    df = df.withColumn(target, F.lit(None).cast("string" if kind == pa.string() else "binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = apply()
        at = df_names.index(target)
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                found = [None if v is None else convert(v)
                         for v in batch.column(source).to_pylist()]
                columns = list(batch.columns)
                columns[at] = pa.array(found, kind)
                yield pa.RecordBatch.from_arrays(columns, names=df_names)

    df_names = df.columns
    return df.mapInArrow(run, df.schema)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of ``text`` (little-endian unsigned
    32-bit).  An input column named ``ids`` is replaced; a null text has null
    ids, an empty one has none; repeated rows are encoded alike."""
    return _mapped(docs, "text", "ids", pa.binary(), lambda: _coder(model_file).encode)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text behind ``ids``.  It equals the text
    that was encoded, but for the mark U+2581, which comes back as a space."""
    return _mapped(encoded, "ids", "decoded", pa.string(), lambda: _coder(model_file).decode)


def piece_round_trip(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes it again and tells whether the text came
    back.  Null texts count as empty."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit(""))
                                                    .alias("text"))
    decoded = decode_documents(encode_documents(docs, model), model)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"),
                          (F.col("decoded") == F.col("text")).alias("restored"))
