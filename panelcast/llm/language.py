"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in spans of a fixed number of bytes, forwards and
backwards, and labels every byte with a probability for each language; a
document's probabilities are the mean over all its bytes.  It is trained here,
in NumPy, by backpropagation through time on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import read_documents
from panelcast.session import ship_package

#: Bytes read in one span.
SPAN = 64
UNKNOWN = "und"


@dataclass
class Network:
    """Weights of both directions.  ``inputs`` holds a row for each byte value,
    ``states`` maps the last state, each for the update gate, the reset gate and
    the candidate; ``labels`` maps states to languages."""

    languages: list[str]
    inputs: np.ndarray  # direction, gate, byte, unit
    states: np.ndarray  # direction, gate, unit, unit
    labels: np.ndarray  # direction, unit, language
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], units: int, rng: np.random.Generator) -> Network:
        def normal(*shape):
            return rng.normal(0, 1 / np.sqrt(units), shape).astype(np.float32)

        return cls(languages, normal(2, 3, 256, units), normal(2, 3, units, units),
                   normal(2, units, len(languages)), np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.labels, self.bias]


def _gate(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _run(net: Network, way: int, spans: np.ndarray, keep: list | None = None):
    """States of one direction, step by step.  spans: (step, span) bytes."""
    (w_up, w_re, w_new), (u_up, u_re, u_new) = net.inputs[way], net.states[way]
    state = np.zeros((spans.shape[1], u_up.shape[0]), np.float32)
    for t in range(len(spans)) if way == 0 else range(len(spans) - 1, -1, -1):
        update, reset, new = w_up.take(spans[t], 0), w_re.take(spans[t], 0), w_new.take(spans[t], 0)
        update += state @ u_up
        reset += state @ u_re
        _gate(update)
        _gate(reset)
        inner = state @ u_new
        new += reset * inner
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((t, state, update, reset, inner, new))
        state = new + update * (state - new)
        yield t, state


def label_bytes(net: Network, spans: np.ndarray, keep: tuple | None = None) -> np.ndarray:
    """Language probabilities of every byte: (step, span, language)."""
    out = np.empty((*spans.shape, len(net.languages)), np.float32)
    for t, state in _run(net, 0, spans, keep and keep[0]):
        np.matmul(state, net.labels[0], out=out[t])
    for t, state in _run(net, 1, spans, keep and keep[1]):
        out[t] += state @ net.labels[1]
    out += net.bias
    out -= out.max(2, keepdims=True)
    np.exp(out, out=out)
    out /= out.sum(2, keepdims=True)
    return out


def _gradients(net: Network, spans: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy by backpropagation through time."""
    keep: tuple[list, list] = ([], [])
    error = label_bytes(net, spans, keep)
    error[:, np.arange(len(wanted)), wanted] -= 1
    error[spans == 0] = 0
    error /= spans.size
    grads = [np.zeros_like(w) for w in net.weights()]
    d_in, d_state, d_label, d_bias = grads
    d_bias += error.sum((0, 1))
    for way in (0, 1):
        up, re, cand = net.states[way]
        back = np.zeros_like(keep[way][0][1])
        for t, last, update, reset, inner, new in reversed(keep[way]):
            state = new + update * (last - new)
            d_label[way] += state.T @ error[t]
            back = back + error[t] @ net.labels[way].T
            by_new = back * (1 - update) * (1 - new * new)
            by_update = back * (last - new) * update * (1 - update)
            by_reset = by_new * inner * reset * (1 - reset)
            by_inner = by_new * reset
            for g, (grad, out) in enumerate(((by_update, by_update), (by_reset, by_reset),
                                             (by_new, by_inner))):
                np.add.at(d_in[way, g], spans[t], grad)
                d_state[way, g] += last.T @ out
            back = back * update + by_update @ up.T + by_reset @ re.T + by_inner @ cand.T
    return grads


def _cut(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as spans, the last of each filled with zeros, and the number
    of spans of each text."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"".join(r + b"\0" * (-len(r) % SPAN) for r in raw)
    return (np.frombuffer(data, np.uint8).reshape(-1, SPAN).T,
            np.array([-(-len(r) // SPAN) for r in raw]))


def train(texts: list[str], labels: list[str], units: int = 12, steps: int = 240,
          batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network to labelled texts with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    net = Network.new(languages, units, rng)
    spans, counts = _cut(texts)
    wanted = np.repeat(np.searchsorted(languages, labels), counts)
    first = [np.zeros_like(w) for w in net.weights()]
    second = [np.zeros_like(w) for w in net.weights()]
    for step in range(1, steps + 1):
        rows = rng.integers(0, spans.shape[1], batch)
        pace = rate * min(1, 2 * (1 - (step - 1) / steps))
        for w, g, m, v in zip(net.weights(), _gradients(net, spans[:, rows], wanted[rows]),
                              first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def document_probabilities(net: Network, texts: list[str], slab: int = 2048) -> np.ndarray:
    """The mean probabilities of all bytes of each text."""
    spans, counts = _cut(texts)
    sums = np.zeros((spans.shape[1], len(net.languages)))
    for k in range(0, spans.shape[1], slab):
        part = np.ascontiguousarray(spans[:, k:k + slab])
        found = label_bytes(net, part)
        found *= (part > 0)[:, :, None]
        sums[k:k + slab] = found.sum(0)
    total = np.stack([np.bincount(np.repeat(np.arange(len(texts)), counts), c, len(texts))
                      for c in sums.T], 1)
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def has_letter(text: str | Column = "text") -> Column:
    """False for null texts too."""
    return F.coalesce(F.col(text).rlike(r"\p{L}") if isinstance(text, str)
                      else text.rlike(r"\p{L}"), F.lit(False))


def training_sample(labelled: DataFrame, per_language: int = 600) -> tuple[list[str], list[str]]:
    """Passages of up to 4 spans from at most ``per_language`` different texts of
    each language, chosen by a hash of the text.  This bound holds the sample small
    on any input."""
    length = 4 * SPAN
    digest = F.xxhash64("text")
    start = F.pmod(digest, F.greatest(F.length("text") - length, F.lit(1))) + 1
    chosen = (labelled.where(F.col("lang").isNotNull() & has_letter())
              .select("lang", digest.alias("digest"),
                      F.col("text").substr(start.cast("int"), F.lit(length)).alias("passage"))
              .dropDuplicates(["lang", "digest"])  # copies would fill the sample with one passage
              .withColumn("n", F.row_number().over(
                  Window.partitionBy("lang").orderBy("digest", "passage")))
              .where(F.col("n") <= per_language))
    rows = sorted((r.lang, r.digest, r.passage) for r in chosen.collect())
    return [r[2] for r in rows], [r[0] for r in rows]


def identify_languages(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` (doc_id, text and what else is carried along) with ``lang_pred``
    and ``score``, the mean probability of that language over the whole text.

    Texts that are null or have no letter get ``und`` and a score of 0, as does
    every text if there is no network (nothing was labelled).  Input columns
    with the names of the results are replaced.  Repeated rows are labelled
    alike; an empty table gives no rows.
    """
    docs = docs.drop("lang_pred", "score")
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    ship_package(docs.sparkSession)
    names = np.array(net.languages)
    docs = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)})

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                shares = document_probabilities(
                    net, [t or "" for t in batch.column("text").to_pylist()])
                best = shares.argmax(1)
                score = shares[np.arange(len(best)), best].clip(0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], pa.array(names[best].tolist()), pa.array(score)],
                    names=batch.schema.names)

    known = has_letter()
    found = docs.mapInArrow(label, docs.schema)
    return found.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(known, F.col("score")).otherwise(0.0)})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a network trained on four fifths of
    the labelled ones; the others, marked ``held_out``, measure its accuracy."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    texts, labels = training_sample(docs.where(~held_out))
    net = train(texts, labels) if labels else None
    found = identify_languages(docs.select("doc_id", "text"), net)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
