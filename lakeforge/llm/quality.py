"""Quality classifier from supervised subword embeddings.

A document is the average of learned vectors of its words and of the character n-grams
inside them (both hashed into a fixed table); a softmax layer on top gives the probability
of good quality.  Vectors and output layer are trained together by stochastic gradient
descent.  Case, punctuation and a word that repeats the one before it are kept as features,
because they tell boilerplate, shouting and filler from prose.

The output layer is linear, so each table row's share of the result is computed once after
training and scoring a text is one lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import bounded_sample, segments

BUCKETS = 1 << 17
_REPEATED_WORD = 0
_SHIFT = np.uint64(64 - 17)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) | np.uint64(1)


def subwords(text: str) -> np.ndarray:
    """Hashed features of one piece of text: its words, the 3- and 4-character strings inside
    them (a word's ends included) and one mark per word that repeats its predecessor."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    blank = (codes <= 32) | (codes == 0xA0)
    codes = np.where(blank, np.uint64(32), codes)
    first = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    if not len(first):
        return np.zeros(0, np.int64)
    last = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    place = np.arange(len(codes)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(codes)]))
    letters = np.where(blank, np.uint64(0), codes * _PLACE[place & 63])
    words = np.add.reduceat(letters, first) + (last - first).astype(np.uint64)
    inside = ~blank[1:-1]
    three = codes[:-2] + codes[1:-1] * np.uint64(0x1F123BB5) + codes[2:] * np.uint64(0x5BD1E995A7)
    four = three[:-1] + codes[3:] * np.uint64(0x27D4EB2F165667)
    hashed = np.concatenate([words, three[inside], four[inside[:-1] & inside[1:]]])
    out = ((hashed * _MIX) >> _SHIFT).astype(np.int64)
    return np.concatenate([out, np.full(int((words[1:] == words[:-1]).sum()), _REPEATED_WORD)])


def _examples(labelled: DataFrame, label: str) -> list:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, share = [], []
            for text in batch.column(0):
                found = [subwords(s) for s in segments(text.as_py() or "")]
                places, n = np.unique(np.concatenate(found), return_counts=True)
                at.append(places.astype(np.int32))
                share.append((n / max(n.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(at, pa.list_(pa.int32())), pa.array(share, pa.list_(pa.float32()))],
                ["label", "at", "share"])

    table = (labelled.select("text", F.col(label).cast("int").alias("label"))
             .mapInArrow(features, "label int, at array<int>, share array<float>").toArrow())
    rows = [(y.as_py(), a.values.to_numpy(), s.values.to_numpy())
            for y, a, s in zip(table["label"], table["at"], table["share"])]
    return sorted(rows, key=lambda r: (r[0], len(r[1]), r[1][:8].tolist()))


def fit_embeddings(rows: list, size: int = 12, epochs: int = 8, rate: float = 2.0,
                   seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on (label 0 or 1, places, shares); returns each table row's share of the
    log-odds of label 1, and the constant part.  The rate falls linearly to zero."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((2, size), np.float32), np.zeros(2, np.float32)
    output += draw.normal(0, 0.1, output.shape)
    step, steps = 0, epochs * max(len(rows), 1)
    for _ in range(epochs):
        for k in draw.permutation(len(rows)):
            label, at, share = rows[k]
            lr, step = rate * (1 - step / steps), step + 1
            hidden = share @ vectors[at]
            z = output @ hidden + bias
            p = np.exp(z - z.max())
            error = p / p.sum() - np.eye(2, dtype=np.float32)[label]
            vectors[at] -= lr * np.outer(share, error @ output) * min(len(at), 50)
            output -= 0.1 * lr * np.outer(error, hidden)
            bias -= 0.01 * lr * error
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", trainable: Column | None = None,
                  sample_rows: int = 5000) -> DataFrame:
    """Add ``score``, the probability that a document's ``label`` is 1, to every row of ``docs``.

    ``labels`` has ``doc_id`` and the label (0 or 1; rows with any other are left out).  The classifier
    is fitted on at most about ``sample_rows`` of those that ``trainable`` selects, and every
    document is scored over its whole text.  Empty and null texts, having no features, get the
    share of label 1 in the sample (0.5 without labels).  An existing column ``score`` is replaced.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("__label"))
    if trainable is not None:
        usable = usable.where(trainable)
    chosen = bounded_sample(usable.dropDuplicates(["doc_id"]), "doc_id", sample_rows)
    rows = _examples(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "__label")
    prior = float(np.mean([r[0] for r in rows])) if rows else 0.5
    if len({r[0] for r in rows}) == 2:
        table, constant = fit_embeddings(rows)
    else:
        table, constant = np.zeros(BUCKETS, np.float32), float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))
    model = docs.sparkSession.sparkContext.broadcast((table, constant, prior))

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, constant, prior = model.value
        for batch in texts:
            out = np.full(len(batch), prior)
            for k, text in enumerate(batch):
                total, n = 0.0, 0
                for part in segments(text or ""):
                    found = subwords(part)
                    total, n = total + float(table[found].sum(dtype=np.float64)), n + len(found)
                if n:
                    out[k] = 1 / (1 + np.exp(-np.clip(total / n + constant, -30, 30)))
            yield pd.Series(out)

    guess = F.pandas_udf(predict, "double")
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "score"], guess("text").alias("score"))
