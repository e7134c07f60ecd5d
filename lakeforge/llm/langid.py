"""Language identification.

A sparse multinomial logistic regression over TF-IDF weighted character n-grams (hashed,
one to three characters).  It is trained online with follow-the-regularised-leader and
elastic-net penalties, which leaves most weights at exactly zero, and its probabilities
are calibrated afterwards by a temperature.

Document frequencies come from every labelled document that may be learned from.  The weights
are fitted on a sample of them, of at most about ``sample_rows``.  The model has a fixed size, so that
it is sent to the tasks whole and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import bounded_sample, portions, segments

BUCKETS = 1 << 16
UNDETERMINED = "und"
_SALTS = (0, 0x9E3779B1, 0x85EBCA6B)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character n-grams of a whole text (ascending) and how often each occurs."""
    found: list[np.ndarray] = []
    for part in segments(text.lower()):
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = codes
        for n, salt in enumerate(_SALTS):
            if n:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[n:]
            found.append((((grams + np.uint32(salt)) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16))
    ordered = np.sort(np.concatenate(found), kind="stable")
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)
    return ordered[first].astype(np.int32), np.diff(np.r_[first, len(ordered)])


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents hold each hashed n-gram; the last entry counts all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(BUCKETS + 1, np.int64)
        for batch in portions(batches):
            for text in batch.column(0):
                text = text.as_py()
                if text:
                    df[ngram_counts(text)[0]] += 1
                    df[BUCKETS] += 1
        found = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(df[found])], ["bucket", "n"])

    rows = (docs.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    df = np.zeros(BUCKETS + 1, np.int64)
    df[rows["bucket"]] = rows["n"]
    return df[:BUCKETS], int(df[BUCKETS])


def _weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF vector of unit length as (positions, values); term frequency is dampened."""
    at, counts = ngram_counts(text)
    values = np.sqrt(counts) * idf[at]
    return at, (values / max(np.sqrt(values @ values), 1e-12)).astype(np.float32)


def _examples(labelled: DataFrame, label: str, idf: np.ndarray) -> list:
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [_weighted(t.as_py(), idf) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([a for a, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))], ["label", "at", "value"])

    table = (labelled.select("text", F.col(label).cast("string").alias("label"))
             .mapInArrow(vectors, "label string, at array<int>, value array<float>").toArrow())
    return [(y.as_py(), a.values.to_numpy(), v.values.to_numpy())
            for y, a, v in zip(table["label"], table["at"], table["value"])]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list, classes: list[str], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.1, seed: int = 7) -> np.ndarray:
    """Train per-coordinate FTRL-proximal weights (BUCKETS x classes) on (label, at, value)."""
    z = np.zeros((BUCKETS, len(classes)), np.float32)
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0, shrunk / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(seed)
    target = {c: np.eye(len(classes), dtype=np.float32)[k] for k, c in enumerate(classes)}
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            label, at, value = rows[k]
            w = weights(z[at], n[at])
            gradient = np.outer(value, _softmax(value @ w) - target[label])
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(z, n).astype(np.float32)


def fit_temperature(rows: list, classes: list[str], weights: np.ndarray) -> float:
    """The temperature that gives rows left out of training the highest likelihood."""
    if not rows:
        return 1.0
    logits = np.array([v @ weights[a] for _, a, v in rows])
    truth = np.array([classes.index(y) for y, _, _ in rows])
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-9).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def identify_language(docs: DataFrame, trainable: Column | None = None, label: str = "lang",
                      sample_rows: int = 4000) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document of ``docs`` (column ``text``).

    Learns from the rows that ``trainable`` selects and whose ``label`` is not null.  A text
    that is null or has no letter gets ``und`` with score 0, and so does every text when no
    row is labelled.  ``score`` is the calibrated probability of the predicted language.
    Columns of ``docs`` named like the two new ones are replaced.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}"))
    if trainable is not None:
        labelled = labelled.where(trainable)
    df, total = _document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + df)).astype(np.float32) + 1
    key = "__row_key"
    keyed = labelled.select("text", label, F.xxhash64("text", label, *([] if "doc_id" not in docs.columns
                                                                       else ["doc_id"])).alias(key))
    rows = sorted(_examples(bounded_sample(keyed, key, sample_rows), label, idf),
                  key=lambda r: (r[0], len(r[1]), float(r[2][:1].sum())))
    classes = sorted({r[0] for r in rows})
    weights, temperature = np.zeros((BUCKETS, max(len(classes), 1)), np.float32), 1.0
    if len(classes) > 1:
        checked = rows[::5] if len(rows) >= 50 else []
        weights = fit_ftrl([r for k, r in enumerate(rows) if not checked or k % 5], classes)
        temperature = fit_temperature(checked, classes, weights)
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast((idf, weights, classes, temperature))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        idf, weights, classes, temperature = model.value
        for texts in batches:
            out = []
            for text in texts:
                text = text.as_py()
                if not classes or not has_letter(text):
                    out.append((UNDETERMINED, 0.0))
                    continue
                at, value = _weighted(text, idf)
                p = _softmax(value @ weights[at] / temperature)
                out.append((classes[int(p.argmax())], float(p.max())))
            languages, scores = zip(*out) if out else ((), ())
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "score"])

    # Taken as deterministic, it would run a second time for every filter on its result.
    guess = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, guess("text").alias("__guess")).select(
        *kept, F.col("__guess.lang_pred").alias("lang_pred"), F.col("__guess.score").alias("score"))
