"""Toxicity scores from the nearest labelled examples.

Documents and examples are TF-IDF vectors over the terms whose presence tells toxic from
other examples.  A document's nearest examples by cosine are found exactly in an inverted
index cut into blocks of examples: for each term and block the index keeps the greatest
weight, the sum of which bounds every similarity in the block, so that blocks are opened
from the highest bound down until none can hold a nearer example.  The neighbours vote by
similarity, the vote is calibrated to a probability, and the neighbours are returned as
evidence.

Document frequencies come from every document; terms and examples come from a sample of
labelled rows, of at most about ``sample_rows``, which bounds the index.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import bounded_sample, maybe_broadcast, segments, stored

_WORD = re.compile(r"[^\W_]+")
BLOCK = 64


def term_counts(text: str | None) -> Counter:
    """How often each word occurs in a whole text, in lower case."""
    counts: Counter = Counter()
    for part in segments(text or ""):
        counts.update(_WORD.findall(part.lower()))
    return counts


def telling_terms(examples: DataFrame, min_lift: float = 2.0, min_chi2: float = 25.0) -> list[str]:
    """All terms of ``examples`` (text, label) that depend on the label, by chi-square."""
    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                found[label.as_py()].update(term_counts(text.as_py()).keys())
        terms = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in found)],
            ["term", "clean", "toxic"])

    totals = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = float(totals.get(0, 0)), float(totals.get(1, 0))
    if not clean or not toxic:
        return []
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    n = clean + toxic
    chi2 = n * F.pow(a * clean - b * toxic, 2) / ((a + b) * (n - a - b + 1e-9) * toxic * clean)
    lift = F.greatest((a + 0.5) / toxic / ((b + 0.5) / clean), (b + 0.5) / clean / ((a + 0.5) / toxic))
    return [r["term"] for r in examples.select("text", "label").mapInArrow(presence, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .withColumn("chi2", chi2).where((F.col("chi2") >= min_chi2) & (lift >= min_lift))
            .orderBy(F.desc("chi2"), "term").collect()]


def document_frequencies(docs: DataFrame, terms: list[str]) -> np.ndarray:
    """How many of all documents hold each term; the last entry counts the documents."""
    known = {t: k for k, t in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                df[[known[t] for t in known.keys() & term_counts(text.as_py()).keys()] + [len(known)]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(df))), pa.array(df)], ["term", "n"])

    rows = (docs.select("text").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    df = np.zeros(len(terms) + 1, np.int64)
    df[rows["term"]] = rows["n"]
    return df


class ExampleIndex:
    """Block-max inverted index of labelled examples: (id, label, term counts) each."""

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], terms: list[str], idf: np.ndarray) -> None:
        self.known = {t: k for k, t in enumerate(terms)}
        self.idf = idf
        vectors = sorted(((self.vector(c), y, i) for i, y, c in examples), key=lambda v: (v[0][0].tolist(), v[1], v[2]))
        self.empty = [y for (at, _), y, _ in vectors if not len(at)]
        vectors = [v for v in vectors if len(v[0][0])]  # alike examples side by side: tight bounds
        self.ids = np.array([i for _, _, i in vectors], np.int64)
        self.labels = np.array([y for _, y, _ in vectors], np.float64)
        self.vectors = [v for v, _, _ in vectors]
        self.blocks: list[tuple[np.ndarray, np.ndarray]] = []  # the terms of each block and their weights
        self.most = np.zeros((len(terms), -(-len(vectors) // BLOCK)), np.float32)
        for start in range(0, len(vectors), BLOCK):
            part = self.vectors[start:start + BLOCK]
            here = np.unique(np.concatenate([at for at, _ in part]))
            weights = np.zeros((len(here), BLOCK), np.float32)
            for k, (at, value) in enumerate(part):
                weights[np.searchsorted(here, at), k] = value
            self.most[here, len(self.blocks)] = weights.max(axis=1)
            self.blocks.append((here, weights))
        self.scale = (1.0, 0.0)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        at = sorted(self.known[t] for t in self.known.keys() & counts.keys())
        names = {self.known[t]: n for t, n in counts.items() if t in self.known}
        value = np.array([1 + np.log(names[k]) for k in at]) * self.idf[at]
        return np.array(at, np.int64), (value / max(np.sqrt(value @ value), 1e-12)).astype(np.float32)

    def nearest(self, at: np.ndarray, value: np.ndarray, k: int, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the ``k`` nearest examples, exactly; ties go to the first."""
        places, near = np.zeros(0, np.int64), np.zeros(0, np.float32)
        bounds = value @ self.most[at]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(near) >= k and bounds[block] < near[-1]:
                break
            here = np.arange(block * BLOCK, (block + 1) * BLOCK)
            terms, weights = self.blocks[block]
            row = np.minimum(np.searchsorted(terms, at), len(terms) - 1)
            shared = terms[row] == at
            similar = value[shared] @ weights[row[shared]]
            good = (similar > 0) & (here != leave_out)
            places, near = np.r_[places, here[good]], np.r_[near, similar[good]]
            order = np.lexsort((places, -near))[:k]
            places, near = places[order], near[order]
        return places, near

    def vote(self, places: np.ndarray, near: np.ndarray) -> float:
        """Log-odds of the similarity-weighted share of toxic neighbours, with a weak prior."""
        base = (self.labels.sum() + sum(self.empty) + 1) / (len(self.labels) + len(self.empty) + 2)
        weight = near.astype(np.float64) ** 2
        p = ((weight * self.labels[places]).sum() + 0.1 * base) / (weight.sum() + 0.1)
        return float(np.log(p / (1 - p)))

    def calibrate(self, k: int) -> None:
        """Fit scale and shift of the log-odds on each example's vote by the other ones."""
        votes = np.array([self.vote(*self.nearest(at, value, k, j)) for j, (at, value) in enumerate(self.vectors)])
        a, b = 1.0, 0.0
        for _ in range(50 if len(votes) else 0):  # Newton steps with a weak pull to scale 1, shift 0
            p = 1 / (1 + np.exp(-np.clip(a * votes + b, -30, 30)))
            error, w = p - self.labels, p * (1 - p)
            g = np.array([error @ votes + (a - 1), error.sum() + b])
            h = np.array([[(w * votes ** 2).sum() + 1, (w * votes).sum()], [(w * votes).sum(), w.sum() + 1]])
            step = np.linalg.solve(h, g)
            a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
        self.scale = (max(a, 0.05), b)

    def score(self, counts: dict[str, int], k: int) -> tuple[float, list[dict]]:
        at, value = self.vector(counts)
        if not len(at) or not len(self.labels):  # as likely as examples that hold no telling term
            return (sum(self.empty) + 0.5) / (len(self.empty) + 1 + 0.5 * (not self.empty)), []
        places, near = self.nearest(at, value, k)
        odds = self.scale[0] * self.vote(places, near) + self.scale[1]
        evidence = [{"doc_id": int(self.ids[p]), "similarity": float(s), "toxic": int(self.labels[p])}
                    for p, s in zip(places, near)]
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30)))), evidence


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", trainable: Column | None = None,
                   sample_rows: int = 8000, neighbours: int = 15) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``evidence`` (nearest labelled examples with
    similarity and label) to every row of ``docs`` (doc_id, text).

    Learns from at most about ``sample_rows`` rows of ``labels`` (doc_id and a label of 0 or 1;
    nulls are left out) that ``trainable`` selects.  Texts without a telling term, empty and null
    ones included, score as examples without one do (1/3 if there are none).  Columns of ``docs``
    named like the new ones are replaced.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    if trainable is not None:
        usable = usable.where(trainable)
    chosen = bounded_sample(usable.dropDuplicates(["doc_id"]), "doc_id", sample_rows)
    examples = stored(docs.select("doc_id", "text").join(maybe_broadcast(chosen, 2 * sample_rows), "doc_id"), "examples")
    terms = telling_terms(examples)
    df = document_frequencies(docs, terms)
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 1
    known = set(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{t: n for t, n in term_counts(x.as_py()).items() if t in known} for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.int32()))],
                ["doc_id", "label", "counts"])

    rows = (examples.select(F.col("doc_id").cast("long"), "label", "text")
            .mapInArrow(vectors, "doc_id long, label int, counts map<string,int>").collect())
    index = ExampleIndex([(r["doc_id"], r["label"], r["counts"]) for r in rows], terms, idf)
    index.calibrate(neighbours)
    model = docs.sparkSession.sparkContext.broadcast(index)

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.value.score(term_counts(t), neighbours) for t in batch], columns=["score", "evidence"])

    guess = F.pandas_udf(predict, "score double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "evidence")]
    return docs.select(*kept, guess("text").alias("__guess")).select(*kept, "__guess.score", "__guess.evidence")
