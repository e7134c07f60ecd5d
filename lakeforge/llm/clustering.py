"""Exact k-means over embeddings by dictionaries of subvectors.

Components are rounded down to whole numbers, so that every sum is exact and the result does not
depend on how the vectors are spread.  Portions of the vectors are encoded once, without loss:
their dimensions are cut into blocks, as wide as leaves at most half as many distinct subvectors as
vectors, and each vector keeps one code per block.  A round works out the distance of every
distinct subvector to every centroid once; the distance of a vector is the sum over its codes.
Only the centroids and the sums of each cluster pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import stored, whole_vectors

ENCODED = "ids array<long>, widths array<int>, sizes array<int>, entries array<int>, codes array<int>"


def encode(vectors: np.ndarray) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
    """Widths of the dimension blocks of whole-number ``vectors``, and for each block its distinct
    subvectors and the code of every vector."""
    widths, entries, codes = [], [], []
    ahead = [(0, vectors.shape[1])]
    while ahead:
        first, end = ahead.pop()
        found, code = np.unique(vectors[:, first:end], axis=0, return_inverse=True)
        if end - first > 1 and 2 * len(found) > len(vectors):
            middle = (first + end) // 2
            ahead += [(middle, end), (first, middle)]
            continue
        widths.append(end - first)
        entries.append(found)
        codes.append(code.reshape(-1))
    return widths, entries, codes


class Portion:
    """One encoded portion of the vectors."""

    def __init__(self, row: dict) -> None:
        self.ids, self.blocks, dimension, entry = row["ids"], [], 0, 0
        entries = np.array(row["entries"], np.int64)
        codes = np.array(row["codes"], np.int64).reshape(len(row["widths"]), -1)
        for width, size, code in zip(row["widths"], row["sizes"], codes):
            self.blocks.append((dimension, entries[entry:entry + width * size].reshape(size, width), code))
            dimension, entry = dimension + width, entry + width * size

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector (the first of equal ones) and its squared distance."""
        total = np.zeros((len(self.ids), len(centroids)), np.int64)
        for at, entries, code in self.blocks:
            apart = entries[:, None, :] - centroids[None, :, at:at + entries.shape[1]]
            total += (apart * apart).sum(axis=2)[code]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Componentwise sum of every cluster's vectors."""
        return np.concatenate([np.bincount(code * k + cluster, minlength=len(entries) * k).reshape(-1, k).T @ entries
                               for _, entries, code in self.blocks], axis=1)


def _encoded(vectors: DataFrame, dimensions: int) -> DataFrame:
    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            widths, entries, codes = encode(batch.column(1).flatten().to_numpy().reshape(-1, dimensions))
            lists = [widths, [len(e) for e in entries], np.concatenate([e.reshape(-1) for e in entries]), np.concatenate(codes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), *(pa.array([v], pa.list_(pa.int32())) for v in lists)],
                ["ids", "widths", "sizes", "entries", "codes"])
    return vectors.mapInArrow(portions, ENCODED)


def _next_centroids(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of every cluster's mean; centroids of empty clusters stay."""
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            for row in batch.to_pylist():
                portion = Portion(row)
                cluster, _ = portion.nearest(centroids)
                total[:, :-1] += portion.sums(cluster, k)
                total[:, -1] += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["at", "n"])

    rows = encoded.mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(k * (dimensions + 1), np.int64)
    for at, n in rows:
        total[at] = n
    total = total.reshape(k, -1)
    filled = total[:, -1:] > 0
    return np.where(filled, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid (array) of ``vectors``
    (vec_id, embedding).

    Takes part: every vector of exactly ``dimensions`` components, all finite and below 2**26 / ``scale``;
    others are left out.  Components are multiplied by ``scale`` and rounded down.  The first centroids are
    the ``k`` vectors (all, if fewer) whose sha256 of "<seed>:<vec_id>" is smallest.  Each round moves
    the centroids to the mean of their vectors, rounded down; ties go to the smaller cluster number.
    Repeated rows count each.  Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, scale).where(F.size("whole") == dimensions).select("vec_id", "whole")
    encoded = stored(_encoded(whole, dimensions), "encoded_vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.where("vec_id is not null").orderBy(order, "whole").limit(k).collect()
    centroids = np.array([r["whole"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        moved = _next_centroids(encoded, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist() if len(centroids) else ():
                cluster, distance = Portion(row).nearest(centroids)
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(cluster.astype(np.int32)),
                                                  pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(encoded.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    named = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), centroid.tolist())
                                   for c, centroid in enumerate(centroids)],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
