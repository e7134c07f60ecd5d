"""Near-duplicate embeddings through an inverted multi-index.

Vectors of unit length are cut in halves, each with a codebook of its own; the pairs of
centroids form a fine grid of cells out of two small codebooks.  Every vector visits the cells
nearest to it, in order of the summed distances of its halves (multi-sequence traversal), as
far as it takes to reach the target recall both on vectors moved to the threshold itself and on
true neighbours in the sample.  A pair meets if either vector visits the cell of the other.  All
candidates are then compared exactly.

Equal vectors count as one with a number of copies.  Vectors of each length have codebooks and
cells of their own, fitted on a sample of at most about ``sample_rows`` vectors; every vector is
indexed and searched.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import bounded_sample, stored
from lakeforge.llm.components import Forest, connected_components

#: Large cells: a vector is copied to each cell that it visits, which costs more than comparing it.
CELL_VECTORS = 1024
MEMBER_CHUNK, QUERY_CHUNK = 2000, 4000


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centroids by Lloyd's algorithm; a centroid that loses all its rows stays."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(size, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        near = squared_distances(rows, centres).argmin(axis=1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres * centres).sum(axis=1)


def nearest_cells(one: np.ndarray, two: np.ndarray, reach: float) -> list[int]:
    """The grid cells up to ``reach`` further away than the nearest one, for the distances of both
    halves, nearest first."""
    a, b = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
    nearest = one[a[0]] + two[b[0]]
    queue, out = [(nearest, 0, 0)], []
    while queue and queue[0][0] <= nearest + reach:
        _, i, j = heapq.heappop(queue)
        out.append(int(a[i]) * len(two) + int(b[j]))
        if j + 1 < len(b):  # each cell is reached once: along its row, rows along the first column
            heapq.heappush(queue, (one[a[i]] + two[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(queue, (one[a[i + 1]] + two[b[0]], i + 1, 0))
    return out


class MultiIndex:
    """Two codebooks and how far vectors look beyond their nearest cell for the target recall."""

    def __init__(self, sample: np.ndarray, vectors: int, threshold: float, recall: float) -> None:
        self.half = sample.shape[1] // 2
        size = int(np.clip(np.ceil(np.sqrt(vectors / CELL_VECTORS)), 1, 1024))
        self.books = [fit_codebook(part, size) for part in (sample[:, :self.half], sample[:, self.half:])]
        self.reach = self._needed_reach(sample[:2000], sample, threshold, recall)

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return squared_distances(rows[:, :self.half], self.books[0]), squared_distances(rows[:, self.half:], self.books[1])

    def _needed_reach(self, asked: np.ndarray, sample: np.ndarray, threshold: float, recall: float) -> float:
        similar = asked @ sample.T
        similar[np.arange(len(asked)), np.arange(len(asked))] = -1
        q, x = np.nonzero(similar >= threshold)
        pick = np.random.default_rng(2).permutation(len(q))[:5000]
        noise = np.random.default_rng(9).normal(size=asked.shape)
        noise = unit(noise - (noise * asked).sum(axis=1, keepdims=True) * asked)
        moved = threshold * asked + np.sqrt(1 - threshold * threshold) * noise
        return max(self._reach_between(asked, moved, recall), self._reach_between(asked[q[pick]], sample[x[pick]], recall))

    def _reach_between(self, rows: np.ndarray, near: np.ndarray, recall: float) -> float:
        """The reach at which that share of ``rows`` meet the vector beside them in ``near``."""
        if not len(rows):
            return 0.0
        k = np.arange(len(rows))
        here, there = self.distances(rows), self.distances(near)
        beyond = [sum(d[k, e.argmin(axis=1)] - d.min(axis=1) for d, e in zip(a, b)) for a, b in ((here, there), (there, here))]
        return float(np.quantile(np.minimum(*beyond), recall, method="higher"))

    def cells(self, rows: np.ndarray) -> list[list[int]]:
        one, two = self.distances(rows)
        return [nearest_cells(a, b, self.reach) for a, b in zip(one, two)]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _compare(threshold: float):
    """Task function: exact similarities between members of a cell and vectors visiting it."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        own, asking = np.flatnonzero(member), np.flatnonzero(~member)
        if not len(own) or not len(asking):
            return schema.empty_table()
        rows, ids, copies = unit(_matrix(table["vector"])), table["rep"].to_numpy(), table["copies"].to_numpy()
        cells = table["cells"].to_pylist()
        home = table["home"].to_numpy()
        visited = [set(cells[k]) for k in own]
        links = np.zeros(len(rows), np.int64)
        forest = Forest(ids.tolist())
        for start in range(0, len(asking), 500):
            part = asking[start:start + 500]
            near = rows[part] @ rows[own].T >= threshold
            near &= ids[part][:, None] != ids[own][None, :]
            links[part] += near @ copies[own]
            for q in np.flatnonzero(near.any(axis=1)):
                for k in np.flatnonzero(near[q]):
                    forest.join(int(part[q]), int(own[k]))
                    if home[part[q]] not in visited[k]:  # the member will not find this one itself
                        links[own[k]] += copies[part[q]]
        # A vector is both member and visitor of its own cell; its rows are joined by their id.
        root = {k: forest.nodes[forest.find(k)] for k in range(len(ids)) if links[k] or forest.find(k) != k}
        return pa.table([pa.array(ids[list(root)], pa.int64()), pa.array(list(root.values()), pa.int64()),
                         pa.array(links[list(root)], pa.int64())], schema=schema)
    return run


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, recall: float = 1.0,
                    sample_rows: int = 20_000) -> DataFrame:
    """n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Vectors with a cosine of at least ``threshold`` are linked; n_links counts the other vectors
    linked directly, component_id is the smallest vec_id reachable by links, and kept marks the
    row that has it.  Only vectors of the same length are compared.  Those that are null, empty or
    zero, or hold a null or non-finite component, link with nothing.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rest = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    digest = [F.xxhash64(F.lit(k), "embedding").alias(f"digest{k}") for k in (1, 2)]
    keyed = vectors.where(usable).select("vec_id", "embedding", *digest)
    reps = stored(keyed.groupBy("digest1", "digest2").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
                                                         F.first("embedding").alias("vector")), "distinct_vectors")
    indexes: dict[int, tuple[int, MultiIndex | None]] = {}  # by length: the first cell, and the index if there are more
    cells = 0
    for length, count in sorted(reps.groupBy(F.size("vector")).count().collect()):
        index = None
        if count > CELL_VECTORS and length > 1:
            alike = reps.where(F.size("vector") == length).select("rep", "vector")
            sample = unit(_matrix(bounded_sample(alike, "rep", sample_rows).orderBy("rep").toArrow()["vector"]))
            index = MultiIndex(sample, count, threshold, recall)
        indexes[length] = cells, index
        cells += len(index.books[0]) * len(index.books[1]) if index else 1
    shared = vectors.sparkSession.sparkContext.broadcast(indexes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2))
            for length in lengths.unique().to_pylist():
                part = batch.filter(pc.equal(lengths, length))
                first, index = shared.value[length]
                near = index.cells(unit(_matrix(part.column(2)))) if index else [[0]] * part.num_rows
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(
                    [[first + c for c in row] for row in near], pa.list_(pa.int32()))], ["rep", "copies", "vector", "cells"])

    kind = reps.schema["vector"].dataType.simpleString()
    placed = stored(reps.select("rep", "copies", "vector").mapInArrow(
        assign, f"rep long, copies long, vector {kind}, cells array<int>").withColumn("home", F.col("cells")[0]), "cells")
    visits = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("visits"))
    sizes = placed.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("members"))
    chunks = stored(visits.join(sizes, "cell").select(
        "cell", F.ceil(F.col("members") / MEMBER_CHUNK).cast("int").alias("m"),
        F.ceil(F.col("visits") / QUERY_CHUNK).cast("int").alias("q")), "cell_chunks")

    def dealt(side: DataFrame, member: bool) -> DataFrame:
        """Each member meets each visitor of its cell in exactly one chunk."""
        own, other = ("m", "q") if member else ("q", "m")
        return side.join(chunks, "cell").withColumn(own + "_chunk", F.pmod(F.xxhash64("rep"), F.col(own)).cast("int")).withColumn(
            other + "_chunk", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select(
            "cell", "m_chunk", "q_chunk", F.lit(member).alias("member"), "rep", "copies", "vector", "cells", "home")

    rows = dealt(placed.withColumn("cell", F.col("home")), True).unionByName(
        dealt(placed.withColumn("cell", F.explode("cells")).withColumn("cells", F.array().cast("array<int>")), False))
    found = stored(rows.groupBy("cell", "m_chunk", "q_chunk").applyInArrow(_compare(threshold), "a long, b long, n long"), "near_vectors")
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    classes = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    named = stored(reps.join(links, "rep", "left").join(classes, "rep", "left").select(
        "digest1", "digest2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id")), "vector_classes")
    linked = keyed.join(named, ["digest1", "digest2"]).select("vec_id", "n_links", "component_id")
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))
