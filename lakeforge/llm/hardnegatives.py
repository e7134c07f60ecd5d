"""Hard negatives for contrastive training: rows of another label that are nearly as close to an
anchor as its positives are.

Rows are cut into blocks and anchors into groups; every pair of them is one task's work, read by
columns.  An anchor's dimensions are added up in order of their magnitude.  After every few of
them, the least and greatest contribution that the remaining columns can make bound each row's
score, and rows that can no longer reach a place are cleared from the candidates.  A first scan
finds the positives; a second one resolves the windows of scores below each positive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import stored, whole_vectors

BLOCK_ROWS, GROUP_ANCHORS = 16_384, 4096
STEP = 8


def kth_greatest(values: np.ndarray, k: int) -> int:
    """The k-th greatest value, or the least possible one if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else np.iinfo(np.int64).min


class Block:
    """Rows of one block by columns, in order of their id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(rows[order].T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray,
             open_: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates that ``open_`` keeps.  It is given the least and
        greatest possible score of every candidate and tells which can still matter."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        low, high = (np.r_[np.cumsum(e[::-1])[::-1], 0] for e in (ends.min(axis=0), ends.max(axis=0)))
        at = np.flatnonzero(candidates)
        score = np.zeros(len(at), np.int64)
        for start in range(0, len(order), STEP):
            if not len(at):
                break
            dims = order[start:start + STEP]
            for d in dims:
                score += anchor[d] * self.columns[d, at]
            rest = start + len(dims)
            kept = open_(score + low[rest], score + high[rest])
            at, score = at[kept], score[kept]
        return at, score


def _block(table: pa.Table) -> Block:
    return Block(table["vec_id"].to_numpy(), table["label"].to_numpy(),
                 table["whole"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(table.num_rows, -1))


def _best(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:k]


def _find_positives(k: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            block = _block(rows)
            for vec_id, label, whole in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "whole"))):
                at, score = block.scan(np.array(whole, np.int64), (block.labels == label) & (block.ids != vec_id),
                                       lambda low, high: high >= kth_greatest(low, k))
                best = _best(block.ids[at], score, k)
                found += [(vec_id, i, s) for i, s in zip(block.ids[at[best]].tolist(), score[best].tolist())]
        return pa.table({c: pa.array([r[n] for r in found], pa.int64()) for n, c in enumerate(("anchor_id", "positive_id", "positive_score"))})
    return run


def _find_negatives(k: int, low_percent: int, high_percent: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            block = _block(rows)
            for vec_id, label, whole, positives in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "whole", "positives"))):
                # Whole scores s with low_percent * p <= 100 * s <= high_percent * p.
                windows = [(p["positive_id"], p["positive_score"], -(-low_percent * p["positive_score"] // 100),
                            high_percent * p["positive_score"] // 100) for p in positives]
                windows = [w for w in windows if w[2] <= w[3]]

                def open_(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    kept = np.zeros(len(low), bool)
                    for _, _, bottom, top in windows:
                        sure = low[(low >= bottom) & (high <= top)]
                        kept |= (high >= max(bottom, kth_greatest(sure, k))) & (low <= top)
                    return kept

                at, score = block.scan(np.array(whole, np.int64), (block.labels != label) & bool(windows), open_)
                for positive, positive_score, bottom, top in windows:
                    inside = np.flatnonzero((score >= bottom) & (score <= top))
                    for n in inside[_best(block.ids[at[inside]], score[inside], k)]:
                        found.append((vec_id, positive, int(block.ids[at[n]]), positive_score, int(score[n])))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table({c: pa.array([r[n] for r in found], pa.int64()) for n, c in enumerate(names)})
    return run


def _first(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    """The ``k`` best rows of every key, with their rank."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), vec_id))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of ``vectors`` (vec_id,
    label, embedding), for the rows that ``anchor`` selects.

    A score is the inner product with the anchor after every component was multiplied by ``scale`` and
    rounded down.  An anchor's positives are the first ``positives`` other rows of its label.  For each of
    them the first ``negatives`` rows of other labels are returned whose score is ``low_percent`` to
    ``high_percent`` of the positive's.  Greater scores come first, ties by smaller vec_id.

    Rows with a null id, label or vector, or a component that is null, not finite or at least 2**26 /
    ``scale`` take no part; only vectors of equal length are compared.  Of rows that share an id, the one
    with the least label and vector counts.
    """
    rows = (whole_vectors(vectors, scale).where("vec_id is not null and label is not null and size(whole) > 0")
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "whole")).alias("row"))
            .select("vec_id", "row.label", "row.whole", F.size("row.whole").alias("length")))
    rows = stored(rows, "whole_vectors")
    anchors = rows.where(anchor)
    blocks, groups = rows.count() // BLOCK_ROWS + 1, anchors.count() // GROUP_ANCHORS + 1
    numbered = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    pair = ["length", "block", "group"]
    by_block = rows.select("*", dealt(blocks).alias("block"), numbered(groups).alias("group"))
    asked = anchors.withColumn("group", dealt(groups))

    found = by_block.groupBy(*pair).cogroup(asked.withColumn("block", numbered(blocks)).groupBy(*pair)).applyInArrow(
        _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(asked.join(best, "vec_id"), "anchors")
    found = by_block.groupBy(*pair).cogroup(asked.withColumn("block", numbered(blocks)).groupBy(*pair)).applyInArrow(
        _find_negatives(negatives, low_percent, high_percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
