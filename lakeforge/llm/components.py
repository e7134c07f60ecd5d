"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, on to its smallest neighbour.  Links turn into stars around the smallest nodes
    in a logarithmic number of rounds; each round is written out, so that its lineage stays short.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if not found[0] or found == state:
            break
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


class Forest:
    """Disjoint sets of the nodes one task sees; ``links`` are as few as join each set."""

    def __init__(self, nodes: list[int]) -> None:
        self.parent = list(range(len(nodes)))
        self.nodes = nodes

    def find(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = k = self.parent[self.parent[k]]
        return k

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        return [(self.nodes[k], self.nodes[self.find(k)]) for k in range(len(self.nodes))
                if self.nodes[k] != self.nodes[self.find(k)]]
