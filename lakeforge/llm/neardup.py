"""Near-duplicate documents: a Jaccard join on word shingles through token-group matrices.

Documents are reduced to sets of hashed word shingles, and equal sets to one representative.
Min-hash keys bring similar sets together: each set belongs to the group of the smallest
document it shares a key with, and asks every group that one of its keys leads to.  A group's
task holds its tokens and, for each, the members that have it.  The number of a query's tokens in
the union bounds its overlap with any member; only if that can reach the threshold is the group
opened, and all overlaps are counted at once, exactly.

Two sets with similarity 0.8 share at least one of the 32 keys except once in 20 million
cases.  Large groups are cut into chunks that are asked one by one in different tasks.  Before that,
everyone is compared with the leader of the group, so that thousands of copies of one text, which
are all similar to it, need not be compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import portions, stored
from lakeforge.llm.components import Forest, connected_components

BANDS, ROWS = 32, 4
CHUNK, CHUNK_TOKENS = 256, 1 << 21
_draw = np.random.default_rng(5)
_PLACE = _draw.integers(1, 1 << 62, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _draw.integers(1, 1 << 62, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The hashed shingles of ``size`` words of a whole text, distinct and in order.  Words are
    parted by ASCII white space, A-Z counts as a-z; a text of fewer words is one shingle."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, blank]))
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(data)]))
    letters = np.where(blank, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * _PLACE[place & 4095])
    words = np.add.reduceat(letters, first) + (last - first).astype(np.uint64) * _PLACE[0]
    words = (words ^ (words >> np.uint64(29))) * _PLACE[1]
    span = min(size, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        total += words[k:len(words) - span + 1 + k] * _PLACE[k + 2]
    return np.unique((total ^ (total >> np.uint64(31))) * _PLACE[9])


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set and its min-hash keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            n, one, two, keys = [], [], [], []
            for text in batch.column(1):
                tokens = shingle_set(text.as_py(), size)
                n.append(len(tokens))
                one.append(int(tokens.sum(dtype=np.uint64).view(np.int64)) if len(tokens) else 0)
                two.append(int((tokens * (tokens >> np.uint64(7))).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else 0)
                if len(tokens):
                    least = np.full((BANDS * ROWS, 1), ~np.uint64(0))
                    for start in range(0, len(tokens), 1 << 14):
                        least = np.minimum(least, (tokens[start:start + (1 << 14)] * _FACTORS).min(axis=1, keepdims=True))
                    bands = (least.reshape(BANDS, ROWS) * _PLACE[10:10 + ROWS]).sum(axis=1, dtype=np.uint64)
                    keys.append((bands * _PLACE[20] + np.arange(BANDS, dtype=np.uint64) * _PLACE[21]).view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "one", "two", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, one long, two long, keys array<long>")


def _token_sets(docs: DataFrame, size: int) -> DataFrame:
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [shingle_set(t.as_py(), size).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "tokens"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokens, "doc_id long, tokens array<long>")


class Postings:
    """Which of several token sets hold each token, in memory proportional to the sets."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.tokens, self.start = np.unique(tokens[order], return_index=True)
        self.held = np.diff(np.r_[self.start, len(tokens)])

    def similar(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """The sets whose Jaccard similarity to ``tokens`` is at least ``percent`` / 100."""
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        at = at[self.tokens[at] == tokens]
        if 100 * len(at) < percent * len(tokens):  # the union holds too few for any set to reach it
            return np.zeros(0, np.int64)
        held = self.held[at]
        places = np.arange(held.sum()) + np.repeat(self.start[at] - np.r_[0, np.cumsum(held)[:-1]], held)
        shared = np.bincount(self.owner[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (len(tokens) + self.sizes - shared))


def _join_groups(percent: int):
    """Task function: links between a chunk of a group (rows with ``member``) and its queries."""
    def run(table: pa.Table) -> pa.Table:
        ids, sets = table["doc_id"].to_pylist(), [s.values.to_numpy() for s in table["tokens"]]
        own = np.flatnonzero(table["member"].to_numpy())
        forest = Forest(ids)
        if len(own) and len(ids) > 1:
            members = Postings([sets[k] for k in own])
            for q, tokens in enumerate(sets):
                for k in own[members.similar(tokens, percent)]:
                    if forest.find(q) != forest.find(k):
                        forest.join(q, k)
        found = forest.links()
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return run


def _near_leader(percent: int):
    """Task function: which rows of a chunk are similar to the group's leader, which is in every chunk."""
    def run(table: pa.Table) -> pa.Table:
        ids, leader = table["doc_id"].to_pylist(), table["leader"][0].as_py()
        sets = [s.values.to_numpy() for s in table["tokens"]]
        pivot = Postings([sets[ids.index(leader)]])
        near = [i == leader or len(pivot.similar(s, percent)) > 0 for i, s in zip(ids, sets)]
        return pa.table({"rep": table["doc_id"], "leader": table["leader"], "near": pa.array(near)})
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets have a Jaccard similarity of at least ``percent``
    / 100 (80 or more); component_id is the smallest doc_id reachable by links.  Null, empty and
    wordless texts have no shingles and are linked with nothing.
    """
    sketches = stored(_sketches(docs, shingle_words), "sketches")
    digest = ["n_shingles", "one", "two"]
    sets = sketches.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("doc_id").alias("rep"), F.first("keys").alias("keys"))
    sets = stored(sets, "shingle_sets")
    keyed = sets.select("rep", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("rep").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    keyed = stored(keyed.join(shared, "key"), "shared_keys")
    leaders = stored(keyed.groupBy("rep").agg(F.min("least").alias("leader"), F.first("n_shingles").alias("n")), "groups")
    # A query asks the groups that its keys lead to, of each pair of groups only one the other.
    led = keyed.select("rep", "key").join(leaders, "rep")
    asked = led.select("rep", "n", "key", F.col("leader").alias("own")).join(
        led.select("key", "leader").distinct(), "key").where("leader <= own").select(
        "rep", "n", "leader", (F.col("leader") == F.col("own")).alias("member")).distinct()
    tokens = stored(_token_sets(docs.join(leaders.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi"), shingle_words)
                    .dropDuplicates(["doc_id"]), "token_sets").withColumnRenamed("doc_id", "rep")
    with_tokens = lambda rows: rows.join(tokens, "rep").withColumnRenamed("rep", "doc_id")

    # Everyone first meets the leader of the group.  Those similar to it are of one class already, so
    # that they need to meet only the members that are not.
    chunks = F.ceil(F.greatest(F.count("*") / CHUNK, F.sum("n") / CHUNK_TOKENS)).cast("int")
    portions = asked.groupBy("leader").agg(chunks.alias("portions"))
    placed = asked.join(portions, "leader").where("rep != leader").select(
        "rep", "leader", F.pmod(F.xxhash64("rep"), F.col("portions")).cast("int").alias("chunk"))
    pivots = placed.select(F.col("leader").alias("rep"), "leader", "chunk").distinct()
    near = with_tokens(placed.unionByName(pivots)).groupBy("leader", "chunk").applyInArrow(
        _near_leader(percent), "rep long, leader long, near boolean").distinct()
    met = stored(asked.join(near, ["rep", "leader"]), "met_leaders")

    sizes = met.where("member").groupBy("leader", "near").agg(chunks.alias("chunks"))
    place = F.pmod(F.xxhash64("rep"), F.col("chunks")).cast("int")
    members = met.where("member").join(sizes, ["leader", "near"]).select("rep", "leader", F.col("near").alias("side"), place.alias("chunk"), "member")
    queries = met.join(sizes.withColumnRenamed("near", "side"), "leader").where("not (near and (side or member))").select(
        "rep", "leader", "side", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        (F.col("member") & (F.col("near") == F.col("side"))).alias("inside"), place.alias("own"))
    # Of two chunks of members that are not near the leader, only those of the later one ask the other.
    queries = queries.where("not inside or chunk < own").select("rep", "leader", "side", "chunk", F.lit(False).alias("member"))
    links = with_tokens(members.unionByName(queries)).groupBy("leader", "side", "chunk").applyInArrow(
        _join_groups(percent), "a long, b long").unionByName(met.where("near and rep != leader").select(
            F.col("rep").alias("a"), F.col("leader").alias("b")))
    classes = connected_components(links).withColumnRenamed("node", "rep")
    named = stored(sets.select(*digest, "rep").join(classes, "rep", "left")
                   .select(*digest, F.coalesce("component", "rep").alias("component")), "shingle_classes")
    return sketches.join(named, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
