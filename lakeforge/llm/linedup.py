"""Removing lines that an earlier document holds already, such as licence lines and page footers.

Lines are compared by a 128-bit hash.  The hashes of lines that several documents hold are dealt
to shards of equal size.  Each shard is a minimal perfect hash: every line has a place of its own
in arrays of fingerprints, of document counts and of first documents, without storing the lines.
Documents probe these arrays.  The hashes of their lines travel to the shards, 16 bytes a line, and
stream past the arrays, so that a task holds one shard however large the corpus is.  Shards with
very common lines are copied to several tasks, which share their probes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import stored

SHARD_LINES = 1 << 16
BLANK = b" \t\n\x0b\x0c\r"
_MIX = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
INDEX = "sizes:array<int>,taken:binary,prints:binary,n:binary,first:binary"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """What a line is compared by: without white space around it, A-Z as a-z; None if it has
    fewer than ``shortest`` characters."""
    key = line.strip(BLANK).lower()
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode("utf-8", "surrogatepass")) < shortest:
        return None
    return key


def hashes(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes as rows of two signed 64-bit numbers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<i8").reshape(-1, 2)


class PerfectHash:
    """Minimal perfect hash of distinct 128-bit hashes: each of n gets its own place from 0 to n - 1.

    On every level the hashes left over are thrown into twice as many slots; those alone in
    their slot stay, the others go on to the next level.
    """

    def __init__(self, sizes: list[int], taken: np.ndarray) -> None:
        self.sizes, self.taken = sizes, taken
        self.rank = np.cumsum(taken, dtype=np.int64) - 1

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys.view(np.uint64)
        mixed = mixed[:, 0] * _MIX[level % 32] + mixed[:, 1] * _MIX[32 + level // 32 % 32]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[(level + 7) % 64]
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, taken = [], []
        while len(keys):
            size = 2 * len(keys) + 8
            slot = cls._slots(keys, len(sizes), size)
            thrown = np.bincount(slot, minlength=size)
            keys = keys[thrown[slot] > 1]
            sizes.append(size)
            taken.append(thrown == 1)
        return cls(sizes, np.concatenate(taken) if taken else np.zeros(0, bool))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each hash; -1, or any place, for one that is not in the table."""
        found, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slot = start + self._slots(keys[left], level, size)
            here = self.taken[slot]
            found[left[here]] = self.rank[slot[here]]
            left, start = left[~here], start + size
        return found


def _batch_keys(batch: pa.RecordBatch, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct lines of each document of a batch, and the documents' ids."""
    keys, ids = [], []
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        own = {line_key(line, shortest) for line in (text or b"").split(b"\n")} - {None}
        keys += own
        ids += [doc_id] * len(own)
    return hashes(keys), np.array(ids, np.int64)


def _shared_lines(docs: DataFrame, shortest: int, documents: int) -> DataFrame:
    """one, two (the hash), first document and number of documents of every shared line."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = _batch_keys(batch, shortest)
            order = np.lexsort((ids, keys[:, 1], keys[:, 0]))
            keys, ids = keys[order], ids[order]
            start = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[start, 0]), pa.array(keys[start, 1]), pa.array(ids[start]),
                 pa.array(np.diff(np.r_[start, len(keys)]))], ["one", "two", "first", "n"])

    return (docs.mapInArrow(count, "one long, two long, first long, n long").groupBy("one", "two")
            .agg(F.min("first").alias("first"), F.sum("n").alias("n")).where(F.col("n") >= documents))


def _build_shard(table: pa.Table) -> pa.Table:
    keys = np.column_stack([table["one"].to_numpy(), table["two"].to_numpy()])
    found = PerfectHash.build(keys)
    order = np.argsort(found.places(keys))
    n, first = table["n"].to_numpy()[order], table["first"].to_numpy()[order]
    return pa.table({"shard": table["shard"][:1], "sizes": pa.array([found.sizes], pa.list_(pa.int32())),
                     "taken": [np.packbits(found.taken).tobytes()], "prints": [keys[order, 1].tobytes()],
                     "n": [n.tobytes()], "first": [first.tobytes()]})


class Shard:
    """The arrays of one shard, ready to be probed."""

    def __init__(self, row: dict) -> None:
        self.table = PerfectHash(row["sizes"], np.unpackbits(
            np.frombuffer(row["taken"], np.uint8), count=sum(row["sizes"])).astype(bool))
        self.prints, self.n, self.first = (np.frombuffer(row[c], np.int64) for c in ("prints", "n", "first"))

    def first_document(self, keys: np.ndarray) -> np.ndarray:
        """The first document that holds each line; the greatest number for lines not shared."""
        at = self.table.places(keys)
        return np.where((at >= 0) & (self.prints[at] == keys[:, 1]), self.first[at], np.iinfo(np.int64).max)


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream probes past the shard that stands before them; returns lines to drop."""
    shard, place = None, None
    for batch in batches:
        here = np.column_stack([batch.column(c).to_numpy() for c in (0, 1)])
        is_index = batch.column("index").is_valid().to_numpy(zero_copy_only=False)
        cuts = np.r_[np.flatnonzero(is_index), len(here)]
        start = 0
        for cut in cuts:
            if cut > start and shard is not None:
                part = batch.slice(start, cut - start)
                ids = part.column("doc_id").to_numpy()
                keys = np.column_stack([part.column("one").to_numpy(), part.column("two").to_numpy()])
                later = (shard.first_document(keys) < ids) & (here[start:cut] == place).all(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[later]), pa.array(keys[later, 0])], ["doc_id", "line"])
            if cut < len(here):
                shard, place = Shard(batch.column("index")[int(cut)].as_py()), here[cut]
            start = cut + 1


def _shares(lines: DataFrame, shard: Column, probes: int) -> Column:
    """Over how many tasks to spread each shard.  Only shards with over a thousandth of all
    shared lines are spread, so that at most a thousand are named."""
    loads = lines.groupBy(shard.alias("shard")).agg(F.sum("n").alias("n"))
    total = loads.agg(F.sum("n")).first()[0] or 0
    most = max(probes, total // 1000)
    hot = loads.where(F.col("n") > most).collect()
    if not hot:
        return F.lit(1)
    return F.coalesce(F.create_map(*[F.lit(int(v)) for r in hot for v in (r["shard"], -(-r["n"] // most))])[F.col("shard")], F.lit(1))


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, documents: int = 2, shard_probes: int = 1_000_000) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept (the text that is left) for every row of ``docs`` (doc_id, text).

    A line that at least ``documents`` rows hold, of ``shortest`` characters or more, stays in the row
    with the smallest doc_id only, there as often as it occurs.  Lines are equal if they differ in
    white space around them and the case of A-Z only.  Null and empty texts are one empty line.
    Rows that share an id count as one document; rows without an id keep all their lines and take
    none from others.  Other columns of ``docs`` are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = texts.where("doc_id is not null")
    lines = stored(_shared_lines(known, shortest, documents), "shared_lines")
    shards = lines.count() // SHARD_LINES + 1
    shard = F.pmod(F.col("one"), F.lit(shards)).cast("int")
    index = stored(lines.withColumn("shard", shard).groupBy("shard").applyInArrow(_build_shard, f"shard:int,{INDEX}"), "line_index")
    shares = _shares(lines, shard, shard_probes)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = _batch_keys(batch, shortest)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["doc_id", "one", "two"])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2)):
                held = (text or b"").split(b"\n")
                left = held
                if gone.is_valid:
                    keys = [line_key(line, shortest) for line in held]
                    dropped = np.isin(hashes([k or b"" for k in keys])[:, 0], gone.values.to_numpy())
                    left = [line for line, key, d in zip(held, keys, dropped) if key is None or not d]
                rows.append((len(held), len(held) - len(left), b"\n".join(left)))
            n, dropped, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_lines", "n_dropped", "kept"])

    none = F.lit(None)
    probes = (known.mapInArrow(ask, "doc_id long, one long, two long").withColumn("shard", shard)
              .select("shard", F.pmod(F.xxhash64("doc_id"), shares).cast("int").alias("share"), "doc_id", "one", "two",
                      none.cast(f"struct<{INDEX}>").alias("index")))
    arrays = index.select("shard", F.explode(F.sequence(F.lit(0), shares.cast("int") - 1)).alias("share"),
                          *[none.cast("long").alias(c) for c in ("doc_id", "one", "two")],
                          F.struct("sizes", "taken", "prints", "n", "first").alias("index"))
    dealt = (arrays.unionByName(probes).repartition("shard", "share")
             .sortWithinPartitions("shard", "share", F.col("index").isNull()))
    dropped = dealt.mapInArrow(_probe, "doc_id long, line long").groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    return texts.join(dropped, "doc_id", "left").select("doc_id", "text", "gone").mapInArrow(
        drop, "doc_id long, n_lines long, n_dropped long, kept binary").withColumn("kept", F.col("kept").cast("string"))
