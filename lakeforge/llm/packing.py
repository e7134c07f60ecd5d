"""Best-fit packing of tokenised documents into fixed-length training sequences.

A document becomes its token ids and an end mark.  Documents longer than a sequence are cut
into full pieces (the first one takes what is left over); all pieces are then packed by best
fit in decreasing order of length: each goes into the open sequence with the least room that
still holds it, found by a segment tree over the remaining capacities.

Pieces of equal length are interchangeable, so the packing is worked out on the number of
pieces per length, with runs of equally filled sequences instead of single ones.  That plan
has a few thousand entries however large the corpus is, and equals the packing of all pieces
one by one.  Each piece then finds its place by its length and its rank among equals.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import portions, stored

# How byte-level BPE splits a text before merging, as published with the vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str):
    """The byte-level BPE encoding of a file of base64 tokens and their ranks.  Added tokens, such as
    end marks, come from the .json file of the same name, if there is one."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    described, added = os.path.splitext(path)[0] + ".json", {}
    if os.path.exists(described):
        with open(described, encoding="utf-8") as file:
            added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoding, text: str | None) -> list[int]:
    """Ids of a text; the string of an added token becomes that token."""
    return encoding.encode(text or "", allowed_special="all")


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones, after a first one with the remainder."""
    rest = length % capacity
    return [rest] * (rest > 0) + [capacity] * (length // capacity)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                    with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_path)
        for batch in portions(batches):
            rows: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(encoding, text.as_py()), end_id], "<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids), capacity)):
                    part = ids[start:start + length]
                    rows.append((key, piece, start, length, zlib.crc32(part.tobytes()),
                                 *[part.view("<i4")] * with_ids))
                    start += length
            columns = list(zip(*rows)) if rows else [()] * (5 + with_ids)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


class RoomTree:
    """Segment tree over remaining capacities: how many open sequences have each amount of room."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, n: int) -> None:
        node = self.size + room
        while node:
            self.count[node] += n
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = self.size + length
        if self.count[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node + (self.count[2 * node] == 0)
                return node - self.size
            node //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length, longest first, each into the fullest
    sequence that holds it.  Returns runs (length, first rank, pieces, first sequence, offset):
    the pieces of that length with these ranks go to consecutive sequences at that offset."""
    tree, runs, plan, opened = RoomTree(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, opened, left
            else:
                first, n = runs[room].pop()
                tree.add(room, -n)
            # The fullest sequence stays the fullest until no further piece of this length fits.
            each = min(room // length, left)
            filled = min(n, left // each)
            for k in range(each):
                plan.append((length, rank, filled, first, capacity - room + k * length))
                rank += filled
            left -= filled * each
            if first == opened:
                opened += filled
            elif filled < n:
                runs[room].append((first + filled, n - filled))
                tree.add(room, n - filled)
            if after := room - each * length:
                runs.setdefault(after, []).append((first, filled))
                tree.add(after, filled)
    return plan


def pack_best_fit(pieces: DataFrame, capacity: int, keys: tuple[str, ...] = ("doc_id", "piece"),
                  group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (column ``length``, 1 to
    ``capacity``), which must be a stored table.

    Equal pieces are ranked within groups of about ``group_rows`` rows by a hash of their keys,
    so that a length shared by a large part of all pieces is spread over many tasks.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    runs = spark.createDataFrame(plan or [(0, 0, 0, 0, 0)], "length int, first long, n long, to_sequence long, offset long")
    groups = max(1, -(-sum(counts.values()) // group_rows))
    grouped = pieces.withColumn("__group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
    sizes = grouped.groupBy("length", "__group").agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("length").orderBy("__group")) - F.col("__n")
    sizes = sizes.select("length", "__group", before.alias("__before"))
    rank = F.row_number().over(Window.partitionBy("length", "__group").orderBy(*keys)) - 1
    ranked = (grouped.withColumn("__rank", rank).join(sizes, ["length", "__group"])
              .withColumn("__rank", F.col("__rank") + F.col("__before")).drop("__before", "__group"))
    # Each length has few runs: they travel as one sorted array and are searched in place.
    listed = runs.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first", "n", "to_sequence", "offset"))).alias("__runs"))
    own = F.filter("__runs", lambda r: (r["first"] <= F.col("__rank")) & (F.col("__rank") < r["first"] + r["n"]))[0]
    return (ranked.join(F.broadcast(listed), "length").withColumn("__run", own)
            .withColumn("sequence_id", F.col("__run.to_sequence") + F.col("__rank") - F.col("__run.first"))
            .withColumn("offset", F.col("__run.offset")).drop("__run", "__runs", "__rank"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   with_ids: bool = False) -> DataFrame:
    """Pack every document (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start (ids of the document before it), length,
    ids_crc32, ids if asked for, sequence_id and offset (place in the sequence, without gaps).
    Null and empty texts are packed as their end mark alone; an empty table gives no rows.
    """
    return pack_best_fit(stored(tokenize_pieces(docs, tokenizer_path, capacity, end_id, with_ids), "pieces"), capacity)
