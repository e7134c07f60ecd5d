"""Removal of long byte strings that occur more than once anywhere in a corpus.

Every byte is removed that lies in a string of ``length`` bytes (200) which also starts at
another place, in the same or another document.  The answer is exact, up to collisions of
64-bit hashes.

A run-length index (``runindex``) finds the matches, but one index of a whole corpus would not
split into tasks.  Texts are therefore cut so that equal strings meet: each string of that length
is represented by its anchor, the 64 bytes in it with the smallest hash.  Neighbouring strings
mostly share their anchor, so that a document is a short list of spans, each a run of strings
with one anchor.  Equal strings have equal anchors, hence:

1. anchors that occur once in the corpus, which are nearly all, hold no repeated string;
2. a span whose whole content occurs again is repeated from end to end;
3. only the other spans with a shared anchor, at the edges of repeated passages, are indexed,
   one example of each content, many anchors to an index of bounded size;
4. an anchor with more contents than fit an index has the hashes of its strings counted instead.

Counts are combined before the shuffle, so that a passage shared by a third of all documents
never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import maybe_broadcast, stored
from lakeforge.llm.runindex import RunLengthIndex

ANCHOR = 64
SEGMENT = 1 << 18
#: About how many bytes one index holds, and the most contents of one anchor that go into one.
INDEX_BYTES, INDEX_CONTENTS = 1 << 18, 2000
#: Entries of a few dozen bytes that may be sent to every task; more are joined by a shuffle.
MAX_BROADCAST_ENTRIES = 1_000_000
_MASK = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, SEGMENT + (1 << 12))
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SEGMENT + (1 << 12))


class Hashed:
    """Hashes of all strings of a piece of text, from sums over its mixed 8-byte words."""

    def __init__(self, data: np.ndarray) -> None:
        words = data.astype(np.uint64)
        for width in (1, 2, 4):
            words = words[:-width] | (words[width:] << np.uint64(8 * width))
        words = (words ^ (words >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        words = (words ^ (words >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.sums = np.r_[np.uint64(0), np.cumsum((words ^ (words >> np.uint64(32))) * _UP[:len(words)], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end - 7] - self.sums[start]) * _DOWN[start]
        return (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def pieces(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A long text in pieces that hold each string of ``length`` bytes exactly once."""
    for start in range(0, len(data) - length + 1, SEGMENT):
        yield start, data[start:start + SEGMENT + length - 1]


def anchor_spans(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of one piece: anchor hash, content hash, first and last start of each span."""
    hashed = Hashed(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashed.of(at, at + ANCHOR)
    least, width, need = (anchors & ~_MASK) | at.astype(np.uint64), 1, length - ANCHOR + 1
    while 2 * width <= need:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < need:
        least = np.minimum(least[:width - need], least[need - width:])
    place = (least & _MASK).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    last = np.r_[first[1:], len(place)] - 1
    return anchors[place[first]], hashed.of(first, last + length), first, last


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)


def _spans(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.zeros(0, np.int64)] * 5]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = _bytes(text)
                for start, piece in pieces(data, length):
                    anchor, content, first, last = anchor_spans(piece, length)
                    parts.append([anchor.view(np.int64), content.view(np.int64), np.full(len(first), key), first + start, last + start])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)],
                                             ["anchor", "content", "doc_id", "first", "last"])
    return docs.mapInArrow(find, "anchor long, content long, doc_id long, first long, last long")


def _contents(asked: DataFrame) -> DataFrame:
    """The bytes of every span asked for (array ``spans`` by document, with the text)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = _bytes(text)
                rows += [(s["anchor"], s["copies"], key, s["first"], data[s["first"]:s["end"]].tobytes()) for s in spans]
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                             ["anchor", "copies", "doc_id", "first", "data"])
    return asked.mapInArrow(find, "anchor long, copies long, doc_id long, first long, data binary")


def _indexed(length: int):
    """Task function: the repeated ranges among the contents of one index."""
    def run(table: pa.Table) -> pa.Table:
        text, first, end = RunLengthIndex(table["data"].to_pylist()).repeated(length)
        start = table["first"].to_numpy()[text]
        return pa.table({"doc_id": table["doc_id"].to_numpy()[text], "first": start + first, "end": start + end})
    return run


def _strings(contents: DataFrame, length: int) -> DataFrame:
    """The hash of every string in the contents."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.zeros(0, np.int64)] * 4]
            for copies, key, first, data in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.arange(len(data) - length + 1)
                found = Hashed(np.frombuffer(data, np.uint8)).of(at, at + length)
                parts.append([found.view(np.int64), np.full(len(at), key), at + first, np.full(len(at), copies)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)],
                                             ["string", "doc_id", "first", "copies"])
    return contents.select("copies", "doc_id", "first", "data").mapInArrow(
        find, "string long, doc_id long, first long, copies long")


def repeated_ranges(docs: DataFrame, length: int = 200, index_contents: int = INDEX_CONTENTS) -> DataFrame:
    """Byte ranges (doc_id, first, end) that strings repeated in the corpus cover; they overlap."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = stored(_spans(texts, length), "spans")
    shared = spans.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"))
    shared = stored(shared.where("n > 1").select("anchor", (F.col("least") != F.col("most")).alias("mixed")), "shared_anchors")
    spans = stored(spans.join(shared, "anchor").withColumn("end", F.col("last") + length), "shared_spans")
    whole = spans.where("not mixed").select("doc_id", "first", "end")
    mixed = spans.where("mixed")
    groups = stored(mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "end")).alias("span")), "span_contents")
    asked = groups.groupBy(F.col("span.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "copies", "span.first", "span.end")).alias("spans"))
    copies = groups.where("copies > 1").select("anchor", "content")
    n, size = groups.agg(F.count("*"), F.sum(F.col("span.end") - F.col("span.first"))).first()
    if n <= MAX_BROADCAST_ENTRIES:
        asked, copies = F.broadcast(asked), F.broadcast(copies)
    copied = mixed.join(copies, ["anchor", "content"], "left_semi")
    contents = stored(_contents(texts.join(asked, "doc_id").select("doc_id", "text", "spans")), "contents")
    crowded = stored(groups.groupBy("anchor").count().where(F.col("count") > index_contents).select("anchor"), "crowded_anchors")
    place = F.pmod(F.xxhash64("anchor"), F.lit((size or 0) // INDEX_BYTES + 1))
    indexed = (contents.join(crowded, "anchor", "left_anti").select(place.alias("index"), "doc_id", "first", "data")
               .groupBy("index").applyInArrow(_indexed(length), "doc_id long, first long, end long"))
    strings = stored(_strings(contents.join(crowded, "anchor", "left_semi"), length), "strings")
    again = stored(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), "repeated_strings")
    single = strings.where("copies = 1").join(maybe_broadcast(again, MAX_BROADCAST_ENTRIES), "string").select(
        "doc_id", "first", (F.col("first") + length).alias("end"))
    return whole.unionByName(copied.select("doc_id", "first", "end")).unionByName(indexed).unionByName(single)


def _runs(by_doc: DataFrame) -> DataFrame:
    """Overlapping and touching ranges of each document merged into runs."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
            apart = owner << 40  # documents side by side on one line, further apart than any text is long
            first, end = (f.to_numpy() + apart for f in batch.column(1).flatten().flatten())
            reach = np.maximum.accumulate(end)
            start = np.flatnonzero(np.r_[True, first[1:] > reach[:-1]][:len(first)])
            stop = np.r_[start[1:], len(first)][:len(start)] - 1
            runs = pa.StructArray.from_arrays([pa.array(first[start] - apart[start]), pa.array(reach[stop] - apart[start])],
                                              ["first", "end"])
            offsets = np.searchsorted(owner[start], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), runs)],
                                             ["doc_id", "runs"])
    return by_doc.mapInArrow(merge, "doc_id long, runs array<struct<first:long,end:long>>")


def remove_repeats(docs: DataFrame, length: int = 200, index_contents: int = INDEX_CONTENTS) -> DataFrame:
    """What is left of every document of ``docs`` (doc_id, text) without repeated strings.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the other bytes, in
    UTF-8; a run may cut a character).  All occurrences go, the first one too.  Null texts count as
    empty.  Rows that repeat a doc_id share their ranges, so ids should be unique.
    """
    by_doc = repeated_ranges(docs, length, index_contents).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("ranges"))
    runs = stored(_runs(by_doc), "runs")
    if (runs.agg(F.sum(F.size("runs"))).first()[0] or 0) <= MAX_BROADCAST_ENTRIES:
        runs = F.broadcast(runs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2).to_pylist()):
                data, kept, end = _bytes(text), [], 0
                for run in runs or ():
                    kept.append(data[end:run["first"]].tobytes())
                    end = run["end"]
                left = b"".join([*kept, data[end:].tobytes()])
                rows.append((len(data), len(data) - len(left), len(runs or ()), left))
            columns = list(zip(*rows)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(runs, "doc_id", "left")
            .select("doc_id", "text", "runs").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
