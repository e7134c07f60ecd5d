"""Benchmark decontamination by winnowing.

Every text is reduced to fingerprints: the smallest hash of six consecutive words in each run
of eight such strings.  Two texts that share 13 consecutive words share such a run, and so at
least one fingerprint.  Fingerprints of training and benchmark texts are joined; only the
documents found that way are compared word by word, which extends the hits to exactly the
words that a benchmark passage covers.

Everything is DataFrame work.  The benchmark side is broadcast while it is small; beyond that
Spark shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import maybe_broadcast, stored

GRAM, RUN = 6, 8
WINDOW = GRAM + RUN - 1
MAX_BROADCAST_ROWS = 300_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than letters and digits part words; all other characters belong to them.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text (null: none) with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), "")


def _with_fingerprints(texts: DataFrame, keys: list[str], short: list[int]) -> DataFrame:
    """``keys`` and ``fingerprint`` of every text; ``short`` asks for all strings of these many
    words as well, each step a column of its own so that it is worked out once."""
    hashed = texts.select(*keys, F.transform(F.array_remove(F.split(F.coalesce("text", F.lit("")), GAP), ""),
                                             lambda w: F.xxhash64(F.lower(w))).alias("h"))
    grams = hashed.select(*keys, "h", F.transform("h", lambda x, i: F.xxhash64(
        x, *[F.get("h", i + k) for k in range(1, GRAM)])).alias("least"))
    for step in (1, 2, 4):  # the least of 2, 4, 8 neighbours
        grams = grams.select(*keys, "h", F.transform(
            "least", lambda x, i: F.least(x, F.get("least", i + step))).alias("least"))
    whole = [F.when(F.size("h") >= n, F.transform(F.sequence(F.lit(1), F.size("h") - n + 1), lambda i: F.xxhash64(
        F.lit(n), F.slice("h", i, n)))).otherwise(F.array().cast("array<bigint>")) for n in short]
    return grams.select(*keys, F.explode(F.array_distinct(F.concat("least", *whole))).alias("fingerprint"))


def _windows(words: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """Every string of consecutive words, for each size, with its place."""
    parts = [words.where(F.size("words") >= n).select(*keys, F.lit(n).alias("size"), F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " ")
    )).alias("start", "window")) for n in sizes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_share: int = 20) -> DataFrame:
    """Where benchmark passages occur in documents: one row per row of ``docs`` (doc_id, text).

    A passage is 13 consecutive words of a benchmark item (item_id, text), or the whole of a
    shorter one.  Returns doc_id, n_words, n_hit (words inside any passage), item_ids (text, in
    order, of the items whose passages occur) and contaminated: some words are hit, and at least
    one in ``least_share``.  Null, empty and wordless texts have no words and hit nothing.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"),
                                    "text").where(F.size("words") > 0), "benchmark_words")
    short = sorted(r["n"] for r in items.where(F.size("words") < WINDOW).select(F.size("words").alias("n")).distinct().collect())
    known = _with_fingerprints(items, [], short).distinct()
    texts = docs.select("doc_id", "text")
    found = (_with_fingerprints(texts, ["doc_id"], short).join(maybe_broadcast(known, MAX_BROADCAST_ROWS), "fingerprint")
             .select("doc_id").distinct())
    found = stored(found, "contamination_candidates")
    candidates = stored(texts.join(maybe_broadcast(found, MAX_BROADCAST_ROWS), "doc_id", "left_semi")
                        .select("doc_id", words_of(F.col("text")).alias("words")), "candidate_words")
    long_items = items.where(F.size("words") >= WINDOW)
    passages = _windows(long_items, ["item_id"], [WINDOW]).select("window", "item_id").unionByName(
        items.where(F.size("words") < WINDOW).select(F.array_join("words", " ").alias("window"), "item_id"))
    passages = stored(passages.groupBy("window").agg(F.collect_set("item_id").alias("items")), "benchmark_passages")
    hits = _windows(candidates, ["doc_id"], [WINDOW, *short]).join(maybe_broadcast(passages, MAX_BROADCAST_ROWS), "window")
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")), lambda a: a["n"])
    by_doc = hits.groupBy("doc_id").agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(
        F.collect_set("items")))).alias("item_ids")).select(F.col("doc_id").alias("__doc"), covered.cast("long").alias("n_hit"), "item_ids")
    counted = docs.select("doc_id", F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), GAP), "")).cast("long").alias("n_words"))
    by_doc = stored(by_doc, "contamination_hits")
    joined = counted.join(maybe_broadcast(by_doc, MAX_BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("__doc")), "left")
    hit = F.coalesce("n_hit", F.lit(0))
    return joined.select("doc_id", "n_words", hit.alias("n_hit"),
                         F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                         ((hit > 0) & (least_share * hit >= F.col("n_words"))).alias("contaminated"))
