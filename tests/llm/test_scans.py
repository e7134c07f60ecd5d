"""Line removal, hard negatives and clustering against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import clustering, hardnegatives, linedup

VECTOR = "vec_id long, label int, embedding array<double>"
NAN, INF = float("nan"), float("inf")


def expected_lines(rows, shortest=10):
    """What removing repeated lines must give, worked out with sets."""
    def key(line):
        bare = line.strip(" \t\n\x0b\x0c\r")
        bare = "".join(c.lower() if "A" <= c <= "Z" else c for c in bare)
        return bare if len(bare) >= shortest else None
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or key(x) is None or doc_id == min(holders[key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def lined():
    draw = random.Random(3)
    pool = ["a footer of many pages", " A FOOTER of many pages\t", "short", "éééé ééééé", "ééééééééé", "", "unique " * 9, "ÀÉ lines of letters", "àé lines of letters"]
    rows = [(k, "\n".join(draw.choice(pool) if draw.random() < 0.6 else f"own line {k} {j}" for j in range(draw.randint(0, 12))))
            for k in range(80)]
    return rows + [(200, None), (201, ""), (202, "\n\n"), (203, "a footer of many pages\r\n" * 3), (204, "long " * 200_000 + "\nshort"),
                   (205, "long " * 200_000), (7, rows[7][1]), (8, rows[9][1]), (None, "a footer of many pages")]


@pytest.mark.parametrize("shard_probes", [1_000_000, 3])
def test_repeated_lines_equal_direct_search(spark, lined, monkeypatch, shard_probes):
    """Also with many small shards, whose probes are spread over several tasks."""
    if shard_probes == 3:
        monkeypatch.setattr(linedup, "SHARD_LINES", 2)
    docs = spark.createDataFrame([(*r, 1) for r in lined], "doc_id long, text string, n_lines int").repartition(5)
    found = [tuple(r) for r in linedup.drop_repeated_lines(docs, shard_probes=shard_probes).collect()]
    assert sorted(found, key=repr) == sorted(expected_lines(lined), key=repr)


def test_empty_table_keeps_the_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert linedup.drop_repeated_lines(docs).collect() == []
    vectors = spark.createDataFrame([], VECTOR)
    assert clustering.cluster_vectors(vectors).collect() == []
    assert hardnegatives.mine_hard_negatives(vectors, F.lit(True)).collect() == []


def test_perfect_hash_gives_every_line_its_place():
    keys = linedup.hashes([str(k).encode() for k in range(5000)])
    assert sorted(linedup.PerfectHash.build(keys).places(keys)) == list(range(5000))


def odd_vectors(length):
    """Vectors that take no part, and one of another length."""
    return [(900, 1, None), (901, 1, [None] * length), (902, 1, [NAN] * length), (903, 1, [INF] + [0.0] * (length - 1)),
            (904, 1, []), (905, 1, [1.0, 2.0]), (906, 1, [1e30] * length)]


@pytest.mark.parametrize("block_rows", [16_384, 40])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hardnegatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hardnegatives, "GROUP_ANCHORS", block_rows // 8)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(12, 24))
    rows = [(k, int(draw.integers(0, 3)), (base[k % 12] + 0.6 * draw.normal(size=24)).round(1).tolist()) for k in range(200)]
    rows += [(200 + k, rows[k][1], rows[k][2]) for k in range(30)]  # copies: ties
    table = rows + odd_vectors(24) + [(907, None, rows[0][2]), (None, 1, rows[0][2]), (0, *rows[0][1:])]
    found = hardnegatives.mine_hard_negatives(spark.createDataFrame(table, VECTOR), F.col("vec_id") % 10 == 0).collect()
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, label, v in rows}
    expected = set()
    for a in range(0, len(rows), 10):
        score = {k: sum(x * y for x, y in zip(whole[a][1], v)) for k, (_, v) in whole.items() if k != a}
        ranked = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in ranked if whole[k][0] == whole[a][0]][:5]:
            inside = [n for n in ranked if whole[n][0] != whole[a][0] and 50 * score[p] <= 100 * score[n] <= 95 * score[p]][:3]
            expected |= {(a, p, rank + 1, n, score[p], score[n]) for rank, n in enumerate(inside)}
    assert len(found) == len(expected) > 50
    assert {tuple(r) for r in found} == expected


def test_clusters_equal_plain_k_means(spark):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(5, 16))
    rows = [(k, 0, (points[k % 5] + 0.3 * draw.normal(size=16)).tolist()) for k in range(300)]
    rows += [(300 + k, 0, rows[0][2]) for k in range(200)] + [(3, 0, rows[3][2])]  # many copies, one repeated row
    found = clustering.cluster_vectors(spark.createDataFrame(rows + odd_vectors(16), VECTOR).repartition(3), k=6, dimensions=16).collect()
    whole = [(k, [math.floor(1024 * x) for x in v]) for k, _, v in rows]
    first = sorted(whole, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:6]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(10):
        groups = defaultdict(list)
        for _, v in whole:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    placed = [(k, *nearest(v)[::-1]) for k, v in whole]
    inertia = defaultdict(int)
    for _, c, d in placed:
        inertia[c] += d
    expected = sorted((k, c, d, inertia[c], sum(inertia.values()), centroids[c]) for k, c, d in placed)
    assert sorted(tuple(r) for r in found) == expected


def test_fewer_vectors_than_clusters(spark):
    rows = [(k, 0, [float(k)] * 64) for k in range(3)]
    found = clustering.cluster_vectors(spark.createDataFrame(rows, VECTOR)).collect()
    assert {r["distance"] for r in found} == {0} and len({r["cluster"] for r in found}) == 3


def test_dictionaries_lose_nothing():
    draw = np.random.default_rng(7)
    vectors = np.concatenate([draw.integers(-9, 9, (50, 12)), np.ones((70, 12), np.int64)])
    widths, entries, codes = clustering.encode(vectors)
    assert sum(widths) == 12 and (np.concatenate([e[c] for e, c in zip(entries, codes)], axis=1) == vectors).all()
