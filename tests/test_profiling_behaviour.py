"""Profiling behaviour that has no DuckDB statement: failures, limits and estimates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeforge.functions.numbers import double_width
from lakeforge.functions.timestamps import coerce_timestamp, strict_timestamp
from lakeforge.jobs import profiling


def test_strict_conversion_fails_naming_the_column(spark, tmp_path):
    # Made-up review dates for the test, one of them impossible.
    df = spark.createDataFrame([("2021-02-28 10:00:00",), (None,), ("2021-02-30 00:00:00",)], "t string")
    out = df.select(strict_timestamp("t", "review_answer_timestamp").alias("t"))
    target = str(tmp_path / "out")
    with pytest.raises(Exception, match="review_answer_timestamp"):
        out.write.parquet(target)
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))


def test_coercion_edges(spark):
    rows = [(" 2021-02-28 10:00:00 ",), ("2021-02-28",), ("2021-02-30 00:00:00",), ("NA",), ("",),
            ("31/12/2021",), ("2021-1-05 00:00:00",), ("2021-02-28 10:00:00\n",), (None,)]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(coerce_timestamp("s").alias("t")).collect()]
    assert [g is not None for g in got] == [True, True, False, False, False, False, False, True, False]


def test_double_width_expands_exponents(spark):
    df = spark.createDataFrame([(-12.0,), (0.0001,), (12345678.9,), (1e20,), (-1.5e-7,), (3.25,)], "x double")
    got = [r.w for r in df.select(double_width("x").alias("w")).collect()]
    assert got == [5, 6, 10, len("100000000000000000000.0"), len("-0.00000015"), 4]


def test_preview_limit_rows_come_from_input(spark, sf001):
    got = profiling.preview_limit(spark, sf001, n=7)
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    assert got.count() == 7
    assert got.exceptAll(items).count() == 0


def test_approx_distinct_within_three_percent(spark, sf001):
    est = {(r.table_name, r.column_name): r.approx_distinct
           for r in profiling.approx_distinct_profile(spark, sf001).collect()}
    for (table, column), value in est.items():
        exact = spark.read.parquet(f"{sf001}/{table}.parquet").agg(F.count_distinct(column)).first()[0]
        assert abs(value - exact) <= 0.03 * exact, (table, column, value, exact)
    assert len(est) == 8


def test_heavy_hitters_bounds(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    n = items.count()
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.approx_count for r in profiling.approx_heavy_hitters(spark, sf001).collect()}
    assert all(seller in got for seller, c in exact.items() if c >= 0.02 * n)
    assert all(exact[s] >= 0.01 * n and abs(c - exact[s]) <= 0.001 * n for s, c in got.items())
