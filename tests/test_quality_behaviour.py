"""Gates: results are recorded before blocking, and a blocked batch writes nothing downstream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeforge.jobs import quality
from lakeforge.operators import quality as q
from lakeforge.workspace import new_run_dir


def test_failing_gate_records_then_raises(spark, sf0001):
    path = f"{new_run_dir(spark, 'test_gate')}/results"
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    suite = quality.raw_suite(orders, "b9")
    with pytest.raises(q.QualityGateError):
        quality.record_and_gate(suite, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 5
    with pytest.raises(q.QualityGateError):
        quality.record_and_gate(suite, path)
    assert spark.read.parquet(path).count() == 5


def test_passing_gate_returns_results(spark, sf0001):
    path = f"{new_run_dir(spark, 'test_gate_ok')}/results"
    # Made-up clean order rows for the test.
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet").where(
        F.col("order_status").isin(quality.ORDER_STATUSES) & F.col("order_purchase_timestamp").isNotNull())
    recorded = quality.record_and_gate(quality.raw_suite(orders, "b1"), path)
    assert recorded.count() == 5 and recorded.where(~F.col("passed")).count() == 0


def test_blocked_raw_batch_writes_no_bronze(spark, sf0001):
    with pytest.raises(q.QualityGateError) as blocked:
        quality.raw_quality_gate(spark, sf0001, batch_id="b3")
    results = blocked.value.results.collect()
    assert sorted(results) == sorted(quality.raw_gate_report(spark, sf0001, batch_id="b3").collect())
    assert any(not r.passed for r in results)
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    runs = os.path.join(root, "lakeforge", "raw_gate")
    assert not any(os.path.exists(os.path.join(runs, r, "bronze")) for r in os.listdir(runs)
                   if os.path.exists(os.path.join(runs, r, "check_results", "batch_id=b3")))


def test_duplicate_rows_and_identity(spark):
    # Made-up order lines: one key twice identical, one key twice differing in a null.
    rows = [("o1", 1, 1.0, None), ("o1", 1, 1.0, None), ("o2", 1, 2.0, None), ("o2", 1, 2.0, 3.0), ("o3", 1, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "order_id string, order_item_id int, price double, freight_value double")
    got = {(r.order_id, r.row_count, r.identical) for r in q.duplicated_keys(df, ["order_id", "order_item_id"]).collect()}
    assert got == {("o1", 2, True), ("o2", 2, False)}


def test_empty_table_checks_pass_and_freshness_fails(spark):
    from lakeforge.functions.timestamps import ntz
    import datetime as dt
    df = spark.createDataFrame([], "x double, ts timestamp_ntz")
    res = q.run_checks(df, [q.in_range("x", "x", 0, 1), q.not_null("x_nn", "x")]).collect()
    assert all(r.checked_rows == 0 and r.failed_rows == 0 for r in res)
    fresh = q.freshness(df, "ts", ntz(dt.datetime(2024, 1, 1)), 24).first()
    assert fresh.newest_at is None and fresh.age_hours is None and fresh.passed is False
