"""Incremental extraction: reruns, restarts, landing layout and the control table."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from lakeforge.jobs.extraction import AS_OF, seed_control
from lakeforge.plans import control as ctl
from lakeforge.plans import watermark as wm
from lakeforge.sources.tables import read_table
from lakeforge.workspace import new_run_dir


def _sources(spark, data_dir):
    def read(name):
        return read_table(spark, data_dir, name)
    return read


def test_second_run_lands_nothing_and_keeps_the_control_table(spark, sf0001):
    run = new_run_dir(spark, "test_rerun")
    store = seed_control(spark, sf0001, run)
    first = wm.extract(spark, _sources(spark, sf0001), store, AS_OF, f"{run}/land", f"{run}/m1")
    after_first = sorted(store.current().collect())
    assert first.count() > 0
    second = wm.extract(spark, _sources(spark, sf0001), store, AS_OF, f"{run}/land", f"{run}/m2")
    assert second.count() == 0
    assert sorted(store.current().collect()) == after_first


def test_each_period_folder_holds_exactly_its_rows(spark, sf0001):
    run = new_run_dir(spark, "test_layout")
    store = seed_control(spark, sf0001, run)
    manifest = wm.extract(spark, _sources(spark, sf0001), store, AS_OF, f"{run}/land", f"{run}/m")
    orders = read_table(spark, sf0001, "shop_orders")
    for row in manifest.where(F.col("table_name") == "shop_orders").collect()[:5]:
        folder = f"{run}/land/shop_orders/period={row.period_start.date().isoformat()}"
        landed = spark.read.parquet(folder)
        expected = orders.where((F.col("updated_at") >= F.lit(row.period_start))
                                & (F.col("updated_at") < F.lit(row.period_end)))
        assert landed.columns == orders.columns
        assert landed.exceptAll(expected.select(*landed.columns)).count() == 0
        assert landed.count() == expected.count() == row.row_count


def test_stopped_run_leaves_control_table_and_rerun_repairs(spark, sf0001):
    run = new_run_dir(spark, "test_restart")
    store = seed_control(spark, sf0001, run)
    before = sorted(store.current().collect())

    def failing(name):
        if name not in ("shop_orders", "order_items"):
            raise ConnectionError(name)
        return read_table(spark, sf0001, name)

    with pytest.raises(ConnectionError):
        wm.extract(spark, failing, store, AS_OF, f"{run}/land", f"{run}/m")
    assert sorted(store.current().collect()) == before
    wm.extract(spark, _sources(spark, sf0001), store, AS_OF, f"{run}/land", f"{run}/m")
    clean_run = new_run_dir(spark, "test_clean")
    clean = seed_control(spark, sf0001, clean_run)
    wm.extract(spark, _sources(spark, sf0001), clean, AS_OF, f"{clean_run}/land", f"{clean_run}/m")
    assert sorted(store.current().collect()) == sorted(clean.current().collect())
    for table in ("shop_orders", "order_items"):
        a = spark.read.parquet(f"{run}/land/{table}")
        b = spark.read.parquet(f"{clean_run}/land/{table}")
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_advance_never_moves_back_and_adds_unknown_tables(spark):
    control = spark.createDataFrame(
        [("a", dt.datetime(2022, 3, 1), 1, "day", "cdc", "id", "ts"),
         ("b", None, 1, "month", "scd1", "id", "ts")],
        "table_name string, last_extract_date timestamp_ntz, duration int, duration_type string, "
        "load_type string, primary_key string, watermark_column string")
    landed = spark.createDataFrame(
        [("a", dt.datetime(2022, 2, 1)), ("b", dt.datetime(2021, 5, 1)), ("c", dt.datetime(2020, 1, 2))],
        "table_name string, period_end timestamp_ntz")
    got = {r.table_name: r for r in ctl.advance(control, landed).collect()}
    assert got["a"].last_extract_date == dt.datetime(2022, 3, 1)
    assert got["b"].last_extract_date == dt.datetime(2021, 5, 1)
    assert (got["c"].duration, got["c"].duration_type, got["c"].load_type) == (1, "day", "incremental")


def test_month_and_date_filters_reach_the_scan(spark, sf001):
    from lakeforge.jobs import extraction, profiling
    for df in (profiling.month_filter(spark, sf001), extraction.business_date_filter(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        pushed = plan.split("PushedFilters: [", 1)[1]
        assert pushed.split("], ")[0].count("GreaterThanOrEqual(") >= 1, plan


def test_layered_load_isolates_a_failing_table(spark, sf0001):
    from lakeforge.plans.pipeline import load_tables
    run = new_run_dir(spark, "test_layers")
    store = seed_control(spark, sf0001, run)
    before = {r.table_name: r.last_extract_date for r in store.current().collect()}

    def sources(name):
        if name == "buyers":
            raise OSError("source unavailable")
        return read_table(spark, sf0001, name)

    summary = {r.table_name: r for r in load_tables(spark, sources, store, "b1", AS_OF, run).collect()}
    assert summary["buyers"].status == "failed" and summary["buyers"].error == "OSError"
    assert all(r.status == "succeeded" for n, r in summary.items() if n != "buyers")
    after = {r.table_name: r.last_extract_date for r in store.current().collect()}
    assert after["buyers"] == before["buyers"]
    assert after["shop_orders"] > before["shop_orders"]


def test_lookback_picks_up_late_rows(spark, tmp_path):
    # Made-up change rows: one lands late into a day that was already extracted.
    rows = [(1, dt.datetime(2024, 1, 14, 10)), (2, dt.datetime(2024, 1, 15, 9)), (3, dt.datetime(2024, 1, 16, 8))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    spec = ctl.ExtractSpec("t", dt.datetime(2024, 1, 16), 1, "day", "cdc", "id", "ts")
    assert wm.start_mark(df, spec) == dt.datetime(2024, 1, 16)
    assert wm.start_mark(df, spec, lookback=2) == dt.datetime(2024, 1, 14)
    month = ctl.ExtractSpec("t", dt.datetime(2024, 3, 5), 1, "month", "cdc", "id", "ts")
    assert wm.start_mark(df, month, lookback=1) == dt.datetime(2024, 2, 1)
    got = wm.land_table(spark, df, spec, dt.datetime(2024, 1, 17), str(tmp_path / "land"), lookback=2)
    assert sorted((r.period_start.day, r.row_count) for r in got.collect()) == [(14, 1), (15, 1), (16, 1)]
