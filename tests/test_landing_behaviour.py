"""Landing layouts: folders per date, reloads that clear, compaction bounds."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeforge.jobs import landing as jobs
from lakeforge.plans import landing
from lakeforge.sources.tables import read_table
from lakeforge.workspace import new_run_dir


def test_reload_clears_empty_partitions_and_keeps_others(spark, sf0001):
    root = f"{new_run_dir(spark, 'test_reload')}/orders"
    orders = read_table(spark, sf0001, "shop_orders")
    jobs.land_daily(orders, root)
    before = {r.business_date: r.row_count for r in jobs.daily_counts(spark, root).collect()}
    days = sorted(before)
    emptied, replaced = days[0], days[1]
    new = orders.withColumn("business_date", F.to_date("updated_at")).where(
        F.col("business_date") == F.lit(replaced)).limit(1)
    landing.reload_partitions(new, root, "business_date", [emptied, replaced])
    after = {r.business_date: r.row_count for r in jobs.daily_counts(spark, root).collect()}
    assert emptied not in after
    assert after[replaced] == 1
    assert {d: n for d, n in after.items() if d != replaced} == {
        d: n for d, n in before.items() if d not in (emptied, replaced)}


def test_daily_csv_folders_only_for_dates_with_rows(spark, sf0001):
    dates = [dt.date(2021, 11, 24), dt.date(1990, 1, 1)]
    out = jobs.daily_partition_sink(spark, sf0001, dates=dates)
    assert out.where(F.col("business_date") == F.lit(dt.date(1990, 1, 1))).count() == 0
    expected = read_table(spark, sf0001, "shop_orders").where(F.to_date("updated_at") == F.lit(dates[0]))
    assert out.drop("business_date").exceptAll(expected).count() == 0
    assert out.count() == expected.count()


def test_compaction_caps_files_and_orders_rows(spark, sf001):
    path = f"{new_run_dir(spark, 'test_compact')}/items"
    items = read_table(spark, sf001, "order_items")
    landing.compact_and_cluster(items, path, ["seller_id", "order_id"], 1000)
    files = sorted(glob.glob(os.path.join(path.replace("file:", ""), "*.parquet")))
    ranges = []
    for f in files:
        t = pq.read_table(f, columns=["seller_id", "order_id"]).to_pylist()
        assert 0 < len(t) <= 1000
        keys = [(r["seller_id"], r["order_id"]) for r in t]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1[0] <= lo2[0]
    back = spark.read.parquet(path)
    assert back.count() == items.count() and back.exceptAll(items).count() == 0


def test_csv_round_trip_keeps_edge_text(spark, tmp_path):
    from lakeforge.schemas import ORDER_REVIEWS
    from lakeforge.sources import csv as csvio
    # Made-up review rows with the text shapes a raw export must survive.
    rows = [("r1", "o1", 5, "", "a, \"quoted\"\r\nline", " 2021-01-01 00:00:00 ", "NA"),
            ("r2", "o2", None, None, "ação 😀", "", None),
            ("r3", "o3", 1, "  ", "01037", "2021-02-30", "2021-03-01 10:00:00")]
    df = spark.createDataFrame(rows, ORDER_REVIEWS)
    path = str(tmp_path / "reviews")
    csvio.write_csv(df, path)
    csvio.write_csv(df, path)
    back = csvio.read_csv(spark, path, ORDER_REVIEWS)
    assert sorted(back.collect()) == sorted(df.collect())
