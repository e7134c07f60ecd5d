"""Incremental refresh of the analytics table, gated batches and repaired days."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import types as T
from lakeforge.sources import csv

TABLES = ("shop_orders", "buyers", "order_items", "order_payments", "order_reviews")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_plain_csv_is_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a\n" + "12345678\n" * 100_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        schema = T.StructType().add("a", "integer")
        assert csv.read_csv(spark, str(tmp_path), schema, multi_line=False).rdd.getNumPartitions() > 3
        assert csv.read_csv(spark, str(tmp_path), schema, multi_line=False).where("a = 12345678").count() == 100_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
