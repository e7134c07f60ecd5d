"""Edge cases written by hand: month boundaries, null keys, empty and all-null columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeforge.operators import extract, profile
from lakeforge.plans import control as ctl
from lakeforge.plans import watermark as wm


def test_month_boundaries(spark):
    rows = [(1, dt.datetime(2021, 10, 31, 23, 59, 59, 999999)), (2, dt.datetime(2021, 11, 1)),
            (3, dt.datetime(2021, 11, 30, 23, 59, 59, 999999)), (4, dt.datetime(2021, 12, 1)), (5, None),
            (6, dt.datetime(2020, 2, 29, 12))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    assert sorted(r.id for r in extract.month_filter(df, "ts", 2021, 11).collect()) == [2, 3]
    assert [r.id for r in extract.month_filter(df, "ts", 2020, 2).collect()] == [6]
    parts = {r.id: r for r in profile.date_parts(df, "ts", ["id"]).collect()}
    assert (parts[3].period, parts[3].month_start) == ("2021-11", dt.datetime(2021, 11, 1))
    assert parts[5].purchase_year is None and parts[5].month_start is None
    assert (parts[6].purchase_month, parts[6].period) == (2, "2020-02")


def test_semi_join_keeps_each_customer_once(spark):
    customers = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "customer_id string, v int")
    orders = spark.createDataFrame(
        [("a", dt.datetime(2021, 11, 2)), ("a", dt.datetime(2021, 11, 3)), ("b", dt.datetime(2021, 12, 1)),
         (None, dt.datetime(2021, 11, 5))], "customer_id string, ts timestamp_ntz")
    got = sorted(r.v for r in extract.customers_of_month(customers, orders, "customer_id", "ts", 2021, 11).collect())
    assert got == [1, 4]


def test_sizing_of_empty_and_all_null_columns(spark):
    df = spark.createDataFrame([(None, True, -12, 0.0001), (None, None, 5, 12345678.9), (None, False, None, -12.0)],
                               "t string, b boolean, i bigint, d double")
    types = [r.sql_type for r in profile.sized_sql_types(df, "x").orderBy("column_position").collect()]
    assert types == ["VARCHAR(0)", "BOOLEAN", "INTEGER(3)", "FLOAT(12,2)"]
    empty = spark.createDataFrame([], "t string, i int")
    assert [r.sql_type for r in profile.sized_sql_types(empty, "e").orderBy("column_position").collect()] == [
        "VARCHAR(0)", "INTEGER(0)"]


def test_periods_start_at_the_aligned_watermark(spark):
    spec = ctl.ExtractSpec("t", dt.datetime(2024, 1, 16, 13, 5), 1, "day", "cdc", "id", "ts")
    rows = [(1, dt.datetime(2024, 1, 16, 0, 0)), (2, dt.datetime(2024, 1, 16, 23, 59, 59)),
            (3, dt.datetime(2024, 1, 18, 1)), (4, dt.datetime(2024, 1, 15, 23)), (5, None),
            (6, dt.datetime(2024, 1, 31, 0, 0))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    start = wm.start_mark(df, spec)
    assert start == dt.datetime(2024, 1, 16)
    tagged = {r.id: (r.period_start, r.period_end)
              for r in wm.with_periods(df, spec, start, dt.datetime(2024, 1, 31)).collect()}
    assert tagged == {1: (dt.datetime(2024, 1, 16), dt.datetime(2024, 1, 17)),
                      2: (dt.datetime(2024, 1, 16), dt.datetime(2024, 1, 17)),
                      3: (dt.datetime(2024, 1, 18), dt.datetime(2024, 1, 19))}


def test_monthly_periods_of_two_months(spark):
    spec = ctl.ExtractSpec("t", None, 2, "month", "incremental", "id", "ts")
    rows = [(1, dt.datetime(2021, 1, 31, 12)), (2, dt.datetime(2021, 2, 28)), (3, dt.datetime(2021, 3, 1)),
            (4, dt.datetime(2021, 6, 30))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    start = wm.start_mark(df, spec)
    got = {r.id: r.period_start.month for r in wm.with_periods(df, spec, start, dt.datetime(2021, 7, 1)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 5}
