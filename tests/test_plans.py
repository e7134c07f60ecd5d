"""Physical plans: no Python in the hot path, pruned scans, pushed filters, combined aggregates."""

from __future__ import annotations

import pytest

from lakeforge.jobs import curation, extraction, profiling, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PURE_JOBS = [
    profiling.sorted_first_n, profiling.project_columns, profiling.coerce_timestamps,
    profiling.date_parts, profiling.month_filter, profiling.count_distinct, profiling.value_counts,
    profiling.approved_month_counts, profiling.year_month_counts, profiling.max_string_length,
    profiling.max_numeric_width, profiling.csv_profile_ddl, profiling.approx_distinct_profile,
    curation.order_cdc_detect, curation.review_dedupe, curation.payment_item_reconcile,
    curation.zip_prefix_centroids, curation.product_category_translate, curation.bronze_standardize_buyers,
    quality.check_nulls, quality.check_range, quality.check_regex, quality.check_unique,
    quality.check_batch_growth, quality.check_review_date_format, quality.order_time_rules,
    quality.check_schema_reviews, extraction.business_date_filter, extraction.partition_keys_manifest,
    extraction.pending_periods, extraction.watermark_lookup,
]


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(profiling.count_distinct(spark, sf0001))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert schema.startswith("struct<order_id:string,product_id:string,seller_id:string>")


def test_newest_row_is_combined_before_the_shuffle(spark, sf0001):
    plan = plan_of(curation.live_orders(spark.read.parquet(f"{sf0001}/shop_orders.parquet")))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_checks_scan_each_table_once(spark, sf0001):
    plan = plan_of(quality.order_time_rules(spark, sf0001))
    assert plan.count("FileScan parquet") == 1


def test_history_windows_are_split_by_day(spark, sf0001):
    history = curation.customer_history(spark.read.parquet(f"{sf0001}/buyers.parquet"))
    plan = plan_of(history)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    big = [w for w in windows if "_bucket" in w]
    small = [w for w in windows if "_bucket" not in w]
    # Row-level windows run per (key, day); only boundary tables (a row per key and day)
    # are windowed per key.
    assert big and all("_edge_row" in w or "_carry" in w for w in small)
