"""Quality jobs compared with their DuckDB statements at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from lakeforge.jobs import quality
from lakeforge.jobs.sql import statement
from tests.compare import assert_same_rows

CASES = {
    "check_nulls": (quality.check_nulls, False),
    "check_range": (quality.check_range, False),
    "check_regex": (quality.check_regex, False),
    "check_unique": (quality.check_unique, False),
    "check_batch_growth": (quality.check_batch_growth, True),
    "check_review_date_format": (quality.check_review_date_format, False),
    "check_freshness": (quality.check_freshness, False),
    "order_time_rules": (quality.order_time_rules, False),
    "check_schema_reviews": (quality.check_schema_reviews, False),
    "gated_batch_publish": (quality.gated_batch_publish, False),
    "raw_quality_gate": (quality.raw_gate_report, False),
    "curated_quality_gate": (quality.curated_gate_report, False),
    "reference_integrity_gate": (quality.reference_gate_report, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, ordered = CASES[name]
    assert_same_rows(job(spark, sf001), statement(name), sf001, ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    job, ordered = CASES[name]
    assert_same_rows(job(spark, odd_dir), statement(name), odd_dir, ordered=ordered)
