"""Profiling jobs compared with their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from lakeforge.jobs import profiling
from lakeforge.jobs.sql import statement
from tests.compare import assert_same_rows

CASES = {
    "sorted_first_n": (profiling.sorted_first_n, True),
    "project_columns": (profiling.project_columns, False),
    "coerce_timestamps": (profiling.coerce_timestamps, False),
    "strict_timestamps": (profiling.strict_timestamps, False),
    "date_parts": (profiling.date_parts, False),
    "month_filter": (profiling.month_filter, False),
    "count_distinct": (profiling.count_distinct, False),
    "value_counts": (profiling.value_counts, True),
    "approved_month_counts": (profiling.approved_month_counts, True),
    "year_month_counts": (profiling.year_month_counts, True),
    "max_string_length": (profiling.max_string_length, False),
    "max_numeric_width": (profiling.max_numeric_width, False),
    "csv_profile_ddl": (profiling.csv_profile_ddl, False),
}


@pytest.mark.parametrize("name", ["max_string_length", "csv_profile_ddl", "value_counts"])
def test_odd_tables(spark, odd_dir, name):
    job, ordered = CASES[name]
    assert_same_rows(job(spark, odd_dir), statement(name), odd_dir, ordered=ordered)
