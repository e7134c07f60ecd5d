"""The command-line runner resolves jobs and writes their result."""

from __future__ import annotations

import pytest

from lakeforge.__main__ import main, resolve
from lakeforge.jobs import marketplace, profiling
from lakeforge.operators.quality import QualityGateError


def test_resolve_names():
    assert resolve("profiling.value_counts") is profiling.value_counts
    assert resolve("marketplace.shipping_lanes") is marketplace.shipping_lanes
    with pytest.raises(SystemExit):
        resolve("nothing.value_counts")
    with pytest.raises(SystemExit):
        resolve("profiling.not_a_job")


def test_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "counts")
    main(["profiling.count_distinct", sf0001, out])
    assert sorted(r.column_name for r in spark.read.parquet(out).collect()) == ["order_id", "product_id", "seller_id"]


def test_blocked_batch_ends_with_an_error(spark, sf0001):
    with pytest.raises(QualityGateError):
        main(["quality.raw_quality_gate", sf0001])
