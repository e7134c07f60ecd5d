"""Replay, streaming and audited-load jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.jobs import streams
from lakeforge.jobs.sql import statement

CASES = {
    "cdc_batch_replay": streams.cdc_batch_replay,
    "streaming_order_cdc": streams.streaming_order_cdc,
}


def test_audit_rows(spark, sf0001):
    report = streams.audit_metrics_report(spark, sf0001, batch_id="b7", sla_ms=0).collect()
    assert {(r.table_name, r.stage) for r in report} == {
        (t, s) for t in ("live_orders", "customer_history") for s in ("read", "transform", "write")}
    assert all(r.batch_id == "b7" and r.status == "succeeded" and r.duration_ms >= 0 for r in report)
    by = {(r.table_name, r.stage): r.row_count for r in report}
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    assert by[("live_orders", "read")] == orders.count()
    assert by[("live_orders", "transform")] == by[("live_orders", "write")]
    assert all(r.sla_breached == (r.duration_ms > 0) for r in report)


def test_streaming_restart_gives_the_same_table(spark, sf0001):
    from lakeforge.jobs.curation import ORDER_PICK
    from lakeforge.plans.landing import land_parquet_batch
    from lakeforge.schemas import SHOP_ORDERS
    from lakeforge.streaming import order_cdc
    from lakeforge.streaming.ingest import raw_stream
    from lakeforge.workspace import new_run_dir
    run = new_run_dir(spark, "test_stream_restart")
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    day = F.to_date("ingested_at")
    first, last = orders.agg(F.min(day), F.max(day)).first()
    middle = first + (last - first) / 2
    for i, part in enumerate([orders.where(day <= F.lit(middle)), orders.where(day > F.lit(middle))]):
        land_parquet_batch(part, f"{run}/raw", f"w{i}", F.col("ingested_at"))
        stream = raw_stream(spark, f"{run}/raw", SHOP_ORDERS, max_files_per_trigger=7)
        order_cdc.run_order_cdc(stream, "order_id", ORDER_PICK, f"{run}/log", f"{run}/checkpoint")
        if i == 0:
            order_cdc.compact_log(spark, f"{run}/log", f"{run}/snapshot", "order_id", ORDER_PICK)
    expected = streams.cdc_batch_replay(spark, sf0001)
    for snapshot in (None, f"{run}/snapshot"):
        got = order_cdc.live_table(spark, f"{run}/log", "order_id", ORDER_PICK, drop=["ingested_at"],
                                   snapshot_dir=snapshot)
        assert got.count() == expected.count()
        assert got.exceptAll(expected.select(*got.columns)).count() == 0
