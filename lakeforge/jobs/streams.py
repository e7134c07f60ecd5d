"""Change-feed jobs: batch replay, streaming change application and the audited load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.jobs.curation import ORDER_PICK, customer_history, order_state
from lakeforge.operators import cdc
from lakeforge.plans import audit, replay
from lakeforge.plans.landing import land_parquet_batch
from lakeforge.plans.snapshots import TableStore
from lakeforge.schemas import SHOP_ORDERS
from lakeforge.sources.tables import read_table
from lakeforge.streaming import order_cdc
from lakeforge.streaming.ingest import raw_stream
from lakeforge.workspace import new_run_dir

STAGE_SLA_MS = 60_000


def cdc_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order change feed one ingestion day at a time (all days in one pass),
    storing the state after every day; returns the live table after the last day."""
    run = new_run_dir(spark, "cdc_replay")
    changes = read_table(spark, data_dir, "shop_orders").withColumn("batch", F.to_date("ingested_at"))
    replay.write_deltas(replay.batch_deltas(changes, "order_id", ORDER_PICK, "batch"), f"{run}/state", "batch")
    state = replay.state_as_of(spark.read.parquet(f"{run}/state"), "order_id", ORDER_PICK, "batch")
    return cdc.live_rows(state, drop=["ingested_at"])


def streaming_order_cdc(spark: SparkSession, data_dir: str, files_per_batch: int = 200) -> DataFrame:
    """Land the order changes as daily raw files, stream them in ingestion order in
    micro-batches, and keep the live order table current."""
    run = new_run_dir(spark, "stream_cdc")
    land_parquet_batch(read_table(spark, data_dir, "shop_orders"), f"{run}/raw", "b1",
                       F.col("ingested_at"))
    stream = raw_stream(spark, f"{run}/raw", SHOP_ORDERS, max_files_per_trigger=files_per_batch)
    order_cdc.run_order_cdc(stream, "order_id", ORDER_PICK, f"{run}/log", f"{run}/checkpoint")
    return order_cdc.live_table(spark, f"{run}/log", "order_id", ORDER_PICK, drop=["ingested_at"])


def audit_metrics_report(spark: SparkSession, data_dir: str, batch_id: str = "b1", sla_ms: int = STAGE_SLA_MS,
                         run: str | None = None) -> DataFrame:
    """Load the live orders and the customer history with an audit row per table and
    stage; audit rows are written after the data and before the watermark moves.  A batch that
    runs again in the same folder ``run`` replaces its data and its audit rows."""
    from lakeforge.jobs.extraction import seed_control
    from lakeforge.plans import control as ctl
    run = run or new_run_dir(spark, "audited_load")
    control = seed_control(spark, data_dir, run)
    store = TableStore(spark, f"{run}/curated")
    orders, buyers = read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "buyers")
    records = audit.audited_load(store, "live_orders", orders, lambda df: cdc.live_rows(order_state(df), drop=["ingested_at"]))
    records += audit.audited_load(store, "customer_history", buyers, customer_history)
    logged = audit.record_audit(spark, records, batch_id, f"{run}/audit_log")
    if all(r.status == "succeeded" for r in records):
        landed = orders.select(F.lit("shop_orders").alias("table_name"), F.col("updated_at").alias("period_end")).unionByName(
            buyers.select(F.lit("buyers").alias("table_name"), F.col("updated_at").alias("period_end")))
        control.commit(ctl.advance(control.current(), landed))
    return audit.audit_report(logged, sla_ms)
