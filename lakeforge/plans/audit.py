"""Audit trail of load runs: rows and duration per batch, table and stage.

A load runs in three stages, ``read``, ``transform`` and ``write``.  Each is timed on the driver
around its Spark action.  Running a batch again replaces its data and its audit rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans.snapshots import Snapshot, TableStore

AUDIT_SCHEMA = ("batch_id string, table_name string, stage string, row_count bigint, status string, "
                "duration_ms bigint, error string")


@dataclass
class StageRecord:
    table_name: str
    stage: str
    row_count: int | None
    status: str
    duration_ms: int
    error: str | None = None


def _timed(table: str, stage: str, fn: Callable[[], int]) -> StageRecord:
    start = time.monotonic()
    try:
        rows, status, error = fn(), "succeeded", None
    except Exception as exc:
        rows, status, error = None, "failed", f"{type(exc).__name__}: {exc}"[:2000]
    return StageRecord(table, stage, rows, status, max(0, int((time.monotonic() - start) * 1000)), error)


def audited_load(store: TableStore, table: str, source: DataFrame,
                 transform: Callable[[DataFrame], DataFrame]) -> list[StageRecord]:
    """Run read, transform and write of one table, recording each stage.

    ``read`` counts the source (from file footers where it is Parquet), ``transform`` writes the
    result once to new folders, and ``write`` makes them the table's content, without a copy.
    Loading again replaces the table.
    """
    staged: list[Snapshot] = []

    def stage() -> int:
        rows = Observation()
        staged.append(store.write(transform(source).observe(rows, F.count(F.lit(1)).alias("rows")), table))
        return int(rows.get["rows"])

    def publish() -> int:
        store.publish({table: staged[0]})
        return records[1].row_count

    records: list[StageRecord] = []
    for name, step in (("read", source.count), ("transform", stage), ("write", publish)):
        if records and records[-1].status == "failed":
            records.append(StageRecord(table, name, None, "failed", 0, "an earlier stage failed"))
        else:
            records.append(_timed(table, name, step))
    return records


def record_audit(spark: SparkSession, records: list[StageRecord], batch_id: str, path: str) -> DataFrame:
    """Write the batch's audit rows, replacing any earlier rows of the same batch."""
    rows = [(batch_id, r.table_name, r.stage, r.row_count, r.status, r.duration_ms, r.error) for r in records]
    df = spark.createDataFrame(rows, AUDIT_SCHEMA)
    (df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))
    return spark.read.schema(AUDIT_SCHEMA).parquet(path).where(F.col("batch_id") == batch_id)


def audit_report(audit: DataFrame, sla_ms: int) -> DataFrame:
    """Audit rows with a flag for stages that took longer than ``sla_ms``."""
    return audit.select("batch_id", "table_name", "stage", "row_count", "status", "duration_ms",
                        (F.col("duration_ms") > F.lit(sla_ms)).alias("sla_breached"))
