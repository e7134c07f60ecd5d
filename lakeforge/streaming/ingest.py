"""Move newly landed raw files into bronze exactly once.

The file source remembers which files it has read in its checkpoint; the Parquet file
sink commits each micro-batch atomically in its own log.  Together they give
exactly-once ingestion across restarts.  ``availableNow`` processes everything that has
arrived and then stops, so the job can run on a schedule.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def raw_stream(spark: SparkSession, raw_dir: str, schema: T.StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files below ``raw_dir`` (any folder depth), explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_dir)


def ingest_new_files(spark: SparkSession, raw_dir: str, bronze_dir: str, schema: T.StructType,
                     checkpoint: str, transform: Callable[[DataFrame], DataFrame]) -> None:
    """Standardize every raw file not yet ingested and append it to bronze, then stop."""
    stream = transform(raw_stream(spark, raw_dir, schema))
    query = (stream.writeStream.format("parquet").option("path", bronze_dir)
                   .option("checkpointLocation", checkpoint).outputMode("append")
                   .trigger(availableNow=True).start())
    query.awaitTermination()


AUDIT_COLUMNS = "first_date date, last_date date, row_count bigint, newest_change timestamp_ntz, duration_ms bigint"


def ingest_audited(spark: SparkSession, raw_dir: str, bronze_dir: str, audit_dir: str, schema: T.StructType, checkpoint: str,
                   transform: Callable[[DataFrame], DataFrame], landed_at: str, changed_at: str,
                   files_per_batch: int | None = None) -> None:
    """Like :func:`ingest_new_files`, with one audit row per micro-batch in ``audit_dir``: the dates of
    its first and last ``landed_at``, its rows, its newest ``changed_at`` and how long it took.

    Bronze and audit rows stand in a folder of their batch, which a batch that has to run again after
    a stop replaces.  The figures are observed during the write.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        started, seen = time.monotonic(), Observation()
        day = F.to_date(landed_at)
        observed = batch.observe(seen, F.min(day).alias("first"), F.max(day).alias("last"),
                                 F.count(F.lit(1)).alias("n"), F.max(changed_at).alias("newest"))
        transform(observed).write.mode("overwrite").parquet(f"{bronze_dir}/batch_id={batch_id}")
        got, spent = seen.get, int((time.monotonic() - started) * 1000)
        row = spark.createDataFrame([(got["first"], got["last"], got["n"], got["newest"], spent)], AUDIT_COLUMNS)
        row.coalesce(1).write.mode("overwrite").parquet(f"{audit_dir}/batch_id={batch_id}")

    query = (raw_stream(spark, raw_dir, schema, files_per_batch).writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_audit(spark: SparkSession, audit_dir: str, sla_ms: int) -> DataFrame:
    """The audit rows of all micro-batches, with those marked that took longer than ``sla_ms``."""
    return (spark.read.schema(f"{AUDIT_COLUMNS}, batch_id bigint").parquet(audit_dir)
            .select("batch_id", *[c.split()[0] for c in AUDIT_COLUMNS.split(", ")], (F.col("duration_ms") > sla_ms).alias("sla_breached")))
