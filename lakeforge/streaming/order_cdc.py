"""Keep the live order table current from a stream of order changes.

The newest change per order is kept in Spark's state store by a streaming aggregation
(``max_by`` over the version tuple), so late, repeated and re-landed changes never
replace a newer one and a delete followed by an older change stays deleted.  Each
micro-batch emits the orders whose state it touched; they are appended to a change log
partitioned by micro-batch id (a retried micro-batch replaces its own partition), and
the live table is the newest logged row per order without tombstones.  State and
progress live in the checkpoint, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.latest import newest_per_key


def newest_changes(stream: DataFrame, key: str, pick: Sequence[str]) -> DataFrame:
    cols = [c for c in stream.columns if c != key]
    agg = stream.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*pick)).alias("_row"))
    return agg.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_order_cdc(stream: DataFrame, key: str, pick: Sequence[str], log_dir: str, checkpoint: str,
                  state_store: str | None = ROCKSDB) -> None:
    """Process every available change, then stop.

    The state holds one row per key, as large as the live table itself, so it is kept in
    RocksDB (on local disk, checkpointed with the query) rather than in executor memory.
    """
    if state_store:
        stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("micro_batch", F.lit(batch_id)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("micro_batch").parquet(log_dir))

    query = (newest_changes(stream, key, pick).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(write_batch)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def compact_log(spark: SparkSession, log_dir: str, snapshot_dir: str, key: str, pick: Sequence[str]) -> None:
    """Fold the change log into a snapshot of the newest change per key (tombstones
    kept), written to a new folder together with the last micro-batch it covers.  Later
    reads start from the snapshot and only merge the micro-batches after it."""
    log = spark.read.parquet(log_dir)
    through = log.agg(F.max("micro_batch")).first()[0]
    state = newest_per_key(log.drop("micro_batch"), [key], pick)
    state.withColumn("through_batch", F.lit(through)).write.mode("errorifexists").parquet(snapshot_dir)


def live_table(spark: SparkSession, log_dir: str, key: str, pick: Sequence[str],
               deleted: str = "is_deleted", drop: Sequence[str] = (), snapshot_dir: str | None = None) -> DataFrame:
    """Newest logged change per key, tombstones removed (from a snapshot plus the
    micro-batches after it, when a snapshot is given)."""
    log = spark.read.parquet(log_dir)
    if snapshot_dir:
        snap = spark.read.parquet(snapshot_dir)
        through = snap.select("through_batch").first()[0]
        rows = log.where(F.col("micro_batch") > F.lit(through)).drop("micro_batch")
        rows = snap.drop("through_batch").unionByName(rows)
    else:
        rows = log.drop("micro_batch")
    state = newest_per_key(rows, [key], pick)
    return state.where(~F.col(deleted)).drop(deleted, *drop)
