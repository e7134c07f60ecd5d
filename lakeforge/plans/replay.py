"""Replaying a change feed batch by batch into a keyed state.

The state after each batch is stored as a delta log: partition ``batch=b`` holds the
rows that batch ``b`` changed (the batch's newest row of a key, when it is newer than
everything before).  The state as of batch ``b`` is the newest row per key over the
deltas up to ``b``, so every intermediate state is kept and a failed batch can be rerun
from the state before it.

All batches of a backlog are replayed in one pass: a window over each key's per-batch
newest rows compares each batch with the running maximum of the earlier ones.  This is
the same sequence of states as applying the batches one after another, without one
Spark job per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.latest import newest_per_key
from lakeforge.plans.control import missing_path
from lakeforge.plans.storage import spread_by


def batch_deltas(changes: DataFrame, key: str, pick: Sequence[str], batch: str) -> DataFrame:
    """Rows by which each batch changes the state, tagged with their batch."""
    per_batch = newest_per_key(changes, [key, batch], pick)
    version = F.struct(*[F.col(c) for c in pick])
    earlier = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    tagged = per_batch.withColumn("_best_before", F.max(version).over(earlier))
    return (tagged.where(F.col("_best_before").isNull() | (version > F.col("_best_before")))
                  .drop("_best_before"))


def state_as_of(deltas: DataFrame, key: str, pick: Sequence[str], batch: str, upto=None) -> DataFrame:
    """State (tombstones kept) after batch ``upto`` (all batches when None)."""
    rows = deltas if upto is None else deltas.where(F.col(batch) <= F.lit(upto))
    return newest_per_key(rows.drop(batch), [key], pick)


def write_deltas(deltas: DataFrame, path: str, batch: str) -> None:
    """Store deltas as one partition per batch; rewriting a batch replaces only it."""
    (spread_by(deltas, [batch]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(batch).parquet(path))


def apply_batch(spark: SparkSession, path: str, batch_rows: DataFrame, key: str, pick: Sequence[str],
                batch: str, batch_value) -> None:
    """Apply one batch to the stored state: keep the batch's rows that are newer than the
    state before it and store them as that batch's delta (idempotent on rerun)."""
    try:
        log = spark.read.parquet(path)
        before = state_as_of(log.where(F.col(batch) < F.lit(batch_value)), key, pick, batch)
    except AnalysisException as exc:
        if not missing_path(exc):
            raise
        before = None
    newest = newest_per_key(batch_rows, [key], pick)
    if before is not None:
        version = F.struct(*[F.col(c) for c in pick])
        prior = before.select(key, version.alias("_prior"))
        newest = (newest.join(prior, on=key, how="left")
                        .where(F.col("_prior").isNull() | (version > F.col("_prior"))).drop("_prior"))
    write_deltas(newest.withColumn(batch, F.lit(batch_value)), path, batch)
