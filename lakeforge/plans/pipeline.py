"""Config-driven load: each control-table source goes through raw, bronze and silver by
its load type, and one table's failure does not stop the others.

Per table: extract (rows since the aligned watermark and before ``as_of`` for watermarked
tables, everything otherwise), land the raw rows unchanged for the batch, gate them, standardize
to bronze, and bring silver up to date by the table's load type:

- ``full``: bronze replaces the previous copy;
- ``incremental``: the rows of the batch replace those that share their key;
- ``scd1`` and ``cdc``: newest version per key, deletes kept as flagged rows;
- ``scd2``: validity history, rebuilt for the keys the batch touched from all their changes.

Silver tables are stored by buckets of their key, of which a batch rewrites only those it
touches.  New silver data becomes visible for all tables together, in one step after all
writes; a failed table keeps its previous data and watermark, and its rows come again with the
next batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.timestamps import ntz
from lakeforge.operators import merge, quality, standardize
from lakeforge.operators.latest import newest_per_key
from lakeforge.plans import control as ctl
from lakeforge.plans.snapshots import Snapshot, TableStore, merge_batch, merge_history
from lakeforge.plans.watermark import truncate

# Bronze standardization per source table; other tables land unchanged.
STANDARDIZERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "shop_orders": standardize.standardize_orders,
    "buyers": lambda df: standardize.standardize_accounts(df, "customer"),
    "merchants": lambda df: standardize.standardize_accounts(df, "seller"),
}
BOOKKEEPING = {"updated_at", "is_deleted", "ingested_at", "change_seq"}
HISTORY_KEY = "_key"
SUMMARY = ("table_name string, load_type string, status string, raw_rows bigint, silver_rows bigint, "
           "error string")


def extract_batch(source: DataFrame, spec: ctl.ExtractSpec, as_of: dt.datetime) -> DataFrame:
    """Rows of this batch: since the aligned watermark and before ``as_of``; all rows
    for tables without a watermark column (a full extract)."""
    if not spec.watermark_column:
        return source
    ts = F.col(spec.watermark_column)
    cond = ts < ntz(as_of)
    if spec.last_extract_date is not None:
        cond = cond & (ts >= ntz(truncate(spec.last_extract_date, spec.duration_type)))
    return source.where(cond)


def update_silver(silver: TableStore, bronze: DataFrame, spec: ctl.ExtractSpec) -> dict[str, Snapshot]:
    """Write what a batch changes in a silver table; returns the snapshots to publish."""
    keys, table = spec.keys, spec.table_name
    version = [c for c in ("updated_at", "change_seq", "ingested_at") if c in bronze.columns]
    kind = (spec.load_type or "full").lower()
    if kind == "full" or not keys:
        return {table: silver.write(bronze, table)}
    if kind == "incremental":
        # Repeated keys in one batch collapse to their newest row, preferring filled values.
        batch = newest_per_key(bronze, keys, version + [c for c in bronze.columns if c not in [*keys, *version]])
        return {table: merge_batch(silver, table, batch.select(*bronze.columns), keys,
                                   lambda stored, new: merge.incremental_merge(stored, new, keys, "merge"))}
    if kind in ("scd1", "cdc"):
        return {table: merge_batch(silver, table, bronze, keys, lambda stored, new: newest_per_key(
            stored.unionByName(new), keys, version or bronze.columns))}
    if kind == "scd2":
        tracked = [c for c in bronze.columns if c not in BOOKKEEPING and c not in keys]
        # The key of a history is one column; several key columns travel as a struct.
        keyed = bronze.withColumn(HISTORY_KEY, F.struct(*keys)).drop(*keys)
        return merge_history(silver, table, keyed, HISTORY_KEY, tracked, "updated_at", "ingested_at", "is_deleted")
    raise ValueError(f"unknown load type {spec.load_type!r}")


def silver_table(silver: TableStore, table: str) -> DataFrame:
    """The published rows of a silver table, with the key columns of histories side by side."""
    rows = silver.table(table)
    if HISTORY_KEY in rows.columns:
        return rows.select(f"{HISTORY_KEY}.*", *[c for c in rows.columns if c != HISTORY_KEY])
    return rows


def load_tables(spark: SparkSession, sources: Callable[[str], DataFrame], store: ctl.ControlStore,
                batch_id: str, as_of: dt.datetime, root: str,
                suites: Mapping[str, Sequence[quality.Check]] | None = None, parallel_tables: int = 4) -> DataFrame:
    """Load every control-table source for one batch; returns a summary row per table.

    The checks of a table's suite, and that its key is never null, are counted while the raw rows
    are written; a table that fails one is not loaded.  Silver tables stand in ``<root>/silver``.
    """
    control = store.current()
    silver = TableStore(spark, f"{root}/silver")
    changed: dict[str, Snapshot] = {}

    def load(spec: ctl.ExtractSpec) -> tuple[int, int, dt.datetime | None]:
        """Rows landed, rows in silver, and the latest watermark value of one table."""
        raw_path = f"{root}/raw/{spec.table_name}/batch_id={batch_id}"
        batch = extract_batch(sources(spec.table_name), spec, as_of)
        suite = [quality.not_null(f"{k} is null", k) for k in spec.keys] + list((suites or {}).get(spec.table_name, ()))
        seen = Observation(f"raw_{spec.table_name}_{batch_id}")
        metrics = [F.count(F.lit(1)).alias("rows")] + [F.count_if(c.failed).alias(f"f{i}") for i, c in enumerate(suite)]
        if spec.watermark_column:
            metrics.append(F.max(spec.watermark_column).alias("mark"))
        batch.observe(seen, *metrics).write.mode("overwrite").parquet(raw_path)
        landed = seen.get
        if failed := [c.name for i, c in enumerate(suite) if landed[f"f{i}"]]:
            raise quality.QualityGateError(f"{spec.table_name}: {', '.join(failed)}")
        bronze = STANDARDIZERS.get(spec.table_name, lambda df: df)(spark.read.parquet(raw_path))
        snapshots = update_silver(silver, bronze, spec)
        rows = silver.read(snapshots[spec.table_name]).count()
        changed.update(snapshots)
        return landed["rows"], rows, landed.get("mark")

    summary, marks = [], []
    specs = ctl.specs(control)
    # Tables are independent: their jobs run concurrently on the cluster.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        for spec, done in [(spec, pool.submit(load, spec)) for spec in specs]:
            try:
                landed, rows, mark = done.result()
            except Exception as exc:
                summary.append((spec.table_name, spec.load_type, "failed", None, None, type(exc).__name__))
                continue
            summary.append((spec.table_name, spec.load_type, "succeeded", landed, rows, None))
            if mark is not None:
                marks.append((spec.table_name, mark))
    if changed:
        silver.publish(changed)
    if marks:
        store.commit(ctl.advance(control, spark.createDataFrame(marks, "table_name string, period_end timestamp_ntz")))
    return spark.createDataFrame(summary, SUMMARY)
