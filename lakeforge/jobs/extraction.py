"""Extraction jobs: month and business-date slices, chunks by a driving table, and
control-table driven incremental and full extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import extract as ex
from lakeforge.plans import control as ctl
from lakeforge.plans import watermark as wm
from lakeforge.plans.storage import spread_by, write_parquet
from lakeforge.schemas import SOURCE_TABLES
from lakeforge.sources.tables import read_table
from lakeforge.workspace import new_run_dir

AS_OF = dt.datetime(2022, 7, 1)
MONTH = (2021, 11)
BUSINESS_DATES = [dt.date(2021, 11, 24), dt.date(2021, 11, 25), dt.date(2021, 11, 26),
                  dt.date(2022, 1, 3), dt.date(2021, 11, 25)]
LOOKUP_NAMES = ["shop_orders", "order_payments", "buyers", "Buyers", "not_a_table"]
CHILD_TABLES = ["order_items", "order_payments", "order_reviews"]


def _sources(spark: SparkSession, data_dir: str):
    return lambda name: read_table(spark, data_dir, name)


def _control(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_config")


def seed_control(spark: SparkSession, data_dir: str, run: str) -> ctl.ControlStore:
    """A control store for this run, starting from the source's control table."""
    store = ctl.ControlStore(spark, f"{run}/control")
    store.commit(_control(spark, data_dir))
    return store


def business_date_filter(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Order change rows whose change time falls on one of the requested dates."""
    return ex.business_date_filter(read_table(spark, data_dir, "shop_orders"), "updated_at",
                                   BUSINESS_DATES if dates is None else dates)


def partition_keys_manifest(spark: SparkSession, data_dir: str, db: str = "ecomm",
                            prefix: str = "landing/") -> DataFrame:
    """Object name and row count of every daily chunk of the order change feed."""
    table = "shop_orders"
    day = F.date_format("business_date", "yyyyMMdd")
    counts = (read_table(spark, data_dir, table).groupBy(F.to_date("updated_at").alias("business_date"))
              .agg(F.count("*").alias("row_count")).where(F.col("business_date").isNotNull()))
    key = F.concat(F.lit(f"{prefix}{db}/{table}/"), day, F.lit("/"), day,
                   F.lit("-" + table.replace("_", "-") + ".csv"))
    return counts.select("business_date", "row_count", key.alias("object_key"))


def monthly_customer_chunk(spark: SparkSession, data_dir: str, year: int = MONTH[0],
                           month: int = MONTH[1]) -> DataFrame:
    """Customer rows of everyone who ordered in the month, landed under ``yyyyMM``."""
    chunk = ex.customers_of_month(read_table(spark, data_dir, "buyers"),
                                  read_table(spark, data_dir, "shop_orders"),
                                  "customer_id", "order_purchase_timestamp", year, month)
    return write_parquet(chunk, f"{new_run_dir(spark, 'monthly_chunk')}/buyers/{year:04d}{month:02d}")


def related_chunk_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, payments and reviews cut into monthly chunks by their order's purchase
    month, every month of a table landed in one partitioned write."""
    run = new_run_dir(spark, "related_chunks")
    orders = read_table(spark, data_dir, "shop_orders")
    frames = []
    for table in CHILD_TABLES:
        tagged = ex.related_chunks(read_table(spark, data_dir, table), orders, "order_id",
                                   "order_purchase_timestamp")
        landed = write_parquet(spread_by(tagged, ["month"]), f"{run}/{table}", partition_by=["month"])
        frames.append(landed.groupBy("month").agg(F.count("*").alias("row_count"))
                            .select(F.lit(table).alias("table_name"), "month", "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def pending_periods(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Source periods not yet extracted, per control-table row with a watermark column."""
    periods = wm.pending_periods(_sources(spark, data_dir), _control(spark, data_dir), as_of)
    return periods.select("table_name", "period_start", "period_end")


def watermark_lookup(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """Last extract time of each requested table (exact names)."""
    return ctl.lookup(_control(spark, data_dir), LOOKUP_NAMES if names is None else list(names))


def watermark_advance(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Control table after landing every currently pending period."""
    landed = pending_periods(spark, data_dir, as_of).select("table_name", "period_end")
    return ctl.advance(_control(spark, data_dir), landed)


def watermark_extract(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Land every pending period of every watermarked table, then advance the watermarks."""
    run = new_run_dir(spark, "watermark_extract")
    store = seed_control(spark, data_dir, run)
    return wm.extract(spark, _sources(spark, data_dir), store, as_of, f"{run}/landing", f"{run}/manifest")


def full_extract(spark: SparkSession, data_dir: str, batch_id: str = "b1",
                 as_of: dt.datetime = AS_OF) -> DataFrame:
    """Land a whole copy of every control-table source without a watermark column."""
    run = new_run_dir(spark, "full_extract")
    store = seed_control(spark, data_dir, run)
    return full_copy(spark, _sources(spark, data_dir), store, batch_id, as_of, f"{run}/landing")


def full_copy(spark: SparkSession, sources, store: ctl.ControlStore, batch_id: str, as_of: dt.datetime,
              land_root: str) -> DataFrame:
    """Land each unwatermarked table whole as ``<table>/batch_id=<id>``; a rerun of the
    batch replaces that folder.  The control table moves after all writes."""
    from lakeforge.functions.timestamps import ntz
    control = store.current()
    tables = [s.table_name for s in ctl.specs(control) if not s.watermark_column]
    frames = []
    for table in tables:
        path = f"{land_root}/{table}/batch_id={batch_id}"
        sources(table).write.mode("overwrite").parquet(path)
        frames.append(spark.read.parquet(path).agg(F.count("*").alias("row_count"))
                           .select(F.lit(table).alias("table_name"), "row_count",
                                   ntz(as_of).alias("landed_at")))
    store.commit(ctl.set_extracted(control, tables, as_of))
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint, landed_at timestamp_ntz")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def config_driven_load(spark: SparkSession, data_dir: str, batch_id: str = "b1",
                       as_of: dt.datetime = AS_OF) -> DataFrame:
    """Take every control-table source through raw, bronze and silver by its load type;
    returns one summary row per table (a failed table does not stop the others)."""
    from lakeforge.plans.pipeline import load_tables
    run = new_run_dir(spark, "config_load")
    store = seed_control(spark, data_dir, run)
    return load_tables(spark, _sources(spark, data_dir), store, batch_id, as_of, run)
