"""Landing jobs: CSV exports and daily chunks, Parquet landings, partition reloads,
backfills, compaction and catalog registration."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators import extract as ex
from lakeforge.plans import landing
from lakeforge.plans.storage import spread_by
from lakeforge.schemas import SHOP_ORDERS, SOURCE_TABLES
from lakeforge.sources import catalog
from lakeforge.sources import csv as csvio
from lakeforge.sources.tables import read_table, table_path
from lakeforge.workspace import new_run_dir

EXPORTED = ["order_reviews", "shop_orders", "geolocation"]
INFERRED = ["order_payments", "geolocation", "order_reviews"]
TEXT_WITH_LINE_BREAKS = {"order_reviews"}
BUSINESS_DATES = [dt.date(2021, 11, 24), dt.date(2021, 11, 25), dt.date(2021, 11, 26), dt.date(2022, 1, 3)]
BACKFILL = (dt.datetime(2021, 11, 20), dt.datetime(2021, 12, 1))
DAILY = T.StructType([T.StructField("business_date", T.DateType()), *SHOP_ORDERS.fields])


def _business_day(df: DataFrame) -> DataFrame:
    return df.withColumn("business_date", F.to_date("updated_at"))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables written as CSV with a header (rewrites replace earlier output); returns
    the reviews read back with their own schema."""
    run = new_run_dir(spark, "csv_export")
    for table in EXPORTED:
        csvio.write_csv(read_table(spark, data_dir, table), f"{run}/{table}")
    return csvio.read_csv(spark, f"{run}/order_reviews", SOURCE_TABLES["order_reviews"], multi_line=True)


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types inferred from CSV exports of raw tables, one aggregation per file."""
    run = new_run_dir(spark, "csv_infer")
    frames = []
    for table in INFERRED:
        csvio.write_csv(read_table(spark, data_dir, table), f"{run}/{table}")
        frames.append(csvio.infer_types(csvio.read_csv_text(spark, f"{run}/{table}", table in TEXT_WITH_LINE_BREAKS), table))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_partition_sink(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """One CSV folder per requested business date of the order change feed."""
    run = new_run_dir(spark, "daily_csv")
    rows = ex.business_date_filter(read_table(spark, data_dir, "shop_orders"), "updated_at",
                                   BUSINESS_DATES if dates is None else dates)
    csvio.write_csv(spread_by(_business_day(rows), ["business_date"]), f"{run}/shop_orders",
                    partition_by=["business_date"])
    landed = csvio.read_csv(spark, f"{run}/shop_orders",
                            T.StructType([*SHOP_ORDERS.fields, T.StructField("business_date", T.DateType())]), multi_line=False)
    return landed.select(*DAILY.fieldNames())


def land_daily(df: DataFrame, root: str) -> None:
    """Land order changes as Parquet partitioned by business date (date of ``updated_at``)."""
    (spread_by(_business_day(df), ["business_date"]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("business_date").parquet(root))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    landed = spark.read.schema(DAILY).parquet(root)
    return landed.groupBy("business_date").agg(F.count("*").alias("row_count"))


def backfill(spark: SparkSession, source: DataFrame, root: str, start: dt.datetime, end: dt.datetime) -> None:
    """Reload every business date of ``[start, end)`` from the source rows of that range;
    dates without rows are cleared.  The control table is not touched: a backfill does
    not move the watermark."""
    last = (end - dt.timedelta(microseconds=1)).date()
    dates = [start.date() + dt.timedelta(days=i) for i in range((last - start.date()).days + 1)]
    rows = ex.business_date_filter(source, "updated_at", dates)
    rows = rows.where((F.col("updated_at") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
                      & (F.col("updated_at") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")))
    landing.reload_partitions(_business_day(rows), root, "business_date", dates)


def backfill_range(spark: SparkSession, data_dir: str, start: dt.datetime = BACKFILL[0],
                   end: dt.datetime = BACKFILL[1]) -> DataFrame:
    """Reprocess ``[start, end)`` of the order changes into the landed daily partitions;
    returns the row counts of the business dates in the range."""
    root = f"{new_run_dir(spark, 'backfill')}/shop_orders"
    source = read_table(spark, data_dir, "shop_orders")
    land_daily(source, root)
    backfill(spark, source, root, start, end)
    counts = daily_counts(spark, root)
    return counts.where((F.col("business_date") >= F.lit(start.date()))
                        & (F.col("business_date") < F.lit(end.date() if end.time() == dt.time() else
                                                           end.date() + dt.timedelta(days=1))))


def compact_and_cluster(spark: SparkSession, data_dir: str, max_rows: int = 100000) -> DataFrame:
    """Order lines rewritten into files of at most ``max_rows`` rows, clustered by seller
    and order; returns the rewritten data set."""
    path = f"{new_run_dir(spark, 'compact')}/order_items"
    landing.compact_and_cluster(read_table(spark, data_dir, "order_items"), path,
                                ["seller_id", "order_id"], max_rows)
    return spark.read.parquet(path)


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every control-table source as a permanent table of a new schema (plus a
    temporary view, which the listing leaves out) and list the schema's tables."""
    from lakeforge.plans import control as ctl
    run = new_run_dir(spark, "catalog")
    schema = f"sources_{uuid.uuid4().hex[:12]}"
    catalog.create_schema(spark, schema, f"{run}/{schema}.db")
    for spec in ctl.specs(read_table(spark, data_dir, "load_config")):
        catalog.register_external(spark, schema, spec.table_name, table_path(data_dir, spec.table_name))
    view = f"{schema}_control_view"
    read_table(spark, data_dir, "load_config").createOrReplaceTempView(view)
    # The listing is taken at once, so that the schema made for it can go; its sources stay.
    names = [r.table_name for r in catalog.list_tables(spark, schema).collect()]
    spark.catalog.dropTempView(view)
    spark.sql(f"DROP DATABASE `{schema}` CASCADE")
    return spark.createDataFrame([(n,) for n in names], "table_name string")
