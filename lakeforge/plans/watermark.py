"""Incremental extraction by watermark: find pending periods, land them, advance.

Periods are half-open, start at the watermark truncated to its day or month (or at the
earliest value of the watermark column when the table was never extracted), and step by
``duration`` days or months.  A period is pending when it ends at or before ``as_of`` and
holds at least one row.  Rows are cut into periods with column arithmetic in one pass;
only the range ``[watermark, as_of)`` is scanned (the bounds are pushed into the scan).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.periods import period_index, shift, unit_of
from lakeforge.functions.timestamps import ntz
from lakeforge.plans import control as ctl
from lakeforge.plans.storage import spread_by

PERIOD_COLUMN = "period"


def truncate(ts: dt.datetime, duration_type: str) -> dt.datetime:
    if unit_of(duration_type) == "MONTH":
        return dt.datetime(ts.year, ts.month, 1)
    return dt.datetime(ts.year, ts.month, ts.day)


def start_mark(source: DataFrame, spec: ctl.ExtractSpec, lookback: int = 0) -> dt.datetime | None:
    """Aligned watermark; a table never extracted starts at its earliest value.

    ``lookback`` moves the start back by that many periods so that rows committed late
    into already landed periods are picked up again (their folders are replaced).
    """
    mark = spec.last_extract_date
    if mark is None:
        mark = source.agg(F.min(spec.watermark_column)).first()[0]
        lookback = 0
    if mark is None:
        return None
    start = truncate(mark, spec.duration_type)
    for _ in range(lookback * spec.duration):
        start = truncate(start - dt.timedelta(microseconds=1), spec.duration_type)
    return start


def with_periods(source: DataFrame, spec: ctl.ExtractSpec, start: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Rows of the pending periods, tagged with ``period_start`` and ``period_end``."""
    ts = F.col(spec.watermark_column)
    w = ntz(start)
    rows = source.where((ts >= w) & (ts < ntz(as_of)))
    idx = period_index(ts, w, spec.duration, spec.duration_type)
    start_c = shift(w, idx * F.lit(spec.duration), spec.duration_type)
    end_c = shift(w, (idx + 1) * F.lit(spec.duration), spec.duration_type)
    tagged = rows.withColumn("period_start", start_c).withColumn("period_end", end_c)
    return tagged.where(F.col("period_end") <= ntz(as_of))


def pending_periods(sources: Callable[[str], DataFrame], control: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(table_name, period_start, period_end, row_count) of every pending period."""
    frames = []
    for spec in ctl.specs(control):
        if not spec.watermark_column:
            continue
        src = sources(spec.table_name)
        start = start_mark(src, spec)
        if start is None:
            continue
        tagged = with_periods(src, spec, start, as_of)
        frames.append(tagged.groupBy("period_start", "period_end").agg(F.count("*").alias("row_count"))
                            .select(F.lit(spec.table_name).alias("table_name"), "*"))
    if not frames:
        return control.sparkSession.createDataFrame(
            [], "table_name string, period_start timestamp_ntz, period_end timestamp_ntz, row_count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def land_table(spark: SparkSession, source: DataFrame, spec: ctl.ExtractSpec, as_of: dt.datetime,
               land_root: str, lookback: int = 0) -> DataFrame | None:
    """Land each pending period of one table as its own folder
    ``<land_root>/<table>/period=yyyy-MM-dd``; return (period_start, period_end, row_count).

    The counts are an aggregation over the same pushed-down source range, which avoids
    listing and opening every landed file again.

    Writing uses dynamic partition overwrite, so running again for the same periods
    replaces their folders instead of adding to them.
    """
    start = start_mark(source, spec, lookback)
    if start is None:
        return None
    tagged = with_periods(source, spec, start, as_of)
    path = f"{land_root}/{spec.table_name}"
    out = tagged.withColumn(PERIOD_COLUMN, F.date_format("period_start", "yyyy-MM-dd")).drop(
        "period_start", "period_end")
    (spread_by(out, [PERIOD_COLUMN]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD_COLUMN).parquet(path))
    return tagged.groupBy("period_start", "period_end").agg(F.count("*").alias("row_count"))


def extract(spark: SparkSession, sources: Callable[[str], DataFrame], store: ctl.ControlStore,
            as_of: dt.datetime, land_root: str, manifest_path: str,
            lookback: int = 0, parallel_tables: int = 4) -> DataFrame:
    """Land every pending period of every watermarked table, then advance the control
    table.  Returns the landed periods (table_name, period_start, period_end, row_count).

    The manifest is written after all data; the control table moves only after that.
    A run that fails part-way leaves the control table alone and can be run again.
    ``lookback`` re-reads that many periods before each watermark for late commits.
    """
    control = store.current()
    specs = [spec for spec in ctl.specs(control) if spec.watermark_column]

    def land(spec: ctl.ExtractSpec) -> DataFrame | None:
        got = land_table(spark, sources(spec.table_name), spec, as_of, land_root, lookback)
        return None if got is None else got.select(F.lit(spec.table_name).alias("table_name"), "*")

    # Tables are independent: their landing jobs run concurrently on the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(len(specs), parallel_tables))) as pool:
        frames = [f for f in pool.map(land, specs) if f is not None]
    if frames:
        manifest = frames[0]
        for f in frames[1:]:
            manifest = manifest.unionByName(f)
    else:
        manifest = spark.createDataFrame(
            [], "table_name string, period_start timestamp_ntz, period_end timestamp_ntz, row_count bigint")
    manifest.write.mode("overwrite").parquet(manifest_path)
    written = spark.read.parquet(manifest_path)
    if written.limit(1).count():
        store.commit(ctl.advance(control, written.select("table_name", "period_end")))
    return written
