"""The extract control table: one row per source table with its watermark settings.

The table is kept as versions of a small Parquet dataset (``version`` partition column).
A new version is appended only after the data it describes has been written, so a run
that stops early leaves the previous version current and can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.schemas import LOAD_CONFIG

CONTROL_COLUMNS = [f.name for f in LOAD_CONFIG.fields]


@dataclass(frozen=True)
class ExtractSpec:
    """One control-table row."""
    table_name: str
    last_extract_date: dt.datetime | None
    duration: int
    duration_type: str
    load_type: str | None
    primary_key: str | None
    watermark_column: str | None

    @property
    def keys(self) -> list[str]:
        return [k.strip() for k in (self.primary_key or "").split(",") if k.strip()]


def specs(control: DataFrame) -> list[ExtractSpec]:
    """The control rows as specs.  The control table has one row per source table, so
    collecting it is bounded by the number of sources, not by data volume."""
    return [ExtractSpec(**{c: r[c] for c in CONTROL_COLUMNS}) for r in control.select(*CONTROL_COLUMNS).collect()]


def missing_path(exc: AnalysisException) -> bool:
    """True when a read failed only because the dataset has not been written yet."""
    return exc.getCondition() == "PATH_NOT_FOUND"


class ControlStore:
    """Versioned control table below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _all(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def latest_version(self) -> int:
        try:
            v = self._all().agg(F.max("version")).first()[0]
        except AnalysisException as exc:
            if missing_path(exc):
                return 0
            raise
        return int(v or 0)

    def current(self) -> DataFrame:
        v = self.latest_version()
        if v == 0:
            raise LookupError(f"no control table at {self.path}")
        return self._all().where(F.col("version") == v).select(*CONTROL_COLUMNS)

    def commit(self, control: DataFrame) -> DataFrame:
        """Append ``control`` as the next version and return it."""
        v = self.latest_version() + 1
        (control.select(*CONTROL_COLUMNS).withColumn("version", F.lit(v))
                .coalesce(1).write.mode("append").partitionBy("version").parquet(self.path))
        return self.current()


def lookup(control: DataFrame, names: list[str]) -> DataFrame:
    """Last extract time of each requested name (exact match; null when the table has no
    row or was never extracted).  One output row per distinct requested name."""
    spark = control.sparkSession
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "table_name string")
    return wanted.join(control.select("table_name", "last_extract_date"), on="table_name", how="left")


def advance(control: DataFrame, landed: DataFrame) -> DataFrame:
    """New control table after landing periods ``(table_name, period_end)``.

    Each watermark becomes the greatest of its old value and the landed period ends
    (a null old value counts as lowest); it never moves back.  Landed names without a
    control row are added with a one-day incremental default.
    """
    ends = landed.groupBy("table_name").agg(F.max("period_end").alias("_landed"))
    j = control.join(ends, on="table_name", how="full_outer")
    new_mark = F.when(F.col("_landed").isNull(), F.col("last_extract_date")).otherwise(
        F.greatest(F.col("last_extract_date"), F.col("_landed")))
    is_new = F.col("duration").isNull() & F.col("duration_type").isNull() & F.col("load_type").isNull()
    return j.select(
        "table_name", new_mark.alias("last_extract_date"),
        F.when(is_new, F.lit(1)).otherwise(F.col("duration")).cast("int").alias("duration"),
        F.when(is_new, F.lit("day")).otherwise(F.col("duration_type")).alias("duration_type"),
        F.when(is_new, F.lit("incremental")).otherwise(F.col("load_type")).alias("load_type"),
        "primary_key", "watermark_column")


def set_extracted(control: DataFrame, tables: list[str], as_of: dt.datetime) -> DataFrame:
    """Control table with ``last_extract_date`` set to ``as_of`` for ``tables``."""
    from lakeforge.functions.timestamps import ntz
    return control.withColumn("last_extract_date", F.when(F.col("table_name").isin(tables), ntz(as_of))
                              .otherwise(F.col("last_extract_date")))
