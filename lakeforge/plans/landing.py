"""Landing and reloading partitioned datasets.

All replacement goes through Spark's writers: dynamic partition overwrite replaces the
partitions present in the new data; a requested partition whose new content is empty is
replaced by an empty write to that partition's folder, which clears it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.plans.storage import spread_by


def land_parquet_batch(df: DataFrame, root: str, batch_id: str, date_col: Column | str,
                       date_name: str = "ingestion_date") -> None:
    """Land an unchanged copy of ``df`` as batch ``batch_id``, partitioned by date.

    The batch folder ``batch_id=<id>`` is overwritten as a whole, so landing a batch id
    again removes every folder of its earlier landing and leaves other batches alone.
    """
    dated = df.withColumn(date_name, F.to_date(date_col))
    (spread_by(dated, [date_name]).write.mode("overwrite").partitionBy(date_name)
          .parquet(f"{root}/batch_id={batch_id}"))


def read_landed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(root)


def reload_partitions(df: DataFrame, root: str, partition_col: str, values: Iterable,
                      fmt: str = "parquet") -> None:
    """Replace the named partitions of a dataset and leave all others untouched.

    ``df`` holds the new content (with ``partition_col``).  Partitions present in it are
    replaced through dynamic partition overwrite; requested partitions without new rows
    are cleared by overwriting their folder with an empty dataset.
    """
    requested = sorted(set(values))
    new = df.where(F.col(partition_col).isin(requested))
    (spread_by(new, [partition_col]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).format(fmt).save(root))
    present = {r[0] for r in new.select(partition_col).distinct().collect()}
    data_cols = [c for c in df.columns if c != partition_col]
    for value in requested:
        if value in present:
            continue
        empty = df.select(*data_cols).limit(0)
        empty.write.mode("overwrite").format(fmt).save(f"{root}/{partition_col}={_folder_value(value)}")


def _folder_value(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def compact_and_cluster(df: DataFrame, path: str, by: Sequence[str], max_rows: int) -> str:
    """Rewrite ``df`` into files of at most ``max_rows`` rows, globally ordered by ``by``.

    Range partitioning gives each task a contiguous key range (a hot key is split across
    tasks by the later keys), rows are sorted within each file, and ``maxRecordsPerFile``
    caps the file size.  The data set goes to a new folder ``path``; callers switch readers
    to it only after the write has completed.
    """
    total = df.count()
    # One range per task; a task writes several capped files when its range is larger.
    cap = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    parts = max(1, min(-(-total // max_rows), cap))
    (df.repartitionByRange(parts, *by).sortWithinPartitions(*by)
       .write.mode("errorifexists").option("maxRecordsPerFile", max_rows).parquet(path))
    return path
