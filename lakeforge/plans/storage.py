"""Writing Parquet datasets and reading them back.

Jobs always write to a folder that no reader is using (a new run or batch folder), so a
failed write never leaves a half-replaced table behind and a table is never overwritten
while it is being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written dataset as a new DataFrame."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(_read_schema(df, partition_by)).parquet(path) if partition_by \
        else df.sparkSession.read.parquet(path)


def _read_schema(df: DataFrame, partition_by: Sequence[str]):
    """Schema to read a partitioned dataset back with: data columns, then partition columns
    with their original types (folder values would otherwise be inferred)."""
    from pyspark.sql import types as T
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [df.schema[p] for p in partition_by]
    return T.StructType(fields)


def spread_by(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Lay rows out for a write partitioned by ``partition_cols``.

    Range partitioning on the partition columns, then a deterministic hash of the whole
    row, gives each task a contiguous run of partition values (few files per folder) while
    a value holding a large share of the rows is split across several tasks instead of
    landing in one.  The hash keeps the layout identical when a task is retried.
    """
    from pyspark.sql import functions as F
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(*[F.col(c) for c in partition_cols], row_hash)
