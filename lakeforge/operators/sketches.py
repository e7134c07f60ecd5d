"""Frequency summaries for large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with their row counts.

    Counting is a grouped aggregation combined map-side, so even a value that holds a
    third of the table costs one partial count per task; only the total row count (one
    number) reaches the driver to set the threshold.
    """
    total = df.count()
    threshold = share * total
    counts = df.groupBy(column).agg(F.count("*").alias("count"))
    return counts.where(F.col("count") >= F.lit(threshold)).select(
        column, F.col("count").cast("double").alias("count"))
