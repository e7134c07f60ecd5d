"""Previous and next rows of a key without sending all of a key's rows to one task.

A window partitioned by the key alone puts every row of a hot key into one task.  Here
the window is partitioned by (key, time bucket) instead, and the first row of each
bucket takes its neighbour from a boundary table with one row per (key, bucket): the
last row (or first row, looking forward) of the nearest other bucket of the same key.
The boundary table is built with a map-side combined aggregation, and its own window
holds one row per bucket of a key, so no task ever sees more than one bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX = "_nb_"


def neighbour_values(df: DataFrame, key: str, order: str, cols: Sequence[str], bucket: str,
                     direction: str = "previous") -> DataFrame:
    """Add ``_nb_<c>`` for every ``c`` in ``cols``: its value in the previous (or next)
    row of the same key by ``order`` (null for the first, or last, row of the key).

    ``order`` must be unique within a key, and ``bucket`` must be a non-decreasing
    function of ``order`` (for example its day).
    """
    forward = direction == "next"
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    cols = list(cols)
    o = F.col(order).desc() if forward else F.col(order).asc()
    w = Window.partitionBy(key, bucket).orderBy(o)
    local = df.withColumn("_edge", F.row_number().over(w) == 1)
    for c in cols:
        local = local.withColumn(PREFIX + c, F.lag(F.col(c)).over(w))
    edge_of = F.min_by if forward else F.max_by
    bounds = df.groupBy(key, bucket).agg(edge_of(F.struct(*cols), F.col(order)).alias("_edge_row"))
    wb = Window.partitionBy(key).orderBy(F.col(bucket).desc() if forward else F.col(bucket).asc())
    carried = bounds.select(key, bucket, F.lag("_edge_row").over(wb).alias("_carry"))
    edges = local.where("_edge").join(carried, on=[key, bucket], how="left")
    for c in cols:
        edges = edges.withColumn(PREFIX + c, F.col(f"_carry.{c}"))
    return local.where(~F.col("_edge")).unionByName(edges.drop("_carry")).drop("_edge")
