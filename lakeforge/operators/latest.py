"""Newest row per key.

The newest row is picked with ``max_by`` in a grouped aggregation rather than with
``row_number`` over a window: the aggregation is combined map-side before the shuffle,
so a key that holds a large share of all rows is reduced in every task instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Rows that tie on the whole tuple must be copies (or the caller does not care which
    wins).  Nulls sort lowest inside the tuple.
    """
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order_by)).alias("_newest"))
    return picked.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in cols])
