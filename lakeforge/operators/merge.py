"""Keyed load strategies for curated tables, and the delta an analytics copy needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("append", "merge")


def incremental_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str], strategy: str) -> DataFrame:
    """Load a batch into a keyed table; repeating the same batch changes nothing.

    ``append`` adds only batch rows whose key the target lacks; ``merge`` replaces target
    rows that share a key with the batch.  Exact repeated batch rows are collapsed first.
    """
    keys = list(keys)
    batch = batch.select(*target.columns).distinct()
    if strategy == "append":
        return target.unionByName(batch.join(target.select(*keys), on=keys, how="left_anti"))
    if strategy == "merge":
        return batch.unionByName(target.join(batch.select(*keys), on=keys, how="left_anti"))
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")


class RepeatedKeyError(ValueError):
    """A batch holds a key more than once."""


def require_unique(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`RepeatedKeyError` if two rows of ``batch`` share all ``keys`` (nulls equal)."""
    repeated = batch.groupBy(*keys).count().where("count > 1").select(*keys).limit(3).collect()
    if repeated:
        raise RepeatedKeyError(f"repeated keys in the batch, such as {[tuple(r) for r in repeated]}")


def sync_delta(curated: DataFrame, replica: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Curated rows that a replica lacks (``insert``) or holds with any other value
    (``update``, nulls equal).  Unchanged rows are left out."""
    keys = list(keys)
    values = [c for c in curated.columns if c not in keys]
    rep = replica.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in values],
                         F.lit(True).alias("_r_present"))
    joined = curated.join(rep, on=keys, how="left")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    action = F.when(F.col("_r_present").isNull(), "insert").when(~same, "update")
    return (joined.withColumn("action", action).where(F.col("action").isNotNull())
                  .select(*curated.columns, "action"))
