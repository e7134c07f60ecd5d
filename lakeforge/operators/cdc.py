"""Change data capture: label change rows and apply them to a keyed state.

The stored state keeps one row per key, deletes included as tombstones, so that a stale
update arriving after a delete cannot revive the key.  Version order is a tuple of
columns (for orders: change time, then source sequence number); equal versions are
copies of one change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.latest import newest_per_key


def _newer(a: Sequence, b: Sequence):
    """Lexicographic ``a > b`` over two equally long lists of columns (no nulls)."""
    cond = None
    for i in range(len(a) - 1, -1, -1):
        gt = a[i] > b[i]
        cond = gt if cond is None else gt | ((a[i] == b[i]) & cond)
    return cond


def cdc_state(changes: DataFrame, key: str, version: Sequence[str],
              drop: Sequence[str] = ()) -> DataFrame:
    """Newest change per key, tombstones kept."""
    return newest_per_key(changes.drop(*drop), [key], version)


def cdc_merge(state: DataFrame, batch: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """State after applying a batch: per key the newest of the stored row and the batch rows."""
    return newest_per_key(state.unionByName(batch.select(*state.columns)), [key], version)


def live_rows(state: DataFrame, deleted: str = "is_deleted", drop: Sequence[str] = ()) -> DataFrame:
    """The live table: state rows that are not tombstones, without bookkeeping columns."""
    return state.where(~F.col(deleted)).drop(deleted, *drop)


def cdc_detect(target_state: DataFrame, batch: DataFrame, key: str, version: Sequence[str],
               deleted: str = "is_deleted", pick: Sequence[str] | None = None) -> DataFrame:
    """Label each key of a batch as insert, update, delete or ignore against the target.

    The batch is first reduced to its newest row per key (by ``pick``, which extends
    ``version`` with tie-breakers such as the landing time).  ``ignore``: the target holds
    an equal or newer version; ``delete``: the batch row is a soft delete; ``insert``:
    the target lacks the key or holds a tombstone; otherwise ``update``.
    """
    pick = list(pick or version)
    newest = newest_per_key(batch.select(key, *dict.fromkeys([*version, *pick]), deleted), [key], pick)
    target = target_state.select(key, *[F.col(v).alias(f"_t_{v}") for v in version],
                                 F.col(deleted).alias("_t_deleted"))
    joined = newest.join(target, on=key, how="left")
    batch_newer = _newer([F.col(v) for v in version], [F.col(f"_t_{v}") for v in version])
    change = (F.when(F.col("_t_deleted").isNotNull() & ~batch_newer, "ignore")
               .when(F.col(deleted), "delete")
               .when(F.col("_t_deleted").isNull() | F.col("_t_deleted"), "insert")
               .otherwise("update"))
    return joined.select(key, *version, change.alias("change_type"))
