"""Undoing landings that turned out to be faulty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.latest import newest_per_key
from lakeforge.plans.snapshots import TableStore


def withdraw(store: TableStore, table: str, rows: DataFrame, bad: Column, key: str, version: Sequence[str],
             hide_deleted: bool = False) -> DataFrame:
    """Build ``table``, the newest row of every ``key``, as if the ``bad`` rows had never landed.

    The withdrawn rows are kept in ``<table>_withdrawn``, so that they can land again.  With
    ``hide_deleted``, keys whose newest row is a delete are not in the table.  Returns record_id and effect
    (removed, restored or reverted) of every record that the withdrawal changes; only keys with
    withdrawn rows are compared.
    """
    withdrawn = store.write(rows.where(bad), f"{table}_withdrawn")
    left = rows.where(~bad)
    shown = lambda df: newest_per_key(df, [key], version).where(~F.col("is_deleted") if hide_deleted else F.lit(True))
    current = store.write(shown(left), table)
    store.publish({table: current, f"{table}_withdrawn": withdrawn})

    touched = store.read(withdrawn).select(key).distinct()
    content = F.struct(*[c for c in rows.columns if c not in (key, "ingested_at")])
    before = shown(rows.join(touched, key, "left_semi")).select(key, content.alias("before"))
    after = store.read(current).join(touched, key, "left_semi").select(key, content.alias("after"))
    effect = (F.when(F.col("after").isNull(), "removed").when(F.col("before").isNull(), "restored")
              .when(F.col("before") != F.col("after"), "reverted"))
    return before.join(after, key, "full_outer").select(F.col(key).alias("record_id"), effect.alias("effect")).where("effect is not null")
