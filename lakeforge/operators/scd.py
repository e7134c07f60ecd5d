"""Slowly changing dimensions: newest version per key (type 1) and full history (type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.latest import newest_per_key
from lakeforge.operators.sequence import PREFIX, neighbour_values


def scd1_current(changes: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 drop: Sequence[str] = ()) -> DataFrame:
    """Newest version of each key, without history; deletes stay as flagged rows."""
    current = newest_per_key(changes, keys, order_by)
    return current.drop(*drop)


def scd1_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Merge a batch into the current table: per key the row with the greatest ``version``
    over target and batch; on an exact tie the target row wins."""
    ranked = (target.withColumn("_from_target", F.lit(1))
                    .unionByName(batch.select(*target.columns).withColumn("_from_target", F.lit(0))))
    return newest_per_key(ranked, keys, [version, "_from_target"]).drop("_from_target")


def scd2_history(changes: DataFrame, key: str, tracked: Sequence[str], changed_at: str,
                 landed_at: str, deleted: str, bucket: str = "day") -> DataFrame:
    """Every version of each key with its validity interval ``[valid_from, valid_to)``.

    Rows of one key are taken in ``changed_at`` order; rows with the same ``changed_at``
    count once (the one landed last).  A live row opens a version when none is open or a
    tracked column differs from the open version (nulls equal); a delete closes the open
    version.  ``valid_to`` is the time of the row that replaced or closed the version,
    null while it is open.

    Neighbouring rows are found per (key, ``bucket`` of ``changed_at``) so that a key
    with a very long history is spread over many tasks (see ``operators.sequence``).
    """
    tracked = list(tracked)
    # One shuffle on (key, bucket) serves the collapse of same-time rows, both neighbour
    # windows and the boundary aggregations.
    bucketed = (changes.withColumn("_bucket", F.date_trunc(bucket, F.col(changed_at)))
                       .repartition(key, "_bucket"))
    steps = newest_per_key(bucketed, [key, "_bucket", changed_at], [landed_at], columns=[*tracked, deleted])
    prev = neighbour_values(steps, key, changed_at, [*tracked, deleted], "_bucket", "previous")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(PREFIX + c).eqNullSafe(F.col(c))
    prev_deleted = F.col(PREFIX + deleted)
    opens = (~F.col(deleted)) & (prev_deleted.isNull() | prev_deleted | ~same)
    events = (prev.withColumn("_opens", opens).where(F.col("_opens") | F.col(deleted))
                  .select(key, changed_at, "_bucket", "_opens", *tracked))
    closed = neighbour_values(events, key, changed_at, [changed_at], "_bucket", "next")
    history = closed.where("_opens").select(
        key, *tracked, F.col(changed_at).alias("valid_from"), F.col(PREFIX + changed_at).alias("valid_to"))
    return history.withColumn("is_current", F.col("valid_to").isNull())


def scd2_apply_batch(history: DataFrame, retained_changes: DataFrame, batch: DataFrame, key: str,
                     tracked: Sequence[str], changed_at: str, landed_at: str, deleted: str) -> DataFrame:
    """Apply a batch of changes to a stored history, late changes included.

    Keys touched by the batch are rebuilt from their retained change rows plus the
    batch (a late change can split an existing version); untouched keys keep their
    stored versions through a ``left_anti`` join.
    """
    touched = batch.select(key).distinct()
    rows = retained_changes.join(touched, on=key, how="left_semi").unionByName(
        batch.select(*retained_changes.columns))
    rebuilt = scd2_history(rows, key, tracked, changed_at, landed_at, deleted)
    kept = history.join(touched, on=key, how="left_anti")
    return kept.unionByName(rebuilt.select(*history.columns))
