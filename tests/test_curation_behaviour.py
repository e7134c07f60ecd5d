"""Change histories from hand-written cases, and laws over batch splits."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.operators import cdc, scd
from lakeforge.plans import replay

SCHEMA = "id string, val string, updated_at timestamp_ntz, is_deleted boolean, ingested_at timestamp_ntz, seq bigint"


def day(n):
    return dt.datetime(2024, 1, n)


def changes(spark, spec):
    """spec: list of (value or 'DEL', day) in arrival order; arrival sets ingested_at."""
    rows = [("k", None if v == "DEL" else v, day(d), v == "DEL", dt.datetime(2024, 2, 1) + dt.timedelta(hours=i), d)
            for i, (v, d) in enumerate(spec)]
    return spark.createDataFrame(rows, SCHEMA)


def history(df):
    h = scd.scd2_history(df, "id", ["val"], "updated_at", "ingested_at", "is_deleted")
    return sorted((r.val, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in h.collect())


def live(df):
    state = cdc.cdc_state(df, "id", ["updated_at", "seq", "ingested_at"])
    return [r.val for r in cdc.live_rows(state).collect()]


CASES = [
    ("update", [("A", 1), ("B", 2)], [("A", 1, 2), ("B", 2, None)], ["B"]),
    ("no change", [("A", 1), ("A", 2)], [("A", 1, None)], ["A"]),
    ("delete and return", [("A", 1), ("DEL", 2), ("A", 3)], [("A", 1, 2), ("A", 3, None)], ["A"]),
    ("late change", [("A", 1), ("A", 3), ("B", 2)], [("A", 1, 2), ("A", 3, None), ("B", 2, 3)], ["A"]),
    ("stale update after delete", [("A", 1), ("DEL", 3), ("B", 2)], [("A", 1, 2), ("B", 2, 3)], []),
    ("replay", [("A", 1), ("A", 1)], [("A", 1, None)], ["A"]),
]


@pytest.mark.parametrize("name,spec,versions,live_vals", CASES, ids=[c[0] for c in CASES])
def test_change_histories(spark, name, spec, versions, live_vals):
    df = changes(spark, spec)
    assert history(df) == sorted(versions, key=lambda v: (v[0], v[1]))
    assert live(df) == live_vals


def test_change_to_null_opens_a_version(spark):
    rows = [("k", "A", day(1), False, day(5), 1), ("k", None, day(2), False, day(5), 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = scd.scd2_history(df, "id", ["val"], "updated_at", "ingested_at", "is_deleted").collect()
    assert sorted((r.val or "", r.valid_from.day) for r in got) == [("", 2), ("A", 1)]


events = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["X", "Y", "DEL"]),
                            st.integers(1, 6), st.integers(0, 3)), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=events, cut=st.integers(0, 3))
def test_incremental_history_equals_full_history(spark, events, cut):
    rows = [(k, None if v == "DEL" else v, day(d), v == "DEL", dt.datetime(2024, 2, 1 + b), i)
            for i, (k, v, d, b) in enumerate(events)]
    df = spark.createDataFrame(rows, SCHEMA)
    cutoff = F.lit(dt.datetime(2024, 2, 1 + cut)).cast("timestamp_ntz")
    before, after = df.where(F.col("ingested_at") < cutoff), df.where(F.col("ingested_at") >= cutoff)
    tracked = ["val"]
    stored = scd.scd2_history(before, "id", tracked, "updated_at", "ingested_at", "is_deleted")
    updated = scd.scd2_apply_batch(stored, before, after, "id", tracked, "updated_at", "ingested_at", "is_deleted")
    full = scd.scd2_history(df, "id", tracked, "updated_at", "ingested_at", "is_deleted")
    assert sorted(updated.collect()) == sorted(full.collect())
    by_key = {}
    for r in full.collect():
        by_key.setdefault(r.id, []).append((r.valid_from, r.valid_to))
    for spans in by_key.values():
        spans.sort()
        for (f1, t1), (f2, _) in zip(spans, spans[1:]):
            assert t1 is not None and t1 <= f2


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=events)
def test_replay_by_batches_equals_applying_everything(spark, events):
    rows = [(k, None if v == "DEL" else v, day(d), v == "DEL", dt.datetime(2024, 2, 1 + b), i)
            for i, (k, v, d, b) in enumerate(events)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("batch", F.to_date("ingested_at"))
    pick = ["updated_at", "seq"]
    deltas = replay.batch_deltas(df, "id", pick, "batch")
    replayed = replay.state_as_of(deltas, "id", pick, "batch")
    direct = cdc.cdc_state(df.drop("batch"), "id", pick)
    assert sorted(replayed.select(*direct.columns).collect()) == sorted(direct.collect())


def test_sequential_batches_match_one_pass(spark, sf0001):
    from lakeforge.workspace import new_run_dir
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet").withColumn("batch", F.to_date("ingested_at"))
    pick = ["updated_at", "change_seq", "ingested_at"]
    days = sorted(r.batch for r in orders.select("batch").distinct().collect())[:6]
    path = f"{new_run_dir(spark, 'test_replay')}/state"
    for d in days:
        replay.apply_batch(spark, path, orders.where(F.col("batch") == F.lit(d)).drop("batch"),
                           "order_id", pick, "batch", d)
    replay.apply_batch(spark, path, orders.where(F.col("batch") == F.lit(days[-1])).drop("batch"),
                       "order_id", pick, "batch", days[-1])
    stepwise = replay.state_as_of(spark.read.parquet(path), "order_id", pick, "batch")
    subset = orders.where(F.col("batch") <= F.lit(days[-1]))
    one_pass = replay.state_as_of(replay.batch_deltas(subset, "order_id", pick, "batch"), "order_id", pick, "batch")
    assert sorted(stepwise.collect()) == sorted(one_pass.select(*stepwise.columns).collect())
