"""Keeping the analytics table of orders up to date without building it anew.

The changes of its sources are kept by buckets of the order id.  A batch names orders, directly
or by their customer; only these are computed again, from the sources of their buckets, and only
these buckets of the analytics table are rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakeforge.operators import cdc, gold
from lakeforge.operators.latest import newest_per_key
from lakeforge.plans.snapshots import Snapshot, TableStore, append_batch, bucket_of, merge_batch

GOLD = "gold_orders"
BY_ORDER = ("shop_orders", "order_items", "order_payments", "order_reviews")
ORDER_VERSION = ["updated_at", "change_seq", "ingested_at"]
CUSTOMER_VERSION = ["updated_at", "ingested_at"]


def refresh_orders(store: TableStore, batch: Mapping[str, DataFrame], buckets: int = 16) -> tuple[dict[str, Snapshot], DataFrame]:
    """Apply a batch of rows of the five source tables to the analytics table.

    Returns the snapshots to publish together, and the ids of the orders concerned: those that a
    row of the batch names, and those of customers that it names.  The first batch builds the table.
    Applying a batch again changes nothing, because repeated rows count once everywhere.
    """
    changed = {name: append_batch(store, name, batch[name], ["order_id"], buckets)[0] for name in BY_ORDER}
    changed["customers"] = merge_batch(store, "customers", batch["buyers"], ["customer_id"], lambda stored, new: newest_per_key(
        stored.unionByName(new), ["customer_id"], CUSTOMER_VERSION), buckets)

    named = batch[BY_ORDER[0]].select("order_id")
    for name in BY_ORDER[1:]:
        named = named.unionByName(batch[name].select("order_id"))
    old = store.snapshot(GOLD)
    if old is not None:
        named = named.unionByName(store.read(old).select("order_id", "customer_id").join(
            batch["buyers"].select("customer_id"), "customer_id", "left_semi").select("order_id"))
    concerned = store.write(named.where("order_id is not null").distinct(), "concerned_orders", bucket_of(["order_id"], buckets), buckets)
    orders = store.read(concerned)

    def rows(name: str) -> DataFrame:
        return store.read(changed[name], concerned.parts).join(orders, "order_id", "left_semi")

    rebuilt = gold.denormalize_orders(
        cdc.live_rows(cdc.cdc_state(rows("shop_orders"), "order_id", ORDER_VERSION)),
        store.read(changed["customers"]).where("not is_deleted"), rows("order_items"), rows("order_payments"), rows("order_reviews"))
    old = old or Snapshot(rebuilt.schema, buckets, {})
    kept = store.read(old, concerned.parts).join(orders, "order_id", "left_anti")
    written = store.write(kept.select(*old.columns.names).unionByName(rebuilt), GOLD, bucket_of(["order_id"], buckets), buckets)
    return changed | {GOLD: old.with_parts(concerned.parts, written)}, orders
