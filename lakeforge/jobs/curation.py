"""Curation jobs: bronze standardization, SCD1/SCD2 dimensions, CDC on orders, keyed
merges and the reporting tables built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.timestamps import coerce_timestamp, ntz
from lakeforge.operators import cdc, gold, merge, scd, standardize
from lakeforge.operators.latest import newest_per_key
from lakeforge.plans.refresh import GOLD, refresh_orders
from lakeforge.plans.rollback import withdraw
from lakeforge.plans.snapshots import TableStore, merge_batch, merge_history
from lakeforge.plans.storage import write_parquet
from lakeforge.sources.tables import read_table
from lakeforge.workspace import new_run_dir

CUTOFF = dt.datetime(2021, 1, 1)
BAD_DAYS = dt.date(2021, 11, 20), dt.date(2021, 12, 10)
REFRESH_CUTOFF = dt.datetime(2022, 6, 1)
ORDER_VERSION = ["updated_at", "change_seq"]
# Copies of one change landed twice tie on the version; the later landing wins.
ORDER_PICK = [*ORDER_VERSION, "ingested_at"]
CUSTOMER_TRACKED = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]


def _before(df: DataFrame, cutoff: dt.datetime, col: str = "ingested_at") -> DataFrame:
    return df.where(F.col(col) < ntz(cutoff))


def _from(df: DataFrame, cutoff: dt.datetime, col: str = "ingested_at") -> DataFrame:
    return df.where(F.col(col) >= ntz(cutoff))


# Bronze -------------------------------------------------------------------------------

def bronze_standardize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order change rows cleaned into bronze Parquet, no row dropped."""
    bronze = standardize.standardize_orders(read_table(spark, data_dir, "shop_orders"))
    return write_parquet(bronze, f"{new_run_dir(spark, 'bronze_orders')}/shop_orders")


def bronze_standardize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review text rows typed into bronze Parquet, no row dropped."""
    bronze = standardize.standardize_reviews(read_table(spark, data_dir, "order_reviews"))
    return write_parquet(bronze, f"{new_run_dir(spark, 'bronze_reviews')}/order_reviews")


def bronze_standardize_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer change rows with trimmed text, upper-case states and five-digit zips."""
    return standardize.standardize_accounts(read_table(spark, data_dir, "buyers"), "customer")


# Dimensions ---------------------------------------------------------------------------

def current_customers(buyers: DataFrame) -> DataFrame:
    return scd.scd1_current(buyers, ["customer_id"], ["updated_at", "ingested_at"], drop=["ingested_at"])


def customer_scd1_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each customer account, written as a silver table."""
    current = current_customers(read_table(spark, data_dir, "buyers"))
    return write_parquet(current, f"{new_run_dir(spark, 'customer_scd1')}/customers")


def seller_scd1_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Merge the sellers landed since ``cutoff`` into the seller table built before it."""
    merchants = read_table(spark, data_dir, "merchants")
    store = TableStore(spark, new_run_dir(spark, "seller_scd1"))
    for batch in (_before(merchants, cutoff), _from(merchants, cutoff)):
        store.publish({"sellers": merge_batch(store, "sellers", batch.drop("ingested_at"), ["seller_id"],
                                              lambda stored, new: scd.scd1_merge(stored, new, ["seller_id"], "updated_at"))})
    return store.table("sellers")


def customer_history(buyers: DataFrame) -> DataFrame:
    return scd.scd2_history(buyers, "customer_id", CUSTOMER_TRACKED, "updated_at", "ingested_at", "is_deleted")


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer account with its validity interval."""
    history = customer_history(read_table(spark, data_dir, "buyers"))
    return write_parquet(history, f"{new_run_dir(spark, 'customer_scd2')}/history")


def scd2_incremental_update(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Apply the customer changes landed since ``cutoff`` (late ones included) to the
    history stored before it; only the parts of customers with changes are read and rewritten."""
    buyers = read_table(spark, data_dir, "buyers")
    store = TableStore(spark, new_run_dir(spark, "customer_scd2_update"))
    for batch in (_before(buyers, cutoff), _from(buyers, cutoff)):
        store.publish(merge_history(store, "customers", batch, "customer_id", CUSTOMER_TRACKED, "updated_at",
                                    "ingested_at", "is_deleted"))
    return store.table("customers")


# Orders -------------------------------------------------------------------------------

def order_state(orders: DataFrame) -> DataFrame:
    """Newest change per order, tombstones kept."""
    return cdc.cdc_state(orders, "order_id", ORDER_PICK)


def order_cdc_detect(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Label the order changes landed since ``cutoff`` against the state built before it."""
    orders = read_table(spark, data_dir, "shop_orders")
    target = order_state(_before(orders, cutoff))
    return cdc.cdc_detect(target, _from(orders, cutoff), "order_id", ORDER_VERSION, pick=ORDER_PICK)


def live_orders(orders: DataFrame) -> DataFrame:
    return cdc.live_rows(order_state(orders), drop=["ingested_at"])


def order_cdc_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order table from all changes; the state with tombstones is stored too."""
    run = new_run_dir(spark, "order_cdc")
    state = write_parquet(order_state(read_table(spark, data_dir, "shop_orders")), f"{run}/state")
    return write_parquet(cdc.live_rows(state, drop=["ingested_at"]), f"{run}/live")


def batch_rollback(spark: SparkSession, data_dir: str, first_bad: dt.date = BAD_DAYS[0], last_bad: dt.date = BAD_DAYS[1]) -> DataFrame:
    """Undo the landing days from ``first_bad`` to ``last_bad`` in live orders, current customers and
    current sellers; returns the records that change."""
    store = TableStore(spark, new_run_dir(spark, "rollback"))
    bad = F.to_date("ingested_at").between(F.lit(first_bad), F.lit(last_bad))
    out = None
    for table, source, key, version in (("live_orders", "shop_orders", "order_id", ORDER_PICK),
                                        ("current_customers", "buyers", "customer_id", ["updated_at", "ingested_at"]),
                                        ("current_sellers", "merchants", "seller_id", ["updated_at", "ingested_at"])):
        changed = withdraw(store, table, read_table(spark, data_dir, source), bad, key, version, table == "live_orders")
        changed = changed.select(F.lit(table).alias("table_name"), "*")
        out = changed if out is None else out.unionByName(changed)
    return out


# Other curated tables -----------------------------------------------------------------

def review_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated reviews, one row per (review_id, order_id)."""
    bronze = standardize.standardize_reviews(read_table(spark, data_dir, "order_reviews"))
    return newest_per_key(bronze, ["review_id", "order_id"],
                          ["review_answered_at", "review_created_at", "review_comment_message"])


def warehouse_sync(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Customer rows the analytics copy (as of ``cutoff``) lacks or holds out of date."""
    buyers = read_table(spark, data_dir, "buyers")
    staged = merge.sync_delta(current_customers(buyers), current_customers(_before(buyers, cutoff)),
                              ["customer_id"])
    return write_parquet(staged, f"{new_run_dir(spark, 'warehouse_sync')}/staged")


def payment_item_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments differ from line price plus freight are flagged."""
    return gold.payment_item_reconcile(read_table(spark, data_dir, "order_items"),
                                       read_table(spark, data_dir, "order_payments"))


def gold_order_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One analytics row per live order, written as the gold table."""
    customers = current_customers(read_table(spark, data_dir, "buyers")).where(~F.col("is_deleted"))
    table = gold.denormalize_orders(
        live_orders(read_table(spark, data_dir, "shop_orders")), customers,
        read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "order_payments"),
        read_table(spark, data_dir, "order_reviews"))
    return write_parquet(table, f"{new_run_dir(spark, 'gold_orders')}/orders")


def gold_incremental_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = REFRESH_CUTOFF) -> DataFrame:
    """The analytics table built from the rows before ``cutoff`` and then brought up to date with all
    others; ``refreshed`` marks the orders that the second batch concerned."""
    shipped, answered = F.col("shipping_limit_date"), coerce_timestamp("review_answer_timestamp")
    first_rows = {
        "shop_orders": F.col("ingested_at") < ntz(cutoff), "buyers": F.col("ingested_at") < ntz(cutoff),
        "order_items": shipped < ntz(cutoff), "order_payments": F.col("payment_sequential") == 1,
        "order_reviews": answered < ntz(cutoff)}
    store = TableStore(spark, new_run_dir(spark, "gold_refresh"))
    for chosen in (lambda c: F.coalesce(c, F.lit(False)), lambda c: ~F.coalesce(c, F.lit(False))):
        batch = {name: read_table(spark, data_dir, name).where(chosen(c)) for name, c in first_rows.items()}
        snapshots, concerned = refresh_orders(store, batch)
        store.publish(snapshots)
    marked = concerned.select("order_id", F.lit(True).alias("refreshed"))
    return store.table(GOLD).join(marked, "order_id", "left").withColumn("refreshed", F.coalesce("refreshed", F.lit(False)))


def zip_prefix_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, point count and usual city and state of every zip prefix."""
    return gold.zip_prefix_centroids(read_table(spark, data_dir, "geolocation"))


def product_category_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """English category name of every current product."""
    return gold.translate_categories(read_table(spark, data_dir, "products"),
                                     read_table(spark, data_dir, "category_names"))


def seller_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, lines, price and freight per seller over the live orders."""
    return gold.seller_daily_revenue(live_orders(read_table(spark, data_dir, "shop_orders")),
                                     read_table(spark, data_dir, "order_items"))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time delivery and delivery days per purchase month and customer state."""
    customers = current_customers(read_table(spark, data_dir, "buyers")).where(~F.col("is_deleted"))
    return gold.delivery_performance(live_orders(read_table(spark, data_dir, "shop_orders")), customers)
