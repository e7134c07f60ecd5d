"""Marketplace facts and reports: order lines with addresses at purchase, shipping lanes, daily
status counts, customer retention, ratings of sellers and customers, products bought together, the risk of
late deliveries, and the customer history replayed with partners' late changes."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.timestamps import ntz
from lakeforge.jobs.curation import (CUSTOMER_TRACKED, ORDER_PICK, current_customers, customer_history, gold_order_denormalize,
                                     live_orders, review_dedupe)
from lakeforge.operators import delivery_risk, facts, gold, scd, scores
from lakeforge.plans.snapshots import TableStore, merge_history
from lakeforge.plans.storage import write_parquet
from lakeforge.sources.tables import read_table
from lakeforge.workspace import new_run_dir

FIRST_CUTOFF, SECOND_CUTOFF = dt.datetime(2021, 1, 1), dt.datetime(2021, 10, 1)
RISK_CUTOFF = dt.datetime(2022, 1, 1)


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.scd2_history(read_table(spark, data_dir, "merchants"), "seller_id",
                            ["seller_zip_code_prefix", "seller_city", "seller_state"],
                            "updated_at", "ingested_at", "is_deleted")


def line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.order_line_fact(live_orders(read_table(spark, data_dir, "shop_orders")),
                                 read_table(spark, data_dir, "order_items"),
                                 customer_history(read_table(spark, data_dir, "buyers")), seller_history(spark, data_dir))


def order_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the live orders with its customer's and seller's address at purchase."""
    return write_parquet(line_facts(spark, data_dir), f"{new_run_dir(spark, 'order_line_fact')}/lines")


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, freight and delivery time between every pair of seller and customer state."""
    return facts.shipping_lanes(line_facts(spark, data_dir),
                                gold.zip_prefix_centroids(read_table(spark, data_dir, "geolocation")))


def daily_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders stood in each status at the end of every day."""
    return facts.daily_status_history(read_table(spark, data_dir, "shop_orders"), ORDER_PICK)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first-purchase month who order again in later months."""
    return facts.cohort_retention(live_orders(read_table(spark, data_dir, "shop_orders")),
                                  current_customers(read_table(spark, data_dir, "buyers")))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, punctual hand-over, cancellations and reviews of every seller."""
    return scores.seller_scorecard(live_orders(read_table(spark, data_dir, "shop_orders")),
                                   read_table(spark, data_dir, "order_items"), review_dedupe(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often bought in one order with each product."""
    return scores.bought_together(read_table(spark, data_dir, "order_items"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recently, how often and for how much every customer ordered, for campaigns."""
    return scores.customer_scores(gold_order_denormalize(spark, data_dir))


def late_delivery_risk(spark: SparkSession, data_dir: str, cutoff: dt.datetime = RISK_CUTOFF) -> DataFrame:
    """How likely each order purchased from ``cutoff`` on is to arrive after its promised date.

    The model learns from orders delivered before ``cutoff`` and is stored in the run's folder, from
    where ``PipelineModel.load`` reads it to score later orders.
    """
    run_dir = new_run_dir(spark, "late_delivery_risk")
    known = write_parquet(delivery_risk.purchase_facts(
        live_orders(read_table(spark, data_dir, "shop_orders")), read_table(spark, data_dir, "order_items"),
        customer_history(read_table(spark, data_dir, "buyers")), seller_history(spark, data_dir)), f"{run_dir}/facts")
    delivery_risk.fit_late_risk(known, cutoff).save(f"{run_dir}/model")
    new = known.where(F.col("order_purchase_timestamp") >= ntz(cutoff))
    return delivery_risk.late_risk(PipelineModel.load(f"{run_dir}/model"), new)


def customer_scd2_late_replay(spark: SparkSession, data_dir: str, cutoff1: dt.datetime = FIRST_CUTOFF,
                              cutoff2: dt.datetime = SECOND_CUTOFF) -> DataFrame:
    """Customer history from the accounts' own and their partners' changes, in three steps by
    landing time; each batch is applied to the history stored by the step before it.  Where two
    changes tie on both times, the partner's counts."""
    landing = F.struct("ingested_at", "partner").alias("landing")
    own = read_table(spark, data_dir, "buyers").withColumn("partner", F.lit(0))
    late = read_table(spark, data_dir, "buyer_late_changes").withColumn("partner", F.lit(1))
    changes = own.unionByName(late.select(*own.columns)).select("*", landing)
    store = TableStore(spark, new_run_dir(spark, "customer_late_replay"))
    landed = F.col("ingested_at")
    for batch in (changes.where(landed < ntz(cutoff1)), changes.where((landed >= ntz(cutoff1)) & (landed < ntz(cutoff2))),
                  changes.where(landed >= ntz(cutoff2))):
        store.publish(merge_history(store, "customers", batch, "customer_id", CUSTOMER_TRACKED, "updated_at", "landing",
                                    "is_deleted"))
    return store.table("customers")
