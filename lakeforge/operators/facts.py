"""Fact table of order lines and the reports built on live orders: shipping lanes, daily
status counts and customer retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.text import clean_text, state_code, zip_prefix
from lakeforge.operators.gold import MONEY, cents
from lakeforge.operators.latest import newest_per_key

EARTH_RADIUS_KM = 6371.0
_EVER = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def as_of_versions(rows: DataFrame, history: DataFrame, key: str, at: str, columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the version of ``key`` that stood at time ``at``.

    That is the version with the greatest valid_from at or before ``at``, even if it was closed
    by then; rows before the first version, or without a time, get the first one.  The spans are
    disjoint, so each row meets at most one version and the join never multiplies rows.
    """
    order = Window.partitionBy(key).orderBy("valid_from")
    spans = history.select(
        key, *columns,
        F.when(F.row_number().over(order) == 1, F.expr(_EVER)).otherwise(F.col("valid_from")).alias("_from"),
        F.lead("valid_from").over(order).alias("_until"))
    time = F.coalesce(F.col(at), F.expr(_EVER))
    versions = spans.withColumnRenamed(key, "_key")
    match = (F.col(key) == F.col("_key")) & (time >= F.col("_from")) & (F.col("_until").isNull() | (time < F.col("_until")))
    return rows.join(versions, match, "left").drop("_key", "_from", "_until")


def order_line_fact(live_orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per distinct line of a live order, with the addresses of its customer and seller
    at the time of purchase.  ``customers`` and ``sellers`` are histories with valid_from."""
    lines = items.groupBy("order_id", "order_item_id").agg(
        *[F.max(c).alias(c) for c in ("product_id", "seller_id", "price", "freight_value")])
    orders = live_orders.select("order_id", "customer_id", F.lower(clean_text("order_status")).alias("order_status"),
                                F.col("order_purchase_timestamp").alias("purchased_at"),
                                F.col("order_delivered_customer_date").alias("delivered_at"))
    placed = as_of_versions(orders, customers, "customer_id", "purchased_at",
                            ["customer_unique_id", "customer_zip_code_prefix", "customer_state"])
    joined = as_of_versions(lines.join(placed, "order_id"), sellers, "seller_id", "purchased_at",
                            ["seller_zip_code_prefix", "seller_state"])
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id", "order_status", "purchased_at",
        "delivered_at", cents("price").alias("price"), cents("freight_value").alias("freight_value"), "customer_unique_id",
        zip_prefix("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        state_code("customer_state").alias("customer_state"),
        zip_prefix("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        state_code("seller_state").alias("seller_state"))


def shipping_lanes(lines: DataFrame, centroids: DataFrame) -> DataFrame:
    """Lines, freight, mean distance and mean delivery days per pair of seller and customer state.

    The distance is the great circle between the centres of both zip prefixes.  Lines without
    either centre, or without both times, are left out of the respective mean only.
    """
    for side in ("seller", "customer"):
        centre = centroids.select(F.col("zip_code_prefix").alias(f"{side}_zip_code_prefix"),
                                  F.radians("centroid_lat").alias(f"{side}_lat"), F.radians("centroid_lng").alias(f"{side}_lng"))
        lines = lines.join(centre, f"{side}_zip_code_prefix", "left")
    lat1, lat2 = F.col("seller_lat"), F.col("customer_lat")
    half = (F.pow(F.sin((lat2 - lat1) / 2), 2)
            + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((F.col("customer_lng") - F.col("seller_lng")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))
    days = F.timestamp_diff("MICROSECOND", F.col("purchased_at"), F.col("delivered_at")) / F.lit(86_400_000_000.0)
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("line_count"), F.sum("freight_value").cast(MONEY).alias("freight_total"),
        F.avg(distance).alias("distance_km"), F.avg(days).alias("delivery_days"))


def daily_status_history(changes: DataFrame, version: Sequence[str]) -> DataFrame:
    """Orders in each status at the end of every day, from the earliest to the latest change.

    Changes are reduced to one row per order and day.  Each of them takes the order out of its
    previous status and puts it into the new one (none, if deleted); running totals of these
    steps per status give the counts, so that no order is repeated for every day it stands.
    """
    states = newest_per_key(
        changes.select("order_id", F.to_date("updated_at").alias("day"), *version, "is_deleted",
                       F.lower(clean_text("order_status")).alias("order_status")),
        ["order_id", "day"], version, columns=["order_status", "is_deleted"])
    before = F.lag(F.struct("order_status", "is_deleted")).over(Window.partitionBy("order_id").orderBy("day"))
    moves = states.withColumn("before", before).select("day", F.explode(F.array(
        F.struct("order_status", F.when(F.col("is_deleted"), 0).otherwise(1).alias("step")),
        F.struct(F.col("before.order_status").alias("order_status"),
                 F.when(F.col("before.is_deleted"), 0).when(F.col("before").isNull(), 0).otherwise(-1).alias("step")))).alias("move"))
    steps = moves.groupBy("day", "move.order_status").agg(F.sum("move.step").alias("step"))
    last = changes.agg(F.max(F.to_date("updated_at"))).first()[0]
    order = Window.partitionBy("order_status").orderBy("day")
    totals = steps.select("day", "order_status", F.sum("step").over(order).alias("order_count"),
                          F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(last).cast("date")).alias("until"))
    return totals.where("order_count > 0").select(
        F.explode(F.sequence("day", "until")).alias("snapshot_date"), "order_status", "order_count")


def cohort_retention(live_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of the customers of each first-purchase month who order again N months later.

    A customer is a person (customer_unique_id), who may own several accounts.  A person's
    purchases are reduced to a set of month numbers, which stays small however many there are.
    """
    bought = F.col("order_purchase_timestamp")
    people = (live_orders.where(bought.isNotNull())
              .select("customer_id", (F.year(bought) * 12 + F.month(bought) - 1).alias("month"))
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .groupBy("customer_unique_id").agg(F.collect_set("month").alias("months")))
    active = people.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    year, month = F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1
    return counts.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", year, month).alias("cohort_month"), "months_since", "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
