"""Ratings of sellers and customers, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.text import clean_text
from lakeforge.operators.gold import MONEY, cents


def seller_scorecard(live_orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, revenue, late hand-overs, cancellations and reviews of its live orders.

    Lines count once per (order_id, order_item_id).  An order with several sellers counts for each,
    and a review once per order and seller.  Sums are combined before the shuffle, so that a seller
    with a large part of all lines is no burden to one task.
    """
    lines = items.groupBy("order_id", "order_item_id").agg(*[F.max(c).alias(c) for c in ("seller_id", "price", "shipping_limit_date")])
    rated = reviews.groupBy("order_id").agg(F.count("review_score").alias("n"), F.sum("review_score").alias("total"))
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    orders = live_orders.select("order_id", "order_delivered_carrier_date",
                                (F.coalesce(F.lower(clean_text("order_status")), F.lit("")) == "canceled").alias("canceled"))
    per_order = lines.join(orders, "order_id").groupBy("seller_id", "order_id").agg(
        F.sum(cents("price")).alias("revenue"), F.count_if(late).alias("late"), F.count(late).alias("timed"), F.first("canceled").alias("canceled"))
    return per_order.join(rated, "order_id", "left").groupBy("seller_id").agg(
        F.count("*").alias("order_count"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.try_divide(F.sum("late"), F.sum("timed")).alias("late_handover_share"),
        (F.count_if("canceled") / F.count("*")).alias("canceled_share"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("review_count"), F.try_divide(F.sum("total"), F.sum("n")).alias("review_score"))


def bought_together(items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` partners of every product: those most often in one order with it, then those in
    the fewest orders, then by id; with confidence and lift."""
    baskets = items.select("order_id", "product_id").distinct()
    held = baskets.groupBy("product_id").agg(F.count("*").alias("held"))
    total = baskets.select("order_id").distinct().count()
    other = baskets.withColumnRenamed("product_id", "other_product_id")
    pairs = (baskets.join(other, "order_id").where("product_id != other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders_together"))
             .join(held.toDF("other_product_id", "other_held"), "other_product_id"))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_held", "other_product_id")
    top = pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= best).join(held, "product_id")
    confidence = F.col("orders_together") / F.col("held")
    return top.select("product_id", "other_product_id", "position", "orders_together", confidence.alias("confidence"),
                      (confidence / (F.col("other_held") / F.lit(total))).alias("lift"))


def fifth(rows: DataFrame, value: str, group: Column) -> Column:
    """Score 1 to 5 of ``value`` among ``rows``: 1 plus the whole part of five times the share of rows
    with a smaller value.

    Rows are counted per value and summed up within ``group``, a coarser step that rises with the
    value, so that no task sorts all values.  Only the least value of each score is collected.
    """
    counted = rows.groupBy(F.col(value).alias("v")).agg(F.count("*").alias("n")).withColumn("g", group)
    groups = counted.groupBy("g").agg(F.sum("n").alias("n"))
    before = groups.select("g", (F.sum("n").over(Window.orderBy("g")) - F.col("n")).alias("before"))
    within = F.sum("n").over(Window.partitionBy("g").orderBy("v")) - F.col("n")
    total = rows.count()
    scored = counted.withColumn("within", within).join(before, "g").select(
        "v", F.floor(5 * (F.col("before") + F.col("within")) / F.lit(max(total, 1)) + 1).cast("int").alias("score"))
    score = F.lit(1)
    for r in scored.groupBy("score").agg(F.min("v").alias("v")).orderBy("score").collect():
        score = F.when(F.col(value) >= F.lit(r.v), r.score).otherwise(score)
    return score.cast("int")


def customer_scores(orders: DataFrame) -> DataFrame:
    """Per customer of the order analytics table: last purchase, number of orders and money spent,
    each with a score from 1 to 5."""
    rows = orders.where("customer_unique_id is not null and order_purchase_timestamp is not null").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase_at"), F.count("*").alias("order_count"),
        F.sum(F.coalesce("payments_total", F.lit(0).cast(MONEY))).cast(MONEY).alias("spent"))
    return rows.select("*", fifth(rows, "last_purchase_at", F.to_date("v")).alias("recency_score"),
                       fifth(rows, "order_count", F.col("v")).alias("frequency_score"),
                       fifth(rows, "spent", F.floor(F.col("v") / 10)).alias("spending_score"))
