"""How likely an order is to arrive after its promised date, learned from past deliveries.

Everything used is known at purchase.  Past deliveries are counted per case (whole days promised,
month, sellers, states), so that training reads a table whose size is bounded by the number of
cases, however many orders there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.text import state_code
from lakeforge.functions.timestamps import ntz
from lakeforge.operators.facts import as_of_versions

LONGEST_PROMISE = 60  # days; longer promises count as this
MOST_SELLERS = 5
CATEGORIES = ["purchase_month", "customer_state", "seller_distance"]
NUMBERS = ["promised_days", "promised_days_squared", "sellers"]


def purchase_facts(live_orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per live order with a purchase time: what is known of its delivery at that time.

    ``customers`` and ``sellers`` are histories with valid_from.  An order without lines has 0
    sellers; unknown states are a category of their own.  An order without a promised date can't
    be late and counts as promised for the longest time.
    """
    orders = live_orders.where("order_purchase_timestamp is not null").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date")
    placed = as_of_versions(orders, customers, "customer_id", "order_purchase_timestamp", ["customer_state"])
    placed = placed.withColumn("customer_state", F.coalesce(state_code("customer_state"), F.lit("unknown")))
    sold = items.select("order_id", "seller_id").distinct().join(
        placed.select("order_id", "order_purchase_timestamp", "customer_state"), "order_id")
    away = state_code("seller_state") != F.col("customer_state")
    origins = as_of_versions(sold, sellers, "seller_id", "order_purchase_timestamp", ["seller_state"]).groupBy("order_id").agg(
        F.count("*").alias("sellers"), F.max(F.when(F.col("customer_state") != "unknown", away)).alias("away"))
    promised = F.datediff("order_estimated_delivery_date", "order_purchase_timestamp")
    days = F.greatest(F.lit(0), F.least(F.coalesce(promised, F.lit(LONGEST_PROMISE)), F.lit(LONGEST_PROMISE)))
    return placed.join(origins, "order_id", "left").select(
        "order_id", "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date", "customer_state",
        F.month("order_purchase_timestamp").cast("string").alias("purchase_month"),
        F.when(F.col("away"), "other state").when(~F.col("away"), "same state").otherwise("unknown").alias("seller_distance"),
        F.least(F.coalesce("sellers", F.lit(0)), F.lit(MOST_SELLERS)).cast("double").alias("sellers"),
        days.cast("double").alias("promised_days"), (days * days).cast("double").alias("promised_days_squared"))


def fit_late_risk(facts: DataFrame, cutoff: dt.datetime) -> PipelineModel:
    """Logistic regression over the orders delivered before ``cutoff``.

    One late and one punctual delivery of an average promise are assumed beforehand, so that a table
    without deliveries, or with only one kind, gives a model too.
    """
    late = (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double")
    cases = (facts.where(F.col("order_delivered_customer_date") < ntz(cutoff)).withColumn("late", late)
             .where("late is not null").groupBy("late", *CATEGORIES, *NUMBERS).agg(F.count("*").cast("double").alias("deliveries")))
    usual = LONGEST_PROMISE / 2
    assumed = facts.sparkSession.range(2).select(
        F.col("id").cast("double").alias("late"), *[F.lit("unknown").alias(c) for c in CATEGORIES],
        F.lit(usual).alias("promised_days"), F.lit(usual ** 2).alias("promised_days_squared"), F.lit(1.0).alias("sellers"),
        F.lit(1.0).alias("deliveries"))
    codes, flags = [f"{c}_code" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    steps = [StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
             OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
             VectorAssembler(inputCols=[*NUMBERS, *flags], outputCol="features"),
             LogisticRegression(labelCol="late", weightCol="deliveries", regParam=0.001)]
    training = cases.unionByName(assumed).persist()
    try:
        return Pipeline(stages=steps).fit(training)
    finally:
        training.unpersist()


def late_risk(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """The chance of every order in ``facts`` to arrive late, from 0 to 1."""
    return model.transform(facts).select("order_id", vector_to_array("probability")[1].alias("late_risk"))
