"""Risk of late deliveries: accuracy on later orders, and what may and may not influence it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeforge.jobs import marketplace
from lakeforge.jobs.curation import live_orders
from lakeforge.operators.delivery_risk import fit_late_risk, late_risk
from lakeforge.sources.tables import read_table
from tests.conftest import data_root

CUTOFF = dt.datetime(2022, 1, 1)


def new_orders(spark, data_dir, cutoff=CUTOFF):
    return live_orders(read_table(spark, data_dir, "shop_orders")).where(F.col("order_purchase_timestamp") >= F.lit(cutoff))


def test_late_deliveries_have_the_higher_risk(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    risk = marketplace.late_delivery_risk(spark, data_dir, CUTOFF)
    rows = new_orders(spark, data_dir).where("order_delivered_customer_date is not null").join(risk, "order_id").select(
        "late_risk", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late")).toPandas()
    ranks, late = rows.late_risk.rank(), rows.late
    n_late, n_punctual = late.sum(), (~late).sum()
    assert n_late >= 40 and n_punctual >= 40
    right_pairs = (ranks[late].sum() - n_late * (n_late + 1) / 2) / (n_late * n_punctual)
    assert right_pairs >= 0.85
    assert abs(rows.late_risk.mean() - late.mean()) <= 0.02


@pytest.mark.parametrize("cutoff", [CUTOFF, dt.datetime(1990, 1, 1)])
def test_every_new_order_has_one_risk(spark, odd_dir, cutoff):
    """Also for orders without lines or addresses, and without any delivery to learn from."""
    risk = marketplace.late_delivery_risk(spark, odd_dir, cutoff).toPandas()
    expected = {r.order_id for r in new_orders(spark, odd_dir, cutoff).select("order_id").collect()}
    assert len(risk) == len(expected) and set(risk.order_id) == expected
    assert risk.late_risk.between(0, 1).all()


def test_later_deliveries_teach_nothing(spark):
    """Turning every delivery from the cutoff on into a late one changes no risk."""
    start = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(400):
        bought = start + dt.timedelta(days=i)
        promised = bought + dt.timedelta(days=5 + i % 30)
        rows.append((str(i), bought, promised, bought + dt.timedelta(days=12 + i % 7), str(bought.month), "SP", "same state", 1.0,
                     5.0 + i % 30, (5.0 + i % 30) ** 2))
    facts = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
                                  "order_delivered_customer_date timestamp_ntz, purchase_month string, customer_state string, "
                                  "seller_distance string, sellers double, promised_days double, promised_days_squared double")
    delivered = F.col("order_delivered_customer_date")
    changed = facts.withColumn("order_delivered_customer_date", F.when(
        delivered >= F.lit(CUTOFF), delivered + F.expr("interval 300 days")).otherwise(delivered))
    one, other = (late_risk(fit_late_risk(f, CUTOFF), facts).toPandas().set_index("order_id").late_risk for f in (facts, changed))
    assert (one - other).abs().max() < 1e-6
    assert one["0"] > 0.8 > 0.2 > one["29"]
