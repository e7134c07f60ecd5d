"""Data-quality jobs: check suites per layer, quality gates and reconciliations."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import clean_text
from lakeforge.functions.timestamps import ntz
from lakeforge.jobs.curation import current_customers, live_orders
from lakeforge.jobs.marketplace import line_facts
from lakeforge.operators import quality as q
from lakeforge.plans.publishing import publish_passing
from lakeforge.plans.snapshots import TableStore
from lakeforge.plans.storage import write_parquet
from lakeforge.sources.tables import read_table
from lakeforge.workspace import new_run_dir

HEX32 = "[0-9a-f]{32}"
ZIP5 = "[0-9]{5}"
STATE2 = "[A-Z]{2}"
# Order statuses accepted in raw order change rows, exactly as written at the source.
ORDER_STATUSES = ["created", "approved", "invoiced", "processing", "shipped", "delivered",
                  "canceled", "unavailable"]
# Expected layout of the raw review table.
REVIEW_CONTRACT = [
    ("review_id", "string"), ("order_id", "string"), ("review_score", "int"),
    ("review_comment_title", "string"), ("review_comment_message", "string"),
    ("review_creation_date", "timestamp"), ("review_answer_timestamp", "timestamp"),
    ("review_channel", "string"),
]
AS_OF = dt.datetime(2022, 8, 3)
ORDER_TIME_RULES = [
    ("approved_after_purchase", "order_approved_at", "order_purchase_timestamp"),
    ("carrier_after_approval", "order_delivered_carrier_date", "order_approved_at"),
    ("delivered_after_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _time_rules():
    return [q.rule(name, F.col(later) >= F.col(earlier)) for name, later, earlier in ORDER_TIME_RULES]


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null shares of required columns against their allowed maximum."""
    suites = {
        "shop_orders": [("order_purchase_timestamp", 0.0), ("order_approved_at", 0.2)],
        "buyers": [("customer_zip_code_prefix", 0.02), ("customer_city", 0.0)],
        "order_reviews": [("review_score", 0.01)],
    }
    frames = []
    for table, cols in suites.items():
        checks = [q.not_null(c, c, max_fraction=str(m)) for c, m in cols]
        res = q.run_checks(read_table(spark, data_dir, table), checks)
        share = F.when(F.col("checked_rows") > 0, F.col("failed_rows") / F.col("checked_rows")).otherwise(0.0)
        m = F.col("max_fraction").cast("double")
        frames.append(res.select(F.lit(table).alias("table_name"), F.col("check_name").alias("column_name"),
                                 "checked_rows", "failed_rows", share.alias("null_fraction"),
                                 m.alias("max_fraction"), (share <= m).alias("passed")))
    return _union(frames)


def _table_checks(spark: SparkSession, data_dir: str, suites: dict) -> DataFrame:
    frames = []
    for table, checks in suites.items():
        res = q.run_checks(read_table(spark, data_dir, table), checks)
        frames.append(res.select(F.lit(table).alias("table_name"), F.col("check_name").alias("column_name"),
                                 "checked_rows", "failed_rows", (F.col("failed_rows") == 0).alias("passed")))
    return _union(frames)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric values within inclusive bounds."""
    return _table_checks(spark, data_dir, {
        "order_items": [q.in_range("price", "price", 0, 100000),
                        q.in_range("freight_value", "freight_value", 0, 10000)],
        "order_payments": [q.in_range("payment_installments", "payment_installments", 1, 24),
                           q.in_range("payment_value", "payment_value", 0, 1000000)],
        "order_reviews": [q.in_range("review_score", "review_score", 1, 5)],
    })


def check_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids, zip prefixes and state codes must match their patterns in full."""
    return _table_checks(spark, data_dir, {
        "buyers": [q.matches("customer_zip_code_prefix", "customer_zip_code_prefix", ZIP5),
                   q.matches("customer_state", "customer_state", STATE2)],
        "merchants": [q.matches("seller_zip_code_prefix", "seller_zip_code_prefix", ZIP5)],
        "geolocation": [q.matches("geolocation_zip_code_prefix", "geolocation_zip_code_prefix", ZIP5)],
        "shop_orders": [q.matches("order_id", "order_id", HEX32),
                        q.matches("customer_id", "customer_id", HEX32)],
    })


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every duplicated (order_id, order_item_id) key of the order lines."""
    return q.duplicated_keys(read_table(spark, data_dir, "order_items"), ["order_id", "order_item_id"])


def check_batch_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily landing batch of order changes must be larger than the one before."""
    return q.batch_growth(read_table(spark, data_dir, "shop_orders"),
                          F.to_date("ingested_at"), "batch_date")


def check_review_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review date text must be exactly yyyy-MM-dd HH:mm:ss and a real instant."""
    cols = ["review_creation_date", "review_answer_timestamp"]
    res = q.run_checks(read_table(spark, data_dir, "order_reviews"), [q.datetime_text(c, c) for c in cols])
    return res.select(F.col("check_name").alias("column_name"), "checked_rows", "failed_rows",
                      (F.col("failed_rows") == 0).alias("passed"))


def check_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                    max_age_hours: int = 24) -> DataFrame:
    """The newest landed row of each change feed must be at most ``max_age_hours`` old."""
    frames = [q.freshness(read_table(spark, data_dir, t), "ingested_at", ntz(as_of), max_age_hours)
              .select(F.lit(t).alias("table_name"), "*")
              for t in ("shop_orders", "buyers", "merchants")]
    return _union(frames)


def order_time_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order change rows breaking the time-order rules (missing times pass)."""
    res = q.run_checks(read_table(spark, data_dir, "shop_orders"), _time_rules())
    return res.select(F.col("check_name").alias("rule_name"), "checked_rows", "failed_rows",
                      (F.col("failed_rows") == 0).alias("passed"))


def check_schema_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews against their column contract."""
    return q.schema_report(read_table(spark, data_dir, "order_reviews"), REVIEW_CONTRACT)


# Gates --------------------------------------------------------------------------------

RESULT_COLUMNS = ["batch_id", "table_name", "layer", "check_name", "checked_rows", "failed_rows", "passed"]


def _gate_rows(res: DataFrame, batch_id: str, table: str, layer: str) -> DataFrame:
    return res.select(F.lit(batch_id).alias("batch_id"), F.lit(table).alias("table_name"),
                      F.lit(layer).alias("layer"), "check_name", "checked_rows", "failed_rows", "passed")


def record_and_gate(results: DataFrame, results_path: str) -> DataFrame:
    """Record check results in the results table, then raise if any check failed.

    Results are stored per (batch_id, layer); recording a batch and layer again replaces
    its earlier rows, so a retried gate never doubles them, and other batches are left
    alone.  The results are written before the decision, so a blocked batch still leaves
    its evidence behind.  Returns the recorded rows of this call.
    """
    (results.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "layer").parquet(results_path))
    keys = [(r.batch_id, r.layer) for r in results.select("batch_id", "layer").distinct().collect()]
    stored = results.sparkSession.read.schema(results.schema).parquet(results_path)
    cond = F.lit(False)
    for batch_id, layer in keys:
        cond = cond | ((F.col("batch_id") == batch_id) & (F.col("layer") == layer))
    recorded = stored.where(cond).select(*RESULT_COLUMNS)
    if not q.gate_passed(recorded):
        raise q.QualityGateError(f"quality gate failed for {keys}", recorded)
    return recorded


def reported(gate: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The same gate, which returns the recorded results of a blocked batch instead of raising."""
    @functools.wraps(gate)
    def report(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        try:
            return gate(spark, data_dir, **params)
        except q.QualityGateError as blocked:
            return blocked.results
    return report


def raw_suite(orders: DataFrame, batch_id: str) -> DataFrame:
    """Raw-layer checks of landed order changes."""
    checks = [
        q.not_null("order_id_not_null", "order_id"),
        q.not_null("purchase_null_share", "order_purchase_timestamp"),
        q.matches("order_id_format", "order_id", HEX32),
        q.allowed_values("status_allowed", "order_status", ORDER_STATUSES),
        q.not_null("change_seq_not_null", "change_seq"),
    ]
    res = q.run_checks(orders, checks)
    share = F.when(F.col("checked_rows") > 0, F.col("failed_rows") / F.col("checked_rows")).otherwise(0.0)
    passed = F.when(F.col("check_name") == "purchase_null_share", share <= 0.01).otherwise(F.col("failed_rows") == 0)
    return _gate_rows(res.withColumn("passed", passed), batch_id, "shop_orders", "raw")


def raw_quality_gate(spark: SparkSession, data_dir: str, batch_id: str = "b1") -> DataFrame:
    """Gate a landed batch of order changes before bronze: record the raw suite, and
    load bronze only when every check passed.  Returns the recorded results; a blocked batch
    ends the job with an error, with nothing written downstream."""
    from lakeforge.operators.standardize import standardize_orders
    run = new_run_dir(spark, "raw_gate")
    orders = read_table(spark, data_dir, "shop_orders")
    suite = raw_suite(orders, batch_id)
    recorded = record_and_gate(suite, f"{run}/check_results")
    write_parquet(standardize_orders(orders), f"{run}/bronze/batch_id={batch_id}")
    return recorded


def curated_suite(live: DataFrame, customers: DataFrame, batch_id: str) -> DataFrame:
    """Curated-layer tests of the live order table: unique keys, required customer,
    customer present among current customers, approval not before purchase."""
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    flagged = live.join(known, on="customer_id", how="left")
    checks = [
        q.not_null("customer_id_not_null", "customer_id"),
        q.Check("customer_exists", F.col("_known").isNull()),
        _time_rules()[0],
    ]
    res = q.run_checks(flagged, checks, unique_key=["order_id"], unique_name="order_id_unique")
    return _gate_rows(res.withColumn("passed", F.col("failed_rows") == 0), batch_id, "live_orders", "curated")


def curated_quality_gate(spark: SparkSession, data_dir: str, batch_id: str = "b1") -> DataFrame:
    """Test the live order table before publishing it: record the curated suite and
    publish only when every check passed.  Returns the recorded results; a failed check ends
    the job with an error."""
    run = new_run_dir(spark, "curated_gate")
    buyers = read_table(spark, data_dir, "buyers")
    live = write_parquet(live_orders(read_table(spark, data_dir, "shop_orders")), f"{run}/staged_live")
    customers = current_customers(buyers).where(~F.col("is_deleted"))
    suite = curated_suite(live, customers, batch_id)
    recorded = record_and_gate(suite, f"{run}/check_results")
    write_parquet(live, f"{run}/curated/live_orders")
    return recorded


#: Table, its column, and the table in which every value of that column must exist.
REFERENCES = [
    ("shop_orders", "customer_id", "buyers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_reviews", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "merchants"),
    ("products", "product_category_name", "category_names"),
]


def reference_suite(spark: SparkSession, data_dir: str, batch_id: str) -> DataFrame:
    """References between the marketplace tables; category names compare trimmed, in lower case."""
    out = None
    for table, column, parent in REFERENCES:
        value = (lambda c: F.lower(clean_text(c))) if column == "product_category_name" else F.col
        res = q.reference_check(read_table(spark, data_dir, table), column, read_table(spark, data_dir, parent), value)
        rows = _gate_rows(res.withColumn("passed", F.col("failed_rows") == 0), batch_id, table, "transformed")
        out = rows if out is None else out.unionByName(rows)
    return out


def reference_integrity_gate(spark: SparkSession, data_dir: str, batch_id: str = "b1") -> DataFrame:
    """Test the references between tables before order lines are published: record the results
    and write the order line facts only when every check passed.  Returns the recorded results; a
    failed check ends the job with an error."""
    run = new_run_dir(spark, "reference_gate")
    suite = reference_suite(spark, data_dir, batch_id)
    recorded = record_and_gate(suite, f"{run}/check_results")
    write_parquet(line_facts(spark, data_dir), f"{run}/transformed/order_lines")
    return recorded


def gated_batch_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every landing day of order changes whose purchase times and statuses are right
    for all but a hundredth of its rows; withhold the others."""
    checks = [q.not_null("purchase_missing", "order_purchase_timestamp"),
              q.allowed_values("status_invalid", "order_status", ORDER_STATUSES)]
    store = TableStore(spark, new_run_dir(spark, "gated_publish"))
    results = publish_passing(store, "shop_orders", read_table(spark, data_dir, "shop_orders"), F.to_date("ingested_at"), checks)
    return results.withColumnRenamed("batch", "batch_date")


# The same gates for reports: blocked batches show their results.
raw_gate_report = reported(raw_quality_gate)
curated_gate_report = reported(curated_quality_gate)
reference_gate_report = reported(reference_integrity_gate)
