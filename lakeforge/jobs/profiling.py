"""Profiling jobs: previews, counts per period, distinct counts and column sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import has_text
from lakeforge.functions.timestamps import coerce_timestamp, strict_timestamp
from lakeforge.operators import extract, profile
from lakeforge.sources.tables import read_table

# Text tables profiled for column sizing, with the decimal scale of their FLOAT columns.
SIZED_TABLES = {
    "shop_orders": 2, "order_items": 2, "order_payments": 2, "order_reviews": 2, "buyers": 2,
    "merchants": 2, "products": 2, "geolocation": 6, "category_names": 2,
}
NUMERIC_TABLES = ["order_items", "order_payments", "products", "geolocation"]
ID_COLUMNS = [
    ("order_items", "order_id"), ("order_items", "product_id"), ("order_items", "seller_id"),
    ("shop_orders", "order_id"), ("shop_orders", "customer_id"),
    ("buyers", "customer_id"), ("buyers", "customer_unique_id"),
    ("order_reviews", "review_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview_limit(spark: SparkSession, data_dir: str, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` order lines for a quick look; which rows is unspecified unless
    ``order_by`` asks for an order (then a top-n sort, not a full sort)."""
    items = read_table(spark, data_dir, "order_items")
    if order_by:
        items = items.orderBy(*order_by)
    return items.limit(n)


def sorted_first_n(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """Order change rows per (year, month) of purchase, earliest ``n`` months (null group first)."""
    counts = profile.year_month_counts(read_table(spark, data_dir, "shop_orders"),
                                       "order_purchase_timestamp")
    return profile.sorted_first_n(counts, ["year", "month"], n)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids and score plus whether the review carries a non-blank message."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return reviews.select("review_id", "order_id", "review_score",
                          has_text("review_comment_message").alias("has_message"))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review date text as timestamps; values that are not real instants become null."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return reviews.select(
        "review_id", "order_id",
        coerce_timestamp("review_creation_date").alias("review_creation_date"),
        coerce_timestamp("review_answer_timestamp").alias("review_answer_timestamp"))


def strict_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review answer time as timestamps; the first invalid value fails the job."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return reviews.select(
        "review_id", "order_id",
        strict_timestamp("review_answer_timestamp", "review_answer_timestamp")
        .alias("review_answer_timestamp"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, period and month start of each order change row's purchase time."""
    orders = read_table(spark, data_dir, "shop_orders")
    return profile.date_parts(orders, "order_purchase_timestamp", ["order_id", "change_seq"])


def month_filter(spark: SparkSession, data_dir: str, year: int = 2021, month: int = 11) -> DataFrame:
    """Order change rows purchased in one calendar month."""
    orders = read_table(spark, data_dir, "shop_orders")
    return extract.month_filter(orders, "order_purchase_timestamp", year, month)


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null counts of the order line id columns."""
    items = read_table(spark, data_dir, "order_items")
    return profile.count_distinct(items, ["order_id", "product_id", "seller_id"])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per order id, most frequent first."""
    items = read_table(spark, data_dir, "order_items")
    return profile.value_counts(items, "order_id")


def approved_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct approved orders per month of approval, in time order."""
    orders = read_table(spark, data_dir, "shop_orders")
    return profile.period_counts(orders, "order_approved_at", key="order_id", count_name="order_count")


def year_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per year and month of purchase time and of line shipping limit."""
    orders = profile.year_month_counts(read_table(spark, data_dir, "shop_orders"),
                                       "order_purchase_timestamp")
    items = profile.year_month_counts(read_table(spark, data_dir, "order_items"),
                                      "shipping_limit_date")
    both = (orders.select(F.lit("shop_orders").alias("source"), "*")
                  .unionByName(items.select(F.lit("order_items").alias("source"), "*")))
    return both.orderBy(F.col("source").asc(), F.col("year").asc_nulls_first(),
                        F.col("month").asc_nulls_first())


def max_string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest value of every text column of every source table."""
    return _union([profile.max_string_length(read_table(spark, data_dir, t), t) for t in SIZED_TABLES])


def max_numeric_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest printed number of every numeric column."""
    return _union([profile.max_numeric_width(read_table(spark, data_dir, t), t) for t in NUMERIC_TABLES])


def csv_profile_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sized SQL column types of every source table, one scan per table."""
    return _union([profile.sized_sql_types(read_table(spark, data_dir, t), t, scale)
                   for t, scale in SIZED_TABLES.items()])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of the id columns, one HyperLogLog pass per table."""
    frames = []
    tables: dict[str, list[str]] = {}
    for t, c in ID_COLUMNS:
        tables.setdefault(t, []).append(c)
    for t, cols in tables.items():
        est = profile.approx_distinct(read_table(spark, data_dir, t), cols)
        frames.append(est.select(F.lit(t).alias("table_name"), "column_name", "approx_distinct"))
    return _union(frames)


def approx_heavy_hitters(spark: SparkSession, data_dir: str, report_share: float = 0.015) -> DataFrame:
    """Sellers holding at least ``report_share`` of all order lines, with their counts."""
    from lakeforge.operators.sketches import heavy_hitters
    items = read_table(spark, data_dir, "order_items")
    return heavy_hitters(items, "seller_id", report_share).withColumnRenamed("count", "approx_count")
