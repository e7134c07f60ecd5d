"""Bronze standardization: one ``select`` that trims, nulls empty text and casts leniently.

No row is ever dropped; values that cannot be cleaned become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.text import clean_text, state_code, zip_prefix
from lakeforge.functions.timestamps import coerce_timestamp


def standardize_orders(orders: DataFrame) -> DataFrame:
    """Order change rows with a trimmed, lower-case status (empty becomes null)."""
    return orders.withColumn("order_status", F.lower(clean_text("order_status")))


def standardize_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with trimmed title and message and their date text parsed to timestamps."""
    return reviews.select(
        "review_id", "order_id", "review_score",
        clean_text("review_comment_title").alias("review_comment_title"),
        clean_text("review_comment_message").alias("review_comment_message"),
        coerce_timestamp("review_creation_date").alias("review_created_at"),
        coerce_timestamp("review_answer_timestamp").alias("review_answered_at"))


def standardize_accounts(df: DataFrame, prefix: str) -> DataFrame:
    """Customer or seller rows: trimmed city, upper-case state, five-digit zip prefix.

    ``prefix`` is the column prefix of the table (``customer`` or ``seller``).
    """
    return (df.withColumn(f"{prefix}_zip_code_prefix", zip_prefix(f"{prefix}_zip_code_prefix"))
              .withColumn(f"{prefix}_city", clean_text(f"{prefix}_city"))
              .withColumn(f"{prefix}_state", state_code(f"{prefix}_state")))
