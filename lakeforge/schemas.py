"""Schemas of the marketplace source tables.

Loads and streams use these explicit schemas instead of inferring types from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _TS, _B, _L, _I, _D = (T.StringType(), T.TimestampNTZType(), T.BooleanType(),
                          T.LongType(), T.IntegerType(), T.DoubleType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _struct(
    ("order_id", _S), ("customer_id", _S), ("order_status", _S),
    ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS), ("updated_at", _TS), ("is_deleted", _B),
    ("ingested_at", _TS), ("change_seq", _L),
)

ORDER_ITEMS = _struct(
    ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
    ("shipping_limit_date", _TS), ("price", _D), ("freight_value", _D),
)

ORDER_PAYMENTS = _struct(
    ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
    ("payment_installments", _I), ("payment_value", _D),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
    ("review_comment_message", _S), ("review_creation_date", _S), ("review_answer_timestamp", _S),
)

BUYERS = _struct(
    ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
    ("customer_city", _S), ("customer_state", _S), ("updated_at", _TS), ("is_deleted", _B),
    ("ingested_at", _TS),
)

MERCHANTS = _struct(
    ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S),
    ("updated_at", _TS), ("is_deleted", _B), ("ingested_at", _TS),
)

PRODUCTS = _struct(
    ("product_id", _S), ("product_category_name", _S), ("product_name_length", _I),
    ("product_description_length", _I), ("product_photos_qty", _I), ("product_weight_g", _D),
    ("product_length_cm", _D), ("product_height_cm", _D), ("product_width_cm", _D),
    ("updated_at", _TS),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D), ("geolocation_lng", _D),
    ("geolocation_city", _S), ("geolocation_state", _S),
)

CATEGORY_NAMES = _struct(("product_category_name", _S), ("product_category_name_english", _S))

LOAD_CONFIG = _struct(
    ("table_name", _S), ("last_extract_date", _TS), ("duration", _I), ("duration_type", _S),
    ("load_type", _S), ("primary_key", _S), ("watermark_column", _S),
)

SOURCE_TABLES = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "buyers": BUYERS,
    "merchants": MERCHANTS,
    "products": PRODUCTS,
    "geolocation": GEOLOCATION,
    "category_names": CATEGORY_NAMES,
}
