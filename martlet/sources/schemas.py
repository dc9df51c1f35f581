"""Declared schemas of the eight raw marketplace tables.

Declaring types (instead of inferring them) keeps CSV and JDBC loads stable:
zip prefixes stay numbers, ids stay 64-bit, and times are read without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", L), ("customer_id", L), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", L), ("order_item_id", I), ("product_id", L), ("seller_id", L),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
    ),
    "customers": _schema(
        ("customer_id", L), ("customer_unique_id", L), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S),
    ),
    "products": _schema(
        ("product_id", L), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", D), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "sellers": _schema(
        ("seller_id", L), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S),
    ),
    "payments": _schema(
        ("order_id", L), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "reviews": _schema(
        ("review_id", L), ("order_id", L), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "order_status_updates": _schema(
        ("update_id", L), ("order_id", L), ("order_status", S), ("updated_at", TS),
        ("received_at", TS),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The seven tables the load job receives as files (the status feed streams in).
LOADED_TABLES: tuple[str, ...] = (
    "shop_orders", "order_items", "customers", "products", "sellers", "payments", "reviews",
)
