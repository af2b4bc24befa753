"""Explicit schemas of the raw marketplace exports.

Tables are always read with these schemas, never inferred, so a drifting file
fails at read time instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "order_headers": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", T.ByteType()),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "inventory": _schema(
        ("product_id", S),
        ("stock_qty", I),
        ("safety_stock", I),
        ("last_updated", TS),
    ),
    "stock_commands": _schema(
        ("product_id", S),
        ("seq", L),
        ("ts", TS),
        ("kind", S),
        ("change_qty", I),
        ("reference", S),
    ),
    "order_requests": _schema(
        ("request_id", S),
        ("seq", L),
        ("ts", TS),
        ("customer_id", S),
        ("product_id", S),
        ("seller_id", S),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "bulk_restocks": _schema(
        ("seq", L),
        ("ts", TS),
        ("product_id_list", S),
        ("qty", I),
    ),
}

# Primary key of each table, as declared by the source schema.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
    "products": ("product_id",),
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "inventory": ("product_id",),
}

# Tables of the sales history, in parent-first load order.
SALES_TABLES = (
    "customers",
    "sellers",
    "category_translation",
    "products",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
)

# Every input table, in a stable reporting order.
ALL_TABLES = SALES_TABLES + ("inventory", "stock_commands", "order_requests", "bulk_restocks")
