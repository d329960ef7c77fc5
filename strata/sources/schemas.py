"""Declared schemas of the landing feeds and the bronze tables.

Readers are always given these schemas: inference costs an extra pass over
every landing file and can change a column's type from one load to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Lineage columns added to every bronze row at load time.
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
LINEAGE_FIELDS = [
    T.StructField(INGESTED_AT, T.TimestampType(), True),
    T.StructField(SOURCE_FILE, T.StringType(), True),
]


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


# Business columns of each feed, as the sources deliver them.
ORDERS = T.StructType(
    _strings("order_id", "customer_id", "order_timestamp", "order_status", "channel", "currency")
    + [
        T.StructField("shipping_address", T.StructType(_strings("city", "postal_code", "country")), True),
        T.StructField("coupon_codes", T.ArrayType(T.StringType(), True), True),
    ]
    + _strings("delivery_note", "updated_at")
)

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("quantity", T.LongType(), True),
    T.StructField("unit_price", T.DoubleType(), True),
])

CUSTOMERS = T.StructType(
    _strings("customer_id", "customer_name", "email", "country", "customer_segment",
             "signup_date", "updated_at")
)

PRODUCTS = T.StructType(
    _strings("product_id", "product_name", "category", "subcategory")
    + [
        T.StructField("list_price", T.DoubleType(), True),
        T.StructField("tags", T.ArrayType(T.StringType(), True), True),
        T.StructField("dimensions", T.StructType([
            T.StructField("weight_g", T.DoubleType(), True),
            T.StructField("length_cm", T.DoubleType(), True),
        ]), True),
    ]
    + _strings("updated_at")
)

CLICKSTREAM = T.StructType(
    _strings("event_id", "session_id", "customer_id", "event_type", "event_time", "page_url",
             "product_id", "user_agent")
    + [
        T.StructField("device", T.StructType([
            T.StructField("os", T.StringType(), True),
            T.StructField("is_mobile", T.BooleanType(), True),
        ]), True),
    ]
)

# Feed name -> declared business schema.
FEEDS = {
    "orders": ORDERS,
    "order_lines": ORDER_LINES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "clickstream": CLICKSTREAM,
}


def with_lineage(schema: T.StructType) -> T.StructType:
    """The bronze schema of a feed: its business columns plus lineage."""
    return T.StructType(list(schema.fields) + LINEAGE_FIELDS)
