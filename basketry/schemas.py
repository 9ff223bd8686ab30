"""Declared schemas of the raw and cleaned tables.

Every field is nullable: the raw feeds promise very little, and the jobs must
keep bad rows rather than fail on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("customer_type", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("cost_price", T.DecimalType(12, 2)),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("region_code", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount_percent", T.DecimalType(5, 2)),
])

STATUS_UPDATES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "status_updates": STATUS_UPDATES,
}

RETURN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

STORE_PURCHASES = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("purchased_at", T.TimestampNTZType()),
    T.StructField("quantity", T.IntegerType()),
])

# Every table that can be read by name: the raw order tables and those of other channels.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    **RAW_SCHEMAS,
    "return_requests": RETURN_REQUESTS,
    "store_purchases": STORE_PURCHASES,
}

# Cleaned orders carry a parsed timestamp instead of the raw text.
CLEANED_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("region_code", T.StringType()),
])

CLEANED_SCHEMAS: dict[str, T.StructType] = {
    "cleaned_customers": ACCOUNTS,
    "cleaned_products": PRODUCTS,
    "cleaned_orders": CLEANED_ORDERS,
    "cleaned_order_items": ORDER_LINES,
}

LINE_COLUMNS = [f.name for f in ORDER_LINES.fields]
