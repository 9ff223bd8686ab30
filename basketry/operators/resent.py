"""Orders, lines, requests and purchases without their re-sent copies.

Rows that share their table's key are copies of one record. They are dropped on
that key alone, which no order or customer dominates, so the shuffle is even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import order_timestamp
from basketry.functions.measures import UNKNOWN_CUSTOMER, line_revenue


def orders_once(shop_orders: DataFrame) -> DataFrame:
    """order_id, customer_id, order_ts, status (upper case), region_code: one row per order_id."""
    return shop_orders.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", order_timestamp(F.col("order_date")).alias("order_ts"),
        F.upper("status").alias("status"), "region_code")


def line_value() -> Column:
    """|quantity| x price after discount, 0 if a factor is missing."""
    return F.coalesce(line_revenue(F.abs("quantity")), F.lit(0))


def per_order_lines(order_lines: DataFrame) -> DataFrame:
    """order_id, bought, returned (values), units (bought): one row per order_id on a line.

    Lines are summed where they lie before they move, so a key that many lines
    share, such as one that names no order, costs a row per task.
    """
    once = order_lines.where(F.col("order_id").isNotNull()).dropDuplicates(["item_id"])
    q = F.col("quantity")
    return once.groupBy("order_id").agg(
        F.sum(F.when(q > 0, line_value()).otherwise(0)).alias("bought"),
        F.sum(F.when(q < 0, line_value()).otherwise(0)).alias("returned"),
        F.sum(F.when(q > 0, q).otherwise(0)).alias("units"),
        F.count_if(q > 0).alias("purchase_lines"))


def names_somebody(customer_id: Column) -> Column:
    """False for a null or empty id and for the stand-in of missing customers."""
    return F.coalesce(~customer_id.isin("", UNKNOWN_CUSTOMER), F.lit(False))
