"""The shared view of the order data that every analysis reads.

``OrderData`` holds four DataFrames with fixed column names, so the same
analysis code runs on raw tables (parsing and repairing on the fly) or on the
cleaned warehouse tables (already repaired).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import order_timestamp
from basketry.functions.measures import customer_key
from basketry.functions.text import normalize_name
from basketry.sources.raw import RawTables


@dataclass(frozen=True)
class OrderData:
    """orders:   order_id, customer_id (UNKNOWN-filled), order_ts, status, region_code
    lines:    item_id, order_id, product_id, quantity, unit_price, discount_percent
    products: product_id, product_name (normalized), category, subcategory, cost_price
    accounts: customer_id, customer_name, email, registration_date, customer_type
    order_revenue: optional order_id, revenue (see ``sales.per_order_purchase_revenue``)
    """

    orders: DataFrame
    lines: DataFrame
    products: DataFrame
    accounts: DataFrame
    # Optional precomputed (order_id, revenue) of purchase lines, shared by a
    # batch of analyses so the line table is aggregated once.
    order_revenue: DataFrame | None = None

    @staticmethod
    def from_raw(raw: RawTables) -> "OrderData":
        orders = raw.shop_orders.select(
            "order_id",
            customer_key(F.col("customer_id")).alias("customer_id"),
            order_timestamp(F.col("order_date")).alias("order_ts"),
            "status", "region_code")
        products = raw.products.select(
            "product_id", normalize_name(F.col("product_name")).alias("product_name"),
            "category", "subcategory", "cost_price")
        return OrderData(orders, raw.order_lines, products, raw.accounts)

    @staticmethod
    def from_cleaned(customers: DataFrame, products: DataFrame, orders: DataFrame,
                     items: DataFrame) -> "OrderData":
        """Cleaned tables: order_date is already a timestamp, customers are filled."""
        return OrderData(orders.withColumnRenamed("order_date", "order_ts"),
                         items, products, customers)


def known_order_lines(d: OrderData, *columns: str) -> DataFrame:
    """Lines whose order exists, each line once however often its order repeats."""
    lines = d.lines.select(*columns) if columns else d.lines
    return lines.join(d.orders.select("order_id"), "order_id", "left_semi")


def order_pairs(d: OrderData, order_columns: list[str], line_columns: list[str]) -> DataFrame:
    """Inner join of orders and lines: every matching (order row, line row) pair."""
    return d.orders.select("order_id", *order_columns).join(
        d.lines.select("order_id", *line_columns), "order_id")
