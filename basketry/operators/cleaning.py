"""Repairs and validations of the raw tables.

Every rule keeps rows: missing customers get a sentinel, unparseable dates
become null, and invalid emails or orphan lines are reported, not deleted
(orphans are split off into their own table by ``split_orphan_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import order_timestamp, parsed_format
from basketry.functions.measures import customer_key
from basketry.functions.text import is_valid_email, normalize_name
from basketry.schemas import LINE_COLUMNS


def fill_missing_customers(shop_orders: DataFrame) -> DataFrame:
    """order_id and customer_id, with null or empty customers set to UNKNOWN."""
    return shop_orders.select(
        "order_id", customer_key(F.col("customer_id")).alias("customer_id"))


def standardize_order_dates(shop_orders: DataFrame) -> DataFrame:
    """order_id, the raw order_date text, its timestamp and the layout it matched."""
    return shop_orders.select(
        "order_id", "order_date",
        order_timestamp(F.col("order_date")).alias("order_ts"),
        parsed_format(F.col("order_date")).alias("parsed_format"))


def normalize_product_names(products: DataFrame) -> DataFrame:
    """product_id, the stored name and the trimmed, title-cased name."""
    return products.select(
        "product_id", F.col("product_name").alias("product_name_raw"),
        normalize_name(F.col("product_name")).alias("product_name"))


def invalid_emails(accounts: DataFrame) -> DataFrame:
    """Accounts whose email is missing or not shaped local@domain.suffix."""
    return (accounts.where(~is_valid_email(F.col("email")))
            .select("customer_id", "email"))


def orphan_order_lines(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Lines whose order_id is null or names no order (exact text match)."""
    return (order_lines.select(*LINE_COLUMNS)
            .join(shop_orders.select("order_id"), "order_id", "left_anti")
            .select(*LINE_COLUMNS))


def drop_orphan_lines(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Lines whose order exists; a repeated order does not repeat its lines."""
    return (order_lines.select(*LINE_COLUMNS)
            .join(shop_orders.select("order_id"), "order_id", "left_semi")
            .select(*LINE_COLUMNS))


def clean_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders with customers filled and order_date parsed to a timestamp."""
    return shop_orders.select(
        "order_id", customer_key(F.col("customer_id")).alias("customer_id"),
        order_timestamp(F.col("order_date")).alias("order_date"),
        "status", "region_code")


def clean_products(products: DataFrame) -> DataFrame:
    """Products with normalized names; other columns unchanged."""
    return products.select(
        "product_id", normalize_name(F.col("product_name")).alias("product_name"),
        "category", "subcategory", "cost_price")


def flag_orphan_lines(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """The six line columns plus ``is_orphan``, from one join with the distinct order ids."""
    order_ids = shop_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    return (order_lines.select(*LINE_COLUMNS).join(order_ids, "order_id", "left")
            .select(*LINE_COLUMNS, F.col("_known").isNull().alias("is_orphan")))


def split_orphan_lines(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with an existing order, orphan lines) of ``flag_orphan_lines`` output.

    Both come from the same flagged lines, so a caller that writes those first
    shuffles the line table once for both outputs.
    """
    return (flagged.where(~F.col("is_orphan")).select(*LINE_COLUMNS),
            flagged.where(F.col("is_orphan")).select(*LINE_COLUMNS))
