"""Product rankings, returns and co-purchases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import (line_revenue, money, purchase_revenue, purchased_units,
                                         returned_units, rounded_quotient)
from basketry.operators.common import OrderData, known_order_lines

# Products in one order beyond which its pairs are formed by several tasks.
BASKET_PRODUCTS = 1000
# Order lines whose pairs one task forms and counts.
LINES_PER_TASK = 200_000
_LINE_FIELDS = ("order_id", "product_id", "quantity", "unit_price", "discount_percent")


def per_product_units(d: OrderData) -> DataFrame:
    """product_id, purchased, returned, revenue over lines of existing orders."""
    lines = known_order_lines(d, *_LINE_FIELDS)
    return lines.groupBy("product_id").agg(
        F.sum(purchased_units()).alias("purchased"),
        F.sum(returned_units()).alias("returned"),
        F.sum(purchase_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("lines"))


def over_returned_products(d: OrderData) -> DataFrame:
    """Products with strictly more units returned than purchased."""
    units = per_product_units(d).where(F.col("returned") > F.col("purchased"))
    joined = units.join(d.products.select("product_id", "product_name"), "product_id")
    return joined.select("product_id", "product_name",
                         F.col("purchased").cast("bigint").alias("total_purchased"),
                         F.col("returned").cast("bigint").alias("total_returned"))


def category_return_rate(d: OrderData) -> DataFrame:
    """Returned units / purchased units per category, 4 places; null without purchases."""
    joined = per_product_units(d).join(d.products.select("product_id", "category"), "product_id")
    per_cat = joined.groupBy("category").agg(
        F.sum("returned").cast("bigint").alias("returned_items"),
        F.sum("purchased").cast("bigint").alias("purchased_items"))
    return per_cat.select(
        "category", "returned_items", "purchased_items",
        rounded_quotient(F.col("returned_items"), F.col("purchased_items"), 4).alias("return_rate"))


def product_rank_in_category(d: OrderData) -> DataFrame:
    """Dense rank of normalized product names by purchase revenue within each category."""
    lines = known_order_lines(d, *_LINE_FIELDS).where(F.col("quantity") > 0)
    per_product = lines.groupBy("product_id").agg(F.sum(line_revenue()).alias("revenue"))
    joined = per_product.join(d.products.select("product_id", "category", "product_name"), "product_id")
    per_name = joined.groupBy("category", "product_name").agg(F.sum("revenue").alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"))
    return per_name.select("category", "product_name", money(F.col("revenue")).alias("total_revenue"),
                           F.dense_rank().over(w).cast("int").alias("rank_in_category"))


def basket_counts(d: OrderData) -> DataFrame:
    """order_id, product_id, n: lines per product within each existing order.

    Lines are counted where they lie before they move, and spread by order and
    product. So a key that names no order, though on very many lines, is down to a
    few rows when the join with the orders drops it.
    """
    counts = d.lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(d.orders.select("order_id"), "order_id", "left_semi")


def pairing_tasks(d: OrderData) -> int:
    """Tasks to form pairs in: they grow with the lines, so that one task's pairs don't.

    Baskets are small before they are paired and large after, so tasks sized by
    what they read would hold too many pairs.
    """
    return max(d.lines.sparkSession.sparkContext.defaultParallelism, -(-d.lines.count() // LINES_PER_TASK))


def basket_pairs(baskets: DataFrame, largest: int = BASKET_PRODUCTS, tasks: int | None = None) -> DataFrame:
    """product_a < product_b, times (n_a x n_b): one row per pair and order.

    A basket of up to ``largest`` products is joined with itself in one piece. A
    larger one is dealt into blocks, and every pair of its blocks is a join key of
    its own, so its pairs are formed by several tasks. ``tasks`` spreads the baskets
    over that many tasks (see ``pairing_tasks``).
    """
    if tasks:
        baskets = baskets.repartition(tasks, "order_id")
    sized = baskets.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("order_id")))

    def side(df: DataFrame, name: str, *keys: str) -> DataFrame:
        return df.select("order_id", *keys, F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"n_{name}"))

    small = sized.where(F.col("size") <= largest)
    blocks = F.ceil(F.col("size") / largest).cast("int")
    dealt = sized.where(F.col("size") > largest).select(
        "*", F.pmod(F.hash("product_id"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met"))
    low = dealt.withColumnsRenamed({"own": "low", "met": "high"})
    high = dealt.withColumnsRenamed({"met": "low", "own": "high"})
    pairs = side(small, "a").join(side(small, "b"), "order_id").unionByName(
        side(low, "a", "low", "high").join(side(high, "b", "low", "high"), ["order_id", "low", "high"])
        .drop("low", "high"))
    return pairs.where(F.col("product_a") < F.col("product_b")).select(
        "product_a", "product_b", (F.col("n_a") * F.col("n_b")).alias("times"))


def pair_counts(baskets: DataFrame, largest: int = BASKET_PRODUCTS, tasks: int | None = None) -> DataFrame:
    """product_a < product_b, times: how often two products share an order, over all orders."""
    return basket_pairs(baskets, largest, tasks).groupBy("product_a", "product_b").agg(F.sum("times").alias("times"))


def product_pairs(d: OrderData) -> DataFrame:
    """How often two products share lines of one order (all line rows count)."""
    return pair_counts(basket_counts(d), tasks=pairing_tasks(d)).select(
        "product_a", "product_b", F.col("times").cast("bigint").alias("times_bought_together"))


def product_sales_summary(d: OrderData) -> DataFrame:
    """Per catalog product: units purchased and returned, revenue and return rate."""
    units = per_product_units(d)
    products = d.products.select("product_id", "product_name", "category")
    joined = products.join(units, "product_id", "left")
    purchased = F.coalesce(F.col("purchased"), F.lit(0)).cast("bigint")
    returned = F.coalesce(F.col("returned"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id", "product_name", "category",
        purchased.alias("units_purchased"), returned.alias("units_returned"),
        money(F.coalesce(F.col("revenue"), F.lit(Decimal(0)))).alias("revenue"),
        rounded_quotient(returned, purchased, 4).alias("return_rate"))
