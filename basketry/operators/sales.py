"""Revenue over time, regions and categories.

Revenue queries that join orders to lines first reduce the lines to one row per
order (a map-side partial aggregate), so the big shuffle carries per-order sums
instead of every line, and the join to orders reuses that partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import twelve_months_before
from basketry.functions.measures import (is_known, line_revenue, money, purchase_revenue,
                                         purchased_units, returned_units, rounded_quotient)
from basketry.operators.common import OrderData, known_order_lines


def per_order_purchase_revenue(d: OrderData) -> DataFrame:
    """order_id, revenue: exact purchase revenue of each order's lines."""
    if d.order_revenue is not None:
        return d.order_revenue
    return (d.lines.where(F.col("quantity") > 0)
            .groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue")))


def order_revenue_pairs(d: OrderData, *order_columns: str) -> DataFrame:
    """Every (order row, purchase line) pair, summed per order row.

    Equal to joining orders to purchase lines and keeping every matching pair:
    a repeated order row repeats its revenue.
    """
    return d.orders.select("order_id", *order_columns).join(
        per_order_purchase_revenue(d), "order_id")


def category_revenue(d: OrderData) -> DataFrame:
    """Purchase revenue per product category (cancelled and returned orders count)."""
    lines = known_order_lines(d, "order_id", "product_id", "quantity", "unit_price",
                              "discount_percent").where(F.col("quantity") > 0)
    per_product = lines.groupBy("product_id").agg(F.sum(line_revenue()).alias("revenue"))
    joined = per_product.join(d.products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category").agg(F.sum("revenue").alias("revenue"))
            .select("category", money(F.col("revenue")).alias("total_revenue")))


def monthly_order_counts(d: OrderData, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Order rows per 'yyyy-MM' from twelve months before ``as_of`` onward, newest first."""
    cutoff = F.lit(twelve_months_before(as_of)).cast("timestamp_ntz")
    return (d.orders.where(F.col("order_ts") >= cutoff)
            .groupBy(F.date_format("order_ts", "yyyy-MM").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.desc("order_month")))


def regional_running_revenue(d: OrderData) -> DataFrame:
    """Daily purchase revenue per region with its running total over the days."""
    pairs = order_revenue_pairs(d, "region_code", "order_ts")
    daily = (pairs.groupBy("region_code", F.to_date("order_ts").alias("order_date"))
             .agg(F.sum("revenue").alias("daily")))
    # One window partition per region over its (few) day rows; null day first.
    w = (Window.partitionBy("region_code").orderBy(F.asc_nulls_first("order_date"))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("region_code", "order_date",
                        money(F.col("daily")).alias("daily_revenue"),
                        money(F.sum("daily").over(w)).alias("running_total"))


def monthly_revenue(d: OrderData) -> DataFrame:
    """year, month, revenue (exact) of purchase lines, all customers."""
    pairs = order_revenue_pairs(d, "order_ts")
    return (pairs.groupBy(F.year("order_ts").alias("year"), F.month("order_ts").alias("month"))
            .agg(F.sum("revenue").alias("revenue")))


def year_over_year(d: OrderData) -> DataFrame:
    """Monthly revenue against the same month one year earlier.

    Months are aggregated once; a window per calendar month (at most a few
    dozen rows each) looks at the previous year present, which counts only
    when it is exactly one year earlier.
    """
    monthly = monthly_revenue(d)
    w = Window.partitionBy("month").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("revenue").over(w))
    joined = monthly.select("year", "month", "revenue", prev.alias("prev_revenue"))
    growth = rounded_quotient((F.col("revenue") - F.col("prev_revenue")) * F.lit(Decimal(100)),
                              F.col("prev_revenue"), 2)
    return joined.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        money(F.col("revenue")).alias("revenue"),
        money(F.col("prev_revenue")).alias("prev_year_revenue"),
        F.when(F.col("prev_revenue") != 0, growth).alias("yoy_growth_percent"))


def monthly_spend_segments(d: OrderData, low: int = 5000, high: int = 10000) -> DataFrame:
    """Known customers per month by spend: High > high, Medium in [low, high], else Low."""
    pairs = order_revenue_pairs(d, "customer_id", "order_ts").where(is_known(F.col("customer_id")))
    monthly = (pairs.groupBy("customer_id", F.date_format("order_ts", "yyyy-MM").alias("order_month"))
               .agg(F.sum("revenue").alias("spend")))
    spend = F.col("spend")
    segment = (F.when(spend > F.lit(high), "High")
               .when(spend >= F.lit(low), "Medium").otherwise("Low"))
    return (monthly.groupBy("order_month", segment.alias("customer_segment"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.desc_nulls_last("order_month"), "customer_segment"))


def daily_sales_summary(d: OrderData) -> DataFrame:
    """Per calendar day: distinct orders and customers, purchase revenue, units sold and returned."""
    per_order = d.lines.groupBy("order_id").agg(
        F.sum(purchase_revenue()).alias("revenue"),
        F.sum(purchased_units()).alias("sold"),
        F.sum(returned_units()).alias("returned"))
    orders = d.orders.where(F.col("order_ts").isNotNull()).select(
        "order_id", "customer_id", F.to_date("order_ts").alias("order_day"))
    # Left join: orders without lines still count as orders of their day.
    joined = orders.join(per_order, "order_id", "left")
    per_day_order = joined.groupBy("order_day", "order_id", "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("sold").alias("sold"),
        F.sum("returned").alias("returned"))
    return per_day_order.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money(F.coalesce(F.sum("revenue"), F.lit(Decimal(0)))).alias("purchase_revenue"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("units_returned"))


def hourly_order_profile(d: OrderData) -> DataFrame:
    """Distinct orders by ISO day of week (1 = Monday) and hour of day."""
    orders = d.orders.where(F.col("order_ts").isNotNull()).select(
        (F.weekday("order_ts") + 1).alias("day_of_week"), F.hour("order_ts").alias("hour"),
        "order_id")
    return (orders.groupBy("day_of_week", "hour")
            .agg(F.count_distinct("order_id").alias("orders"))
            .select(F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "orders"))


def basket_size_distribution(d: OrderData) -> DataFrame:
    """Number of distinct orders having each number of lines (0 for none)."""
    counts = d.lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    orders = d.orders.select("order_id").distinct()
    per_order = orders.join(counts, "order_id", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("lines_per_order"))
    return per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))


def region_category_rollup(d: OrderData) -> DataFrame:
    """Purchase revenue by region and category, region subtotals and a grand total."""
    lines = (d.lines.where(F.col("quantity") > 0)
             .select("order_id", "product_id", line_revenue().alias("rev"))
             .join(d.products.select("product_id", "category"), "product_id"))
    per_order_cat = lines.groupBy("order_id", "category").agg(F.sum("rev").alias("rev"))
    pairs = d.orders.select("order_id", "region_code").join(per_order_cat, "order_id")
    detail = pairs.groupBy("region_code", "category").agg(F.sum("rev").alias("rev"))
    # The rollup runs over the small detail table; grouping_id tells a real
    # null region or category apart from a subtotal row.
    rolled = detail.rollup("region_code", "category").agg(
        F.sum("rev").alias("rev"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region_code", "category",
                         money(F.col("rev")).alias("revenue"))


def gross_margin_by_category(d: OrderData) -> DataFrame:
    """Purchase revenue, product cost and gross margin per category."""
    lines = known_order_lines(d, "order_id", "product_id", "quantity", "unit_price",
                              "discount_percent").where(
        (F.col("quantity") > 0) & F.col("unit_price").isNotNull()
        & F.col("discount_percent").isNotNull())
    per_product = lines.groupBy("product_id").agg(
        F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    products = d.products.where(F.col("cost_price").isNotNull()).select(
        "product_id", "category", "cost_price")
    joined = per_product.join(products, "product_id")
    per_cat = joined.groupBy("category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("units") * F.col("cost_price")).alias("cost"))
    margin = F.col("revenue") - F.col("cost")
    return per_cat.select(
        "category", money(F.col("revenue")).alias("revenue"), money(F.col("cost")).alias("cost"),
        money(margin).alias("gross_margin"),
        rounded_quotient(margin * F.lit(Decimal(100)), F.col("revenue"), 2).alias("margin_percent"))


def discount_cost_by_category(d: OrderData) -> DataFrame:
    """List-price revenue, discount given and net revenue per category."""
    q, p, disc = F.col("quantity"), F.col("unit_price"), F.col("discount_percent")
    lines = known_order_lines(d, "order_id", "product_id", "quantity", "unit_price",
                              "discount_percent").where(
        (q > 0) & p.isNotNull() & disc.isNotNull())
    per_product = lines.groupBy("product_id").agg(
        F.sum(q * p).alias("list_revenue"),
        F.sum(q * p * disc * F.lit(Decimal("0.01"))).alias("discount_amount"),
        F.count_if(disc != 0).alias("discounted_lines"))
    joined = per_product.join(d.products.select("product_id", "category"), "product_id")
    per_cat = joined.groupBy("category").agg(
        F.sum("list_revenue").alias("list_revenue"), F.sum("discount_amount").alias("discount_amount"),
        F.sum("discounted_lines").alias("discounted_lines"))
    return per_cat.select(
        "category", money(F.col("list_revenue")).alias("list_revenue"),
        money(F.col("discount_amount")).alias("discount_amount"),
        money(F.col("list_revenue") - F.col("discount_amount")).alias("net_revenue"),
        F.col("discounted_lines").cast("bigint").alias("discounted_lines"))
