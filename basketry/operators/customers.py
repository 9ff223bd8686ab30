"""Customer value, loyalty and behaviour.

Per-customer results aggregate with map-side partial sums, so a bulk buyer
with a large share of all orders still costs one pre-aggregated row per task.
"""

from __future__ import annotations

import dataclasses
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import micros_between
from basketry.functions.measures import (is_known, money, purchase_revenue, returned_units,
                                         rounded_quotient)
from basketry.operators.common import OrderData
from basketry.operators.ranking import global_position, running_share, tile_of
from basketry.operators.sales import order_revenue_pairs
from basketry.operators.sequences import previous_time

DAY_MICROS = 86_400_000_000
TIER_LABELS = ["Platinum", "Gold", "Silver", "Bronze"]


def customer_revenue(d: OrderData) -> DataFrame:
    """customer_id, revenue: exact purchase revenue of each known customer."""
    pairs = order_revenue_pairs(d, "customer_id").where(is_known(F.col("customer_id")))
    return pairs.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))


def top_customers(d: OrderData, n: int = 10) -> DataFrame:
    """The n known customers (with names) of highest purchase revenue, ranked from 1."""
    names = d.accounts.select("customer_id", "customer_name")
    # Every matching account row counts again, and each name is its own group.
    per_name = (customer_revenue(d).join(names, "customer_id")
                .groupBy("customer_id", "customer_name").agg(F.sum("revenue").alias("revenue")))
    top = (per_name.select("customer_id", "customer_name",
                           money(F.col("revenue")).alias("total_order_value"))
           .orderBy(F.desc_nulls_last("total_order_value"), "customer_id", "customer_name")
           .limit(n))
    # The window below only ever sees the n rows kept by the limit.
    w = Window.orderBy(F.desc_nulls_last("total_order_value"), "customer_id", "customer_name")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "customer_id", "customer_name", "total_order_value")


def never_delivered_customers(d: OrderData) -> DataFrame:
    """Known customers with orders, none of them with status exactly DELIVERED."""
    delivered = F.when(F.col("status") == "DELIVERED", 1).otherwise(0)
    return (d.orders.where(is_known(F.col("customer_id")))
            .groupBy("customer_id").agg(F.max(delivered).alias("delivered"))
            .where(F.col("delivered") == 0).select("customer_id"))


def gap_flags(d: OrderData, risk_days: int = 30) -> DataFrame:
    """customer_id, status_flag from the mean gap between consecutive order times.

    The non-null gaps of a customer telescope: their sum is last - first over
    the non-null times and their number is that count minus one, so the mean is
    an aggregate and needs no ordering.
    """
    known = d.orders.where(is_known(F.col("customer_id")))
    stats = known.groupBy("customer_id").agg(
        F.min("order_ts").alias("first"), F.max("order_ts").alias("last"),
        F.count("order_ts").alias("timed"))
    span = micros_between(F.col("first"), F.col("last"))
    # Decimals: a bulk buyer's number of orders times the limit exceeds a long.
    threshold = (F.lit(risk_days * DAY_MICROS).cast("decimal(19,0)")
                 * (F.col("timed") - 1).cast("decimal(18,0)"))
    at_risk = (F.col("timed") >= 2) & (span > threshold)
    return stats.select("customer_id",
                        F.when(at_risk, "At Risk").otherwise("Active").alias("status_flag"))


def order_gaps(d: OrderData, risk_days: int = 30) -> DataFrame:
    """Every order of a known customer with the time since that customer's previous order."""
    known = d.orders.where(is_known(F.col("customer_id"))).select(
        "order_id", "customer_id", F.col("order_ts").alias("order_date"))
    with_prev = previous_time(known, "customer_id", "order_date", "previous_order_date",
                              tiebreak=["order_id"], per_key=gap_flags(d, risk_days))
    gap = rounded_quotient(micros_between(F.col("previous_order_date"), F.col("order_date")),
                           F.lit(DAY_MICROS), 1)
    return with_prev.select(
        "order_id", "customer_id", "order_date", "previous_order_date",
        gap.alias("days_gap"), "status_flag")


def category_shift(d: OrderData) -> DataFrame:
    """Category of each known customer's first and most recent line, and whether they differ."""
    lines = d.lines.select("order_id", "item_id", "product_id").join(
        d.products.select("product_id", "category"), "product_id")
    # Within one order, time and order_id are fixed, so the order's first and
    # last lines are those of smallest and largest item_id.
    per_order = lines.groupBy("order_id").agg(
        F.min("item_id").alias("first_item"), F.min_by("category", "item_id").alias("first_cat"),
        F.max("item_id").alias("last_item"), F.max_by("category", "item_id").alias("last_cat"))
    known = d.orders.where(is_known(F.col("customer_id"))).select("order_id", "customer_id", "order_ts")
    joined = known.join(per_order, "order_id")
    per_customer = joined.groupBy("customer_id").agg(
        F.min_by("first_cat", F.struct("order_ts", "order_id", "first_item")).alias("first"),
        F.max_by("last_cat", F.struct("order_ts", "order_id", "last_item")).alias("last"))
    shift = F.when(F.col("first").isNotNull() & F.col("last").isNotNull()
                   & (F.col("first") != F.col("last")), "Yes").otherwise("No")
    return per_customer.select("customer_id", F.col("first").alias("first_purchased_category"),
                               F.col("last").alias("most_recent_purchased_category"),
                               shift.alias("category_shift"))


def cohort_retention(d: OrderData, months: int = 4) -> DataFrame:
    """Per registration month: cohort size and distinct customers ordering k months later."""
    accounts = d.accounts.where(F.col("registration_date").isNotNull()).select(
        "customer_id", "registration_date",
        F.date_format("registration_date", "yyyy-MM").alias("cohort_month"))
    sizes = accounts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per customer and order month before the join: a customer's
    # orders collapse map-side to a handful of months.
    order_months = (d.orders.where(F.col("order_ts").isNotNull() & is_known(F.col("customer_id")))
                    .select("customer_id", F.year("order_ts").alias("oy"), F.month("order_ts").alias("om"))
                    .distinct())
    joined = accounts.join(order_months, "customer_id")
    offset = (F.lit(12) * (F.col("oy") - F.year("registration_date"))
              + (F.col("om") - F.month("registration_date")))
    active = (joined.select("cohort_month", "customer_id", offset.alias("k"))
              .where((F.col("k") >= 0) & (F.col("k") < months)).distinct())
    counts = active.groupBy("cohort_month").agg(*[
        F.count_if(F.col("k") == k).alias(f"month_{k}_active") for k in range(months)])
    out = sizes.join(counts, "cohort_month", "left")
    return out.select("cohort_month", "cohort_size", *[
        F.coalesce(F.col(f"month_{k}_active"), F.lit(0)).cast("bigint").alias(f"month_{k}_active")
        for k in range(months)])


def value_quartiles(d: OrderData) -> DataFrame:
    """Four equal-count value tiers of known purchasing customers."""
    totals = customer_revenue(d).select("customer_id", F.col("revenue").alias("total_value"))
    ranked, n = global_position(totals, "total_value", ["customer_id"])
    tile = tile_of(F.col("position"), n, 4)
    label = F.element_at(F.array(*[F.lit(x) for x in TIER_LABELS]), tile)
    return ranked.select("customer_id", money(F.col("total_value")).alias("total_value"),
                         tile.alias("quartile"), label.alias("quartile_label"))


def revenue_concentration(d: OrderData) -> DataFrame:
    """Pareto curve: revenue, cumulative revenue and cumulative share of known customers."""
    totals = customer_revenue(d)
    curve = running_share(totals, "revenue")
    total = curve.agg(F.sum("revenue").alias("total"))
    out = curve.crossJoin(F.broadcast(total))  # one row
    share = rounded_quotient(F.col("cumulative") * F.lit(Decimal(100)), F.col("total"), 2)
    return out.select("customer_id", money(F.col("revenue")).alias("revenue"),
                      money(F.col("cumulative")).alias("cumulative_revenue"),
                      share.alias("cumulative_percent"))


def customer_profile(d: OrderData, risk_days: int = 30) -> DataFrame:
    """One summary row per known customer."""
    known = d.orders.where(is_known(F.col("customer_id")))
    base = known.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"))
    # One pass over the lines gives both per-order revenue (for the value
    # tiers) and returned units, so the line table is shuffled once.
    per_order = d.lines.groupBy("order_id").agg(
        F.sum(purchase_revenue()).alias("revenue"), F.sum(returned_units()).alias("returned"),
        F.count_if(F.col("quantity") > 0).alias("purchase_lines"))
    revenue = per_order.where(F.col("purchase_lines") > 0).select("order_id", "revenue")
    returns = (known.select("order_id", "customer_id").join(per_order, "order_id")
               .groupBy("customer_id").agg(F.sum("returned").alias("returned")))
    tiers = value_quartiles(dataclasses.replace(d, order_revenue=revenue)).select("customer_id", F.col("total_value").alias("lifetime_revenue"),
                                      "quartile_label")
    out = (base.join(tiers, "customer_id", "left")
           .join(gap_flags(d, risk_days), "customer_id", "left")
           .join(returns, "customer_id", "left"))
    return out.select("customer_id", "orders", "first_order_ts", "last_order_ts",
                      "lifetime_revenue", "quartile_label", "status_flag",
                      F.coalesce(F.col("returned"), F.lit(0)).cast("bigint").alias("returned_units"))
