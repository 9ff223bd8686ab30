"""Period reports: KPIs for a date range, the previous range, and top products.

Both periods of a comparison come from one scan: rows are tagged with the
period they fall in and aggregated together.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import line_revenue, money, percent_change
from basketry.operators.common import OrderData

def _zero():
    return F.lit(Decimal(0))


def previous_period(start: str, end: str) -> tuple[str, str]:
    """The range of equal length just before [start, end]; rejects start > end."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if s > e:
        raise ValueError(f"start date {start} is after end date {end}")
    days = (e - s).days + 1
    return (s - dt.timedelta(days=days)).isoformat(), (e - dt.timedelta(days=days)).isoformat()


def _purchase_pairs(d: OrderData, first: str, last: str) -> DataFrame:
    """(order row, purchase line) pairs whose order day lies in [first, last]."""
    day = F.to_date("order_ts")
    orders = d.orders.where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date"))) \
        .select("order_id", "customer_id", day.alias("order_day"))
    lines = d.lines.where(F.col("quantity") > 0).select(
        "order_id", "product_id", "quantity", line_revenue().alias("revenue"))
    return orders.join(lines, "order_id")


def _kpis(pairs: DataFrame, *groups: str) -> DataFrame:
    # Collapse to one row per order first, so the distinct counts below run
    # over orders rather than lines.
    per_order = pairs.groupBy(*groups, "order_id", "customer_id").agg(F.sum("revenue").alias("revenue"))
    return per_order.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("revenue"), _zero()).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"))


def period_kpis(d: OrderData, start: str = "2025-06-01", end: str = "2025-06-30") -> DataFrame:
    """Distinct orders, purchase revenue and distinct customers, both end days included."""
    k = _kpis(_purchase_pairs(d, start, end))
    return k.select("total_orders", money(F.col("total_revenue")).alias("total_revenue"),
                    "unique_customers")


def top_products(d: OrderData, start: str = "2025-06-01", end: str = "2025-06-30",
                 n: int = 3) -> DataFrame:
    """The n most purchased normalized product names by units in the range."""
    pairs = _purchase_pairs(d, start, end)
    per_product = pairs.groupBy("product_id").agg(F.sum("quantity").alias("qty"))
    named = per_product.join(d.products.select("product_id", "product_name"), "product_id")
    top = (named.groupBy("product_name").agg(F.sum("qty").cast("bigint").alias("total_qty"))
           .orderBy(F.desc("total_qty"), "product_name").limit(n))
    w = Window.orderBy(F.desc("total_qty"), "product_name")  # at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_name", "total_qty")


def _both_periods(d: OrderData, start: str, end: str) -> DataFrame:
    prev_start, prev_end = previous_period(start, end)
    pairs = _purchase_pairs(d, prev_start, end).withColumn(
        "period", F.when(F.col("order_day") >= F.lit(start).cast("date"), "current").otherwise("previous"))
    k = _kpis(pairs, "period")

    def pick(col: str, period: str):
        empty = _zero() if col == "total_revenue" else F.lit(0)
        return F.coalesce(F.max(F.when(F.col("period") == period, F.col(col))), empty)

    return k.agg(*[pick(c, p).alias(f"{p}_{c}") for p in ("current", "previous")
                   for c in ("total_orders", "total_revenue", "unique_customers")])


def period_comparison(d: OrderData, start: str = "2025-06-01", end: str = "2025-06-30",
                      report_type: str = "monthly") -> DataFrame:
    """KPIs of [start, end] against the preceding range of equal length."""
    prev_start, prev_end = previous_period(start, end)
    k = _both_periods(d, start, end)
    c = F.col
    return k.select(
        F.lit(report_type.upper()).alias("report_label"),
        F.lit(start).cast("date").alias("start_date"), F.lit(end).cast("date").alias("end_date"),
        F.lit(prev_start).cast("date").alias("prev_start_date"),
        F.lit(prev_end).cast("date").alias("prev_end_date"),
        c("current_total_orders").cast("bigint").alias("current_orders"),
        c("previous_total_orders").cast("bigint").alias("previous_orders"),
        percent_change(c("current_total_orders"), c("previous_total_orders")).alias("orders_change_percent"),
        money(c("current_total_revenue")).alias("current_revenue"),
        money(c("previous_total_revenue")).alias("previous_revenue"),
        percent_change(c("current_total_revenue"), c("previous_total_revenue")).alias("revenue_change_percent"),
        c("current_unique_customers").cast("bigint").alias("current_customers"),
        c("previous_unique_customers").cast("bigint").alias("previous_customers"),
        percent_change(c("current_unique_customers"), c("previous_unique_customers"))
        .alias("customers_change_percent"))


def executive_period_report(d: OrderData, start: str = "2025-06-01", end: str = "2025-06-30",
                            report_type: str = "monthly") -> DataFrame:
    """The three KPIs with previous values and changes, plus the top three products."""
    k = _both_periods(d, start, end)
    label = F.lit(report_type.upper())
    kpi_rows = []
    for name in ("total_orders", "total_revenue", "unique_customers"):
        cur, prev = F.col(f"current_{name}"), F.col(f"previous_{name}")
        if name == "total_revenue":
            cur_shown, prev_shown = money(cur).cast("double"), money(prev).cast("double")
        else:
            cur_shown, prev_shown = cur.cast("double"), prev.cast("double")
        kpi_rows.append(k.select(
            F.lit("kpi").alias("kind"), F.lit(None).cast("int").alias("rank"), F.lit(name).alias("label"),
            cur_shown.alias("current_value"), prev_shown.alias("previous_value"),
            percent_change(cur, prev).alias("change_percent"), label.alias("report_label")))
    products = top_products(d, start, end, 3).select(
        F.lit("top_product").alias("kind"), "rank", F.col("product_name").alias("label"),
        F.col("total_qty").cast("double").alias("current_value"),
        F.lit(None).cast("double").alias("previous_value"),
        F.lit(None).cast("double").alias("change_percent"), label.alias("report_label"))
    out = kpi_rows[0]
    for part in kpi_rows[1:] + [products]:
        out = out.unionByName(part)
    return out


def monthly_kpi_trend(d: OrderData) -> DataFrame:
    """Period KPIs of every month with purchases, against the month before."""
    lines = d.lines.where(F.col("quantity") > 0).groupBy("order_id").agg(
        F.sum(line_revenue()).alias("revenue"))
    orders = d.orders.where(F.col("order_ts").isNotNull()).select(
        "order_id", "customer_id", F.trunc(F.to_date("order_ts"), "MM").alias("month_start"))
    monthly = _kpis(orders.join(lines, "order_id"), "month_start")
    prev = monthly.select(F.add_months("month_start", 1).alias("month_start"),
                          F.col("total_orders").alias("p_orders"),
                          F.col("total_revenue").alias("p_revenue"),
                          F.col("unique_customers").alias("p_customers"))
    j = monthly.join(prev, "month_start", "left")
    p_orders = F.coalesce(F.col("p_orders"), F.lit(0)).cast("bigint")
    p_rev = F.coalesce(F.col("p_revenue"), _zero())
    p_cust = F.coalesce(F.col("p_customers"), F.lit(0)).cast("bigint")
    return j.select(
        F.date_format("month_start", "yyyy-MM").alias("month"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        money(F.col("total_revenue")).alias("total_revenue"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        p_orders.alias("previous_orders"), money(p_rev).alias("previous_revenue"),
        p_cust.alias("previous_customers"),
        percent_change(F.col("total_orders"), p_orders).alias("orders_change_percent"),
        percent_change(F.col("total_revenue"), p_rev).alias("revenue_change_percent"),
        percent_change(F.col("unique_customers"), p_cust).alias("customers_change_percent"))
