"""Revenue over time: the monthly close and the moving four-week comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import money, percent_change
from basketry.operators.resent import orders_once, per_order_lines


def monthly_net_revenue(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Gross purchase revenue per order month, what cancellations and returns take off, and the rest.

    Lines returned within a cancelled or returned order are not taken off again.
    """
    sums = per_order_lines(order_lines).join(orders_once(shop_orders), "order_id")
    status = F.coalesce("status", F.lit(""))
    parts = sums.groupBy(F.date_format("order_ts", "yyyy-MM").alias("order_month")).agg(
        F.sum("bought").alias("gross"),
        F.sum(F.when(status == "CANCELLED", F.col("bought")).otherwise(0)).alias("cancelled"),
        F.sum(F.when(status == "RETURNED", F.col("bought")).otherwise(0)).alias("returned_orders"),
        F.sum(F.when(~status.isin("CANCELLED", "RETURNED"), F.col("returned")).otherwise(0)).alias("returned_lines"))
    net = F.col("gross") - F.col("cancelled") - F.col("returned_orders") - F.col("returned_lines")
    return parts.select("order_month", money(F.col("gross")).alias("gross_revenue"),
                        money(F.col("cancelled")).alias("cancelled_revenue"),
                        money(F.col("returned_orders")).alias("returned_order_revenue"),
                        money(F.col("returned_lines")).alias("returned_line_value"),
                        money(net).alias("net_revenue"))


def regional_revenue_trend(shop_orders: DataFrame, order_lines: DataFrame, first_day: str, last_day: str,
                           days: int = 28) -> DataFrame:
    """Revenue of the last ``days`` days per region and day, against as many days before.

    Sales are summed per region and day first; the moving sums run over that
    small table, on calendar days, so days without sales count as such.
    """
    sales = per_order_lines(order_lines).where("purchase_lines > 0").join(
        orders_once(shop_orders).where("order_ts IS NOT NULL"), "order_id")
    daily = sales.groupBy("region_code", F.to_date("order_ts").alias("day")).agg(F.sum("bought").alias("sold"))
    calendar = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    wanted = daily.select("region_code").distinct().select(
        "region_code", F.explode(calendar).alias("day"), F.lit(0).cast("decimal(38,6)").alias("sold"))
    number = F.unix_date("day")
    past = Window.partitionBy("region_code").orderBy(number)
    filled = daily.unionByName(wanted).groupBy("region_code", "day").agg(F.sum("sold").alias("sold"))
    moving = filled.select("region_code", "day",
                           F.sum("sold").over(past.rangeBetween(1 - days, 0)).alias("now"),
                           F.coalesce(F.sum("sold").over(past.rangeBetween(1 - 2 * days, -days)),
                                      F.lit(0)).alias("before"))
    return moving.where(F.col("day").between(first_day, last_day)).select(
        "region_code", "day", money(F.col("now")).alias("revenue"), money(F.col("before")).alias("previous_revenue"),
        percent_change(F.col("now"), F.col("before")).alias("change_percent"))
