"""Customers across web shop and stores: who buys where, and when they were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import micros_between
from basketry.operators.resent import names_somebody, orders_once, per_order_lines

DAY_MICROS = 86_400_000_000


def channel_customers(shop_orders: DataFrame, order_lines: DataFrame, store_purchases: DataFrame) -> DataFrame:
    """Orders, purchases and units of every named customer on the web and in the stores."""
    named = names_somebody(F.col("customer_id"))
    orders = orders_once(shop_orders).where(named).select("order_id", "customer_id")
    web = (orders.join(per_order_lines(order_lines).select("order_id", "units"), "order_id", "left")
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("web_orders"), F.sum("units").alias("web_units")))
    store = (store_purchases.dropDuplicates(["purchase_id"]).where(named).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("store_purchases"), F.sum("quantity").alias("store_units")))
    channel = (F.when(F.col("store_purchases").isNull(), "web").when(F.col("web_orders").isNull(), "store")
               .otherwise("both"))
    return web.join(store, "customer_id", "full").select("customer_id", channel.alias("channel"), *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("web_orders", "web_units", "store_purchases", "store_units")])


def customer_activity_periods(shop_orders: DataFrame, store_purchases: DataFrame, gap_days: int = 30) -> DataFrame:
    """Stretches of activity per customer that no silence longer than ``gap_days`` interrupts.

    Activities of one day always belong together (the gap is a day or more), so
    each customer is first reduced to a row per active day. A customer with a
    large share of all orders then weighs no more than any other.
    """
    web = orders_once(shop_orders).where("order_ts IS NOT NULL").select(
        "customer_id", F.col("order_ts").alias("at"), F.lit(1).alias("web"), F.lit(0).alias("store"))
    store = store_purchases.dropDuplicates(["purchase_id"]).select(
        "customer_id", F.col("purchased_at").alias("at"), F.lit(0).alias("web"), F.lit(1).alias("store"))
    days = (web.unionByName(store).where(names_somebody(F.col("customer_id")))
            .groupBy("customer_id", F.to_date("at").alias("day"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"),
                 F.sum("web").alias("web"), F.sum("store").alias("store")))
    in_time = Window.partitionBy("customer_id").orderBy("day")
    silence = micros_between(F.lag("last").over(in_time), F.col("first"))
    opens = F.when(silence <= gap_days * DAY_MICROS, 0).otherwise(1)
    periods = (days.withColumn("opens", opens).withColumn("period", F.sum("opens").over(in_time).cast("int"))
               .groupBy("customer_id", "period")
               .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                    F.sum("web").alias("web_orders"), F.sum("store").alias("store_purchases")))
    before = F.lag("ended_at").over(Window.partitionBy("customer_id").orderBy("period"))
    return periods.withColumn("silent_days", micros_between(before, F.col("started_at")) / F.lit(float(DAY_MICROS)))
