"""The order status change feed: current status, funnel, lead times, lateness.

A change is identified by (order_id, upper-cased status, updated_at); repeated
deliveries of one change collapse. Arrival order and received_at never decide
which change is current, so a late-arriving old change cannot win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import micros_between

# Status order used to break ties between changes with equal updated_at.
STATUS_ORDER = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"]


def status_rank(status: Column) -> Column:
    """Position of a status in STATUS_ORDER (1-based); 0 for anything else."""
    position = F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), status)
    return F.coalesce(position, F.lit(0)).cast("int")


def distinct_changes(feed: DataFrame) -> DataFrame:
    """order_id, status (upper case), updated_at: each change once."""
    return feed.select("order_id", F.upper("status").alias("status"), "updated_at").distinct()


def latest_changes(changes: DataFrame) -> DataFrame:
    """order_id, status, updated_at of the newest change, and the number of changes."""
    newest = F.max(F.struct("updated_at", status_rank(F.col("status")).alias("rank"), "status"))
    return (changes.groupBy("order_id")
            .agg(newest.alias("n"), F.count(F.lit(1)).alias("changes"))
            .select("order_id", F.col("n.status").alias("status"),
                    F.col("n.updated_at").alias("updated_at"), "changes"))


def current_order_status(feed: DataFrame) -> DataFrame:
    """The latest status of each order in the feed, with its number of distinct changes."""
    # Both aggregations group by order_id first, so one shuffle on order_id
    # serves the de-duplication and the per-order reduction.
    return latest_changes(distinct_changes(feed.repartition("order_id")))


def status_funnel(feed: DataFrame) -> DataFrame:
    """Distinct orders that ever reached each (upper-cased) status."""
    reached = feed.select(F.upper("status").alias("status"), "order_id").distinct()
    return reached.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def delivery_lead_time(feed: DataFrame) -> DataFrame:
    """Hours from the first PLACED to the first DELIVERED change of each order."""
    status = F.upper("status")
    per_order = feed.groupBy("order_id").agg(
        F.min(F.when(status == "PLACED", F.col("updated_at"))).alias("placed_at"),
        F.min(F.when(status == "DELIVERED", F.col("updated_at"))).alias("delivered_at"))
    done = per_order.where(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull())
    hours = micros_between(F.col("placed_at"), F.col("delivered_at")).cast("double") / F.lit(3.6e9)
    return done.select("order_id", "placed_at", "delivered_at", hours.alias("lead_hours"))


def late_status_updates(feed: DataFrame, lateness_hours: float = 2) -> DataFrame:
    """Feed rows received strictly more than ``lateness_hours`` after they happened."""
    delay = micros_between(F.col("updated_at"), F.col("received_at"))
    limit = int(lateness_hours * 3_600_000_000)
    return (feed.where(delay > F.lit(limit))
            .select("order_id", "status", "updated_at", "received_at",
                    (delay.cast("double") / F.lit(6e7)).alias("delay_minutes")))


def status_mismatch(shop_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Orders whose exported status differs from the feed's latest (case ignored)."""
    exported = shop_orders.select("order_id", F.col("status").alias("export_status")).distinct()
    current = current_order_status(feed).select("order_id", F.col("status").alias("feed_status"))
    joined = exported.join(current, "order_id")
    differs = F.col("export_status").isNull() | (F.upper("export_status") != F.col("feed_status"))
    return joined.where(differs).select("order_id", "export_status", "feed_status")


def apply_status_feed(shop_orders: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(order table with feed statuses applied, feed rows naming unknown orders).

    The order table keeps one row per distinct order_id; orders with feed rows
    take the feed's current status (status_source 'feed'), others keep their
    exported status ('export'). Applying the same feed again changes nothing,
    and any split of the feed into batches gives the same table, because the
    current status depends only on the set of changes.
    """
    orders = shop_orders.dropDuplicates(["order_id"])
    current = current_order_status(feed).select("order_id", F.col("status").alias("feed_status"))
    merged = orders.join(current, "order_id", "left").select(
        "order_id", "customer_id", "order_date",
        F.coalesce(F.col("feed_status"), F.col("status")).alias("status"), "region_code",
        F.when(F.col("feed_status").isNotNull(), "feed").otherwise("export").alias("status_source"))
    rejects = feed.join(shop_orders.select("order_id"), "order_id", "left_anti")
    return merged, rejects


def status_transition_times(feed: DataFrame) -> DataFrame:
    """Hours from first PLACED to first SHIPPED and from first SHIPPED to first DELIVERED.

    One row per order with at least one of the two transitions; a missing
    step leaves its duration null. Status is compared case-insensitively and
    repeated deliveries of a change do not matter.
    """
    status = F.upper("status")

    def first(name: str) -> Column:
        return F.min(F.when(status == name, F.col("updated_at"))).alias(name.lower() + "_at")

    per_order = feed.groupBy("order_id").agg(first("PLACED"), first("SHIPPED"), first("DELIVERED"))

    def hours(start: str, end: str) -> Column:
        return micros_between(F.col(start), F.col(end)).cast("double") / F.lit(3.6e9)

    out = per_order.select("order_id", "placed_at", "shipped_at", "delivered_at",
                           hours("placed_at", "shipped_at").alias("hours_to_ship"),
                           hours("shipped_at", "delivered_at").alias("hours_to_deliver"))
    return out.where(F.col("hours_to_ship").isNotNull() | F.col("hours_to_deliver").isNotNull())
