"""Settling requests to send purchased lines back."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import line_revenue, money
from basketry.operators.as_of import newest_at
from basketry.operators.status_feed import distinct_changes, status_rank


def settled_requests(return_requests: DataFrame, order_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Every request with the order's status when the customer asked, a decision and a refund.

    'unknown_line': no purchase line has the item; 'not_delivered': the order was
    not DELIVERED then; of the others, the first for a line is 'accepted' and
    refunded, later ones are 'repeated'.
    """
    requests = return_requests.dropDuplicates(["request_id"]).select("request_id", "item_id", "requested_at")
    bought = order_lines.where("quantity > 0").dropDuplicates(["item_id"]).select(
        "item_id", "order_id", money(line_revenue()).alias("value"), F.lit(True).alias("found"))
    asked = requests.join(bought, "item_id", "left").withColumnRenamed("requested_at", "at")
    # Requests without an order have no status; they skip the lookup.
    placed_orders = asked.where("order_id IS NOT NULL")
    # Most orders have no request: their changes are left out before the rest are sorted by time.
    changes = distinct_changes(feed.join(placed_orders.select("order_id"), "order_id", "left_semi")).select(
        "order_id", F.col("updated_at").alias("at"), F.struct(
            "updated_at", status_rank(F.col("status")).alias("rank"), "status").alias("newest"))
    known = newest_at(placed_orders, changes, "order_id", "at", "newest")
    unknown = asked.where("order_id IS NULL").withColumn("newest", F.lit(None).cast(known.schema["newest"].dataType))
    placed = known.unionByName(unknown).withColumn("status_at_request", F.col("newest.status"))
    delivered = F.coalesce(F.col("found") & (F.col("status_at_request") == "DELIVERED"), F.lit(False))
    first = F.min(F.when(F.col("delivered"), F.struct("at", "request_id"))).over(Window.partitionBy("item_id"))
    judged = placed.withColumn("delivered", delivered).withColumn("first", first)
    decision = (F.when(F.col("found").isNull(), "unknown_line").when(~F.col("delivered"), "not_delivered")
                .when(F.col("first.request_id") == F.col("request_id"), "accepted").otherwise("repeated"))
    return judged.withColumn("decision", decision).select(
        "request_id", "item_id", "order_id", F.col("at").alias("requested_at"), "status_at_request", "decision",
        F.when(F.col("decision") == "accepted", F.col("value")).otherwise(money(F.lit(Decimal(0)))).alias("refund"))
