"""How many orders were waiting at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.status_feed import status_rank

WAITING = ["PLACED", "SHIPPED"]


def daily_order_backlog(feed: DataFrame, shop_orders: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Orders per day, region and status (PLACED or SHIPPED) at the day's end.

    A status holds from the day of its change until the day of the next one. Each
    such stretch adds one order on its first day and takes it off on its last;
    running sums over these changes give the counts. There is never a row per
    order and day.
    """
    upper = F.upper("status")
    newest = F.max(F.struct("updated_at", status_rank(upper).alias("rank"), upper.alias("status")))
    ends = (feed.groupBy("order_id", F.to_date("updated_at").alias("day")).agg(newest.alias("n"))
            .select("order_id", "day", "n.status"))
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    stretches = ends.select("order_id", "status", "day", until.alias("until")).where(F.col("status").isin(WAITING))
    regions = shop_orders.groupBy("order_id").agg(F.max("region_code").alias("region_code"))
    moves = F.array(F.struct(F.col("day"), F.lit(1).alias("change")),
                    F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))
    changes = (stretches.join(regions, "order_id", "left")
               .select("region_code", "status", F.explode(moves).alias("m"))
               .where("m.day IS NOT NULL")
               .groupBy("region_code", "status", F.col("m.day").alias("day"))
               .agg(F.sum("m.change").alias("change")))
    by_day = Window.partitionBy("region_code", "status").orderBy("day")
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    counts = changes.select("region_code", "status", F.sum("change").over(by_day).alias("orders"),
                            F.greatest("day", first).alias("start"),
                            F.least(F.date_sub(F.lead("day").over(by_day), 1), last).alias("end"))
    return (counts.where("orders > 0 AND start <= end")
            .select(F.explode(F.sequence("start", "end")).alias("day"), "region_code", "status", "orders"))
