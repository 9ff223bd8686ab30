"""One nested document per order, for customer service and search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import order_timestamp
from basketry.functions.measures import customer_key
from basketry.functions.text import normalize_name
from basketry.operators.status_feed import distinct_changes


def order_documents(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, feed: DataFrame,
                    return_requests: DataFrame) -> DataFrame:
    """Every order with its lines, status history and return requests as sorted lists.

    Rows that belong to no order are dropped before anything is gathered: a key
    that names no order may stand on very many lines.
    """
    orders = shop_orders.dropDuplicates(["order_id"])
    ids = orders.select("order_id")
    once = order_lines.dropDuplicates(["item_id"]).join(ids, "order_id", "left_semi")
    names = products.select("product_id", normalize_name(F.col("product_name")).alias("product_name"))
    line = F.struct("item_id", "product_id", "product_name", "quantity", "unit_price", "discount_percent")
    lines = (once.join(names, "product_id", "left").groupBy("order_id")
             .agg(F.sort_array(F.collect_list(line)).alias("lines")))
    change = F.struct("updated_at", "status")
    history = (distinct_changes(feed).join(ids, "order_id", "left_semi").groupBy("order_id")
               .agg(F.sort_array(F.collect_list(change)).alias("changes"))
               .select("order_id", F.transform("changes", lambda c: F.struct(
                   c["status"].alias("status"), c["updated_at"].alias("updated_at"))).alias("status_history")))
    request = F.struct("request_id", "item_id", "requested_at", "reason")
    requests = (return_requests.dropDuplicates(["request_id"]).join(once.select("item_id", "order_id"), "item_id")
                .groupBy("order_id").agg(F.sort_array(F.collect_list(request)).alias("return_requests")))
    whole = orders.join(lines, "order_id", "left").join(history, "order_id", "left").join(requests, "order_id", "left")

    def filled(name: str):
        return F.coalesce(name, F.array().cast(whole.schema[name].dataType)).alias(name)

    return whole.select("order_id", customer_key(F.col("customer_id")).alias("customer_id"),
                        order_timestamp(F.col("order_date")).alias("order_ts"), "status", "region_code",
                        filled("lines"), filled("status_history"), filled("return_requests"))
