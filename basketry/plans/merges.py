"""Incremental loads: merge batches of lines, upsert customers and order statuses.

Batches are identified by ids that sort in arrival order (zero-padded
numbers). Each batch is committed once (``sources.batch_log``), so replaying a
batch or restarting after a stop never doubles or loses rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import status_feed
from basketry.schemas import ACCOUNTS, LINE_COLUMNS, ORDER_LINES, SHOP_ORDERS, STATUS_UPDATES
from basketry.sources.batch_log import (commit_snapshot, compact, read_batches, read_snapshot,
                                        with_row_order, write_batch)


def batch_id(number: int) -> str:
    return f"{number:09d}"


def cut_in_batches(df: DataFrame, batches: int) -> list[DataFrame]:
    """Split a table into consecutive batches by stored row order (file, row).

    Each batch is a range of stored rows, selected as they are read. So later joins
    move the rows of one batch only, not the whole table once per batch.
    """
    ordered = with_row_order(df)
    counts = ordered.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per file
    files = sorted((r["_file"], r["n"]) for r in counts)
    starts = list(accumulate((n for _, n in files), initial=0))
    size = max(1, -(-starts[-1] // max(1, batches)))
    places = [(name, before) for (name, _), before in zip(files, starts)]
    offsets = F.broadcast(df.sparkSession.createDataFrame(places, "_file string, _before bigint"))

    def batch(low: int, high: int) -> DataFrame:
        inside = [place for place, end in zip(places, starts[1:]) if place[1] < high and end > low]
        if not inside:
            rows = ordered.where(F.lit(False))
        else:
            (first, skipped), (last, before_last) = inside[0], inside[-1]
            rows = ordered.where(F.col("_file").between(first, last)
                                 & ((F.col("_file") > first) | (F.col("_row") >= low - skipped))
                                 & ((F.col("_file") < last) | (F.col("_row") < high - before_last)))
        return rows.join(offsets, "_file").withColumn("_pos", F.col("_before") + F.col("_row")).drop("_before")

    return [batch(k * size, (k + 1) * size) for k in range(max(1, batches))]


# Lines ---------------------------------------------------------------------

def merge_line_batch(batch: DataFrame, number: int, shop_orders: DataFrame,
                     target_root: str, orphan_root: str) -> None:
    """Insert the batch's unseen item_ids into the line table; orphans go aside."""
    spark = batch.sparkSession
    lines = batch.select(*LINE_COLUMNS)
    order_ids = shop_orders.select("order_id")
    orphans = lines.join(order_ids, "order_id", "left_anti").select(*LINE_COLUMNS)
    valid = lines.join(order_ids, "order_id", "left_semi").dropDuplicates(["item_id"])
    seen = read_batches(spark, target_root, ORDER_LINES).select("item_id")
    fresh = valid.join(seen, "item_id", "left_anti").select(*LINE_COLUMNS)
    write_batch(orphans, orphan_root, batch_id(number))
    write_batch(fresh, target_root, batch_id(number))


def read_line_table(spark: SparkSession, target_root: str) -> DataFrame:
    return read_batches(spark, target_root, ORDER_LINES)


def incremental_line_merge(spark: SparkSession, order_lines: DataFrame, shop_orders: DataFrame,
                           out_root: str, batches: int = 4) -> DataFrame:
    """Merge the lines batch by batch into ``<out>/order_lines``; return the table."""
    target, orphans = f"{out_root}/order_lines", f"{out_root}/orphan_items"
    for number, batch in enumerate(cut_in_batches(order_lines, batches)):
        merge_line_batch(batch, number, shop_orders, target, orphans)
    return read_line_table(spark, target)


# Customers -----------------------------------------------------------------

_CUSTOMER_LOG = T.StructType(ACCOUNTS.fields + [
    T.StructField("_batch", T.StringType()), T.StructField("_pos", T.LongType())])


def upsert_customer_batch(batch: DataFrame, number: int, target_root: str) -> None:
    """Record each customer's last row of this batch (rows carry ``_pos``)."""
    cols = [f.name for f in ACCOUNTS.fields]
    last = batch.groupBy("customer_id").agg(
        F.max_by(F.struct(*cols), F.col("_pos")).alias("r"), F.max("_pos").alias("_pos"))
    rows = last.select(*[F.col(f"r.{c}").alias(c) for c in cols],
                       F.lit(batch_id(number)).alias("_batch"), "_pos")
    write_batch(rows, target_root, batch_id(number))


def _newest_customer_rows(log: DataFrame) -> DataFrame:
    """The log reduced to each customer's newest row (same schema)."""
    cols = [f.name for f in _CUSTOMER_LOG.fields]
    newest = log.groupBy("customer_id").agg(
        F.max_by(F.struct(*cols), F.struct("_batch", "_pos")).alias("r"))
    return newest.select("r.*")


def compact_customer_master(spark: SparkSession, target_root: str) -> str | None:
    """Fold the customer log into one row per customer; later batches add on top."""
    return compact(spark, target_root, _CUSTOMER_LOG, _newest_customer_rows)


def read_customer_master(spark: SparkSession, target_root: str) -> DataFrame:
    """One row per customer_id: the last-sent version across all batches."""
    cols = [f.name for f in ACCOUNTS.fields]
    log = read_batches(spark, target_root, _CUSTOMER_LOG)
    newest = log.groupBy("customer_id").agg(
        F.max_by(F.struct(*cols), F.struct("_batch", "_pos")).alias("r"))
    return newest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def customer_master_upsert(spark: SparkSession, accounts: DataFrame, out_root: str,
                           batches: int = 4) -> DataFrame:
    target = f"{out_root}/customers"
    for number, batch in enumerate(cut_in_batches(accounts, batches)):
        upsert_customer_batch(batch, number, target)
    return read_customer_master(spark, target)


# Order statuses ------------------------------------------------------------

_STATUS_CHANGES = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()), T.StructField("rank", T.IntegerType())])
_ORDER_TABLE = T.StructType(SHOP_ORDERS.fields + [T.StructField("status_source", T.StringType())])


def init_order_table(shop_orders: DataFrame, target_root: str) -> None:
    """Start the order table: one row per order_id, exported statuses."""
    commit_snapshot(shop_orders.dropDuplicates(["order_id"]).withColumn("status_source", F.lit("export")),
                    f"{target_root}/orders")


def apply_status_batch(spark: SparkSession, feed_batch: DataFrame, number: int,
                       target_root: str, reject_root: str) -> None:
    """Record each known order's newest change in one feed batch; reject unknown orders.

    A batch writes only its own changes, so its cost follows the batch, not
    the order table; ``update_order_table`` then brings them into the orders.
    Replaying a batch id is a no-op.
    """
    order_ids = read_snapshot(spark, f"{target_root}/orders", SHOP_ORDERS).select("order_id")
    feed = feed_batch.select(*[f.name for f in STATUS_UPDATES.fields])
    rejects = feed.join(order_ids, "order_id", "left_anti")
    known = feed.join(order_ids, "order_id", "left_semi")
    # The newest change is the same however often it was sent, so repeats need no step of their own.
    status = F.upper("status")
    newest = _newest_status_rows(known.select("order_id", status.alias("status"), "updated_at",
                                              status_feed.status_rank(status).alias("rank")))
    write_batch(rejects, reject_root, batch_id(number))
    write_batch(newest, f"{target_root}/status_changes", batch_id(number))


def _newest_status_rows(log: DataFrame) -> DataFrame:
    newest = log.groupBy("order_id").agg(F.max(F.struct("updated_at", "rank", "status")).alias("n"))
    return newest.select("order_id", "n.status", "n.updated_at", "n.rank")


def compact_status_changes(spark: SparkSession, target_root: str) -> str | None:
    """Fold the applied status changes into one newest change per order."""
    return compact(spark, f"{target_root}/status_changes", _STATUS_CHANGES, _newest_status_rows)


def update_order_table(spark: SparkSession, target_root: str) -> None:
    """Replace the statuses of the stored orders by the newest recorded changes, in one commit.

    The newest change is the one with the latest updated_at, then the furthest
    status. It is taken over all recorded batches, so late batches and repeated
    updates never bring an older status back. Readers see all new statuses or none.
    """
    orders = read_snapshot(spark, f"{target_root}/orders", _ORDER_TABLE)
    newest = _newest_status_rows(read_batches(spark, f"{target_root}/status_changes", _STATUS_CHANGES))
    changed = orders.join(newest.select("order_id", F.struct("status").alias("n")), "order_id", "left")
    commit_snapshot(changed.select(
        "order_id", "customer_id", "order_date",
        F.coalesce("n.status", "status").alias("status"), "region_code",
        F.when(F.col("n").isNotNull(), "feed").otherwise(F.col("status_source")).alias("status_source")),
        f"{target_root}/orders")


def read_order_table(spark: SparkSession, target_root: str) -> DataFrame:
    """The stored orders as of the last ``update_order_table``."""
    return read_snapshot(spark, f"{target_root}/orders", _ORDER_TABLE)


def order_status_upsert(spark: SparkSession, shop_orders: DataFrame, feed: DataFrame,
                        out_root: str, batches: int = 4) -> DataFrame:
    target, rejects = f"{out_root}/order_table", f"{out_root}/status_rejects"
    init_order_table(shop_orders, target)
    for number, batch in enumerate(cut_in_batches(feed, batches)):
        apply_status_batch(spark, batch, number, target, rejects)
    update_order_table(spark, target)
    return read_order_table(spark, target)
