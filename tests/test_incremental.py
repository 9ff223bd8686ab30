"""Merges and upserts: any cut into batches, and replays, give the same table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning, status_feed
from basketry.plans import merges
from basketry.schemas import ORDER_LINES, STATUS_UPDATES
from basketry.sources.raw import read_table

from oracle import canonical


def test_line_merge_is_batch_invariant_and_replay_safe(spark, odd, scratch):
    lines, orders = read_table(spark, odd, "order_lines"), read_table(spark, odd, "shop_orders")
    expected = canonical(cleaning.drop_orphan_lines(lines, orders).dropDuplicates(["item_id"]).collect())
    for batches in (1, 3, 7):
        out = os.path.join(scratch, f"cut-{batches}")
        got = merges.incremental_line_merge(spark, lines, orders, out, batches)
        assert canonical(got.collect()) == expected
    # Replaying batch 0 after everything was applied changes nothing.
    first = merges.cut_in_batches(lines, 3)[0]
    out = os.path.join(scratch, "cut-3")
    merges.merge_line_batch(first, 0, orders, f"{out}/order_lines", f"{out}/orphan_items")
    assert canonical(merges.read_line_table(spark, f"{out}/order_lines").collect()) == expected
    orphans = spark.read.parquet(f"{out}/orphan_items/data").count()
    assert orphans == cleaning.orphan_order_lines(lines, orders).count()


@pytest.mark.parametrize("schema", [ORDER_LINES, STATUS_UPDATES])
def test_a_batch_is_selected_before_it_is_joined(spark, scratch, schema):
    ids = F.concat(F.lit("order "), F.col("id"))
    spark.range(0, 100, 1, 3).select(*[(ids if f.name == "order_id" else F.lit(None)).cast(f.dataType).alias(f.name)
                                       for f in schema.fields]).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    cut = merges.cut_in_batches(rows, 3)
    assert canonical([r for b in cut for r in b.select(*rows.columns).collect()]) == canonical(rows.collect())
    known = cut[1].join(rows.select("order_id"), "order_id", "left_semi")
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("LeftSemi"):].splitlines()
    assert any("Filter" in step and "row_index" in step for step in below)


def test_customer_upsert_keeps_last_sent_version(spark, odd, scratch):
    accounts = read_table(spark, odd, "accounts")
    ordered = accounts.select("*", F.col("_metadata.row_index").alias("_pos"))
    last = ordered.groupBy("customer_id").agg(F.max_by(F.struct(*accounts.columns), "_pos").alias("r"))
    expected = canonical(last.select("r.*").collect())
    for batches in (1, 5):
        got = merges.customer_master_upsert(spark, accounts, os.path.join(scratch, f"c{batches}"), batches)
        assert canonical(got.collect()) == expected


def test_status_upsert_any_batches(spark, odd, scratch):
    orders, feed = read_table(spark, odd, "shop_orders"), read_table(spark, odd, "status_updates")
    one = merges.order_status_upsert(spark, orders, feed, os.path.join(scratch, "a"), 1)
    many = merges.order_status_upsert(spark, orders, feed, os.path.join(scratch, "b"), 6)
    assert canonical(one.collect()) == canonical(many.collect())
    current = {r.order_id: r.status for r in status_feed.current_order_status(feed).collect()}
    for r in many.collect():
        if r.order_id in current:
            assert (r.status, r.status_source) == (current[r.order_id], "feed")
        else:
            assert r.status_source == "export"
    # The stored orders themselves hold the new statuses; the same feed again changes nothing.
    table = os.path.join(scratch, "b", "order_table")
    for number, batch in enumerate(merges.cut_in_batches(feed, 6)):
        merges.apply_status_batch(spark, batch, number, table, os.path.join(scratch, "b", "status_rejects"))
    merges.update_order_table(spark, table)
    newest = max(os.listdir(os.path.join(table, "orders", "data")))
    stored = spark.read.parquet(os.path.join(table, "orders", "data", newest))
    assert canonical(stored.collect()) == canonical(one.collect())


def test_compaction_keeps_the_same_tables(spark, odd, scratch):
    accounts = read_table(spark, odd, "accounts")
    parts = merges.cut_in_batches(accounts, 6)
    target = os.path.join(scratch, "customers")
    for number, batch in enumerate(parts[:3]):
        merges.upsert_customer_batch(batch, number, target)
    merges.compact_customer_master(spark, target)
    assert merges.compact_customer_master(spark, target) == merges.batch_id(2)  # nothing new: no-op
    for number, batch in enumerate(parts[3:], start=3):
        merges.upsert_customer_batch(batch, number, target)
    merges.upsert_customer_batch(parts[1], 1, target)  # a replay after compaction changes nothing
    expected = merges.customer_master_upsert(spark, accounts, os.path.join(scratch, "plain"), 6)
    assert canonical(merges.read_customer_master(spark, target).collect()) == canonical(expected.collect())

    orders, feed = read_table(spark, odd, "shop_orders"), read_table(spark, odd, "status_updates")
    table = os.path.join(scratch, "orders")
    merges.init_order_table(orders, table)
    for number, batch in enumerate(merges.cut_in_batches(feed, 4)):
        merges.apply_status_batch(spark, batch, number, table, os.path.join(scratch, "rejects"))
        if number == 1:
            merges.compact_status_changes(spark, table)
            merges.update_order_table(spark, table)
    merges.update_order_table(spark, table)
    plain = merges.order_status_upsert(spark, orders, feed, os.path.join(scratch, "plain-orders"), 4)
    assert canonical(merges.read_order_table(spark, table).collect()) == canonical(plain.collect())
