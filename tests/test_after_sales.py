"""Return requests, statuses at a moment, and order documents."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from basketry.operators.as_of import newest_at
from basketry.plans import queries, settlement
from basketry.sources.raw import read_table

START = dt.datetime(2025, 1, 1)


def test_newest_change_at_a_moment_equals_a_plain_lookup(spark):
    draw = random.Random(4)

    def moment():
        # Few distinct times, so that points and changes often coincide.
        return START + dt.timedelta(hours=6 * draw.randrange(40))

    keys = ["busy"] * 6 + ["a", "b", None]
    points = [(draw.choice(keys), moment(), i) for i in range(400)]
    changes = [(draw.choice(keys[:-1]), moment(), draw.randrange(5)) for _ in range(60)]
    left = spark.createDataFrame(points, "k string, at timestamp_ntz, id int")
    right = spark.createDataFrame(changes, "k string, at timestamp_ntz, rank int").select(
        "k", "at", F.struct("at", "rank").alias("newest"))
    got = {r.id: r.newest and tuple(r.newest) for r in newest_at(left, right, "k", "at", "newest").collect()}
    assert got == {i: max(((t, rank) for key, t, rank in changes if key == k and t <= at), default=None)
                   for k, at, i in points}


def test_settlement_writes_refunds_and_rejects(spark, odd, scratch):
    tables = [read_table(spark, odd, n) for n in ("return_requests", "order_lines", "status_updates")]
    settled = settlement.return_request_settlement(spark, *tables, scratch).collect()
    refunds = spark.read.parquet(f"{scratch}/refunds/data").collect()
    rejects = spark.read.parquet(f"{scratch}/rejects/data").collect()
    assert {r.request_id for r in refunds} == {r.request_id for r in settled if r.decision == "accepted"}
    assert {(r.request_id, r.decision) for r in rejects} == {
        (r.request_id, r.decision) for r in settled if r.decision != "accepted"}
    assert len(refunds) + len(rejects) == len(settled) == tables[0].select("request_id").distinct().count()


def test_order_documents_hold_every_row_once(spark, odd):
    documents = queries.order_documents(spark, odd).collect()
    rows = {n: read_table(spark, odd, n).distinct().collect() for n in (
        "shop_orders", "order_lines", "status_updates", "return_requests")}
    ids = {r.order_id for r in rows["shop_orders"]}
    assert sorted(d.order_id for d in documents) == sorted(ids)
    lines = {r.item_id: r for r in rows["order_lines"] if r.order_id in ids}
    items, history, requests = defaultdict(list), defaultdict(set), defaultdict(list)
    for item in sorted(lines):
        items[lines[item].order_id].append(item)
    for r in rows["status_updates"]:
        history[r.order_id].add((r.updated_at, r.status.upper()))
    for request, item in sorted({r.request_id: r.item_id for r in rows["return_requests"]}.items()):
        if item in lines:
            requests[lines[item].order_id].append(request)
    for d in documents:
        assert [x.item_id for x in d.lines] == items[d.order_id]
        assert all((x.quantity, x.unit_price) == (lines[x.item_id].quantity, lines[x.item_id].unit_price) for x in d.lines)
        assert [(x.updated_at, x.status) for x in d.status_history] == sorted(history[d.order_id])
        assert [x.request_id for x in d.return_requests] == requests[d.order_id]
