"""Products bought together: huge baskets and keys that name no order."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.operators import approximate, bundles, products
from basketry.operators.common import OrderData
from basketry.schemas import ORDER_LINES, SHOP_ORDERS


def order_data(spark, baskets, orders):
    lines = [(f"{o}-{i}", o, p, 1, Decimal(1), Decimal(0)) for o, basket in baskets.items() for i, p in enumerate(basket)]
    made = spark.createDataFrame([(o, None, None, None, None) for o in orders], SHOP_ORDERS)
    return OrderData(made, spark.createDataFrame(lines, ORDER_LINES), None, None)


def test_pairs_of_split_baskets_equal_plain_counting(spark):
    baskets = {"big": [f"P{i % 37}" for i in range(90)], "small": ["P1", "P2", "P2"], "one": ["P3"],
               "lost": ["P1", "P2"], None: ["P1", "P2"]}
    d = order_data(spark, baskets, ["big", "big", "small", "one"])
    expected = Counter(tuple(sorted(pair)) for o in ("big", "small", "one")
                       for pair in combinations(baskets[o], 2) if pair[0] != pair[1])
    for largest in (1, 5, 1000):
        got = products.pair_counts(products.basket_counts(d), largest).collect()
        assert {(r.product_a, r.product_b): r.times for r in got} == expected


def test_one_huge_basket_is_shared_out(spark):
    d = order_data(spark, {"big": [f"P{i}" for i in range(400)]}, ["big"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = (products.basket_pairs(products.basket_counts(d), 50)
                 .groupBy(F.spark_partition_id().alias("task")).count().collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r["count"] for r in tasks) == 400 * 399 // 2
    assert len(tasks) >= 4 and max(r["count"] for r in tasks) < 400 * 399 // 4


@pytest.mark.parametrize("pairs_of", [
    products.product_pairs, approximate.approx_frequent_pairs, bundles.product_bundle_groups])
def test_pairs_of_more_lines_are_formed_by_more_tasks(spark, monkeypatch, pairs_of):
    d = order_data(spark, {f"order {i}": ["P1", "P2", "P3"] for i in range(100)}, [f"order {i}" for i in range(100)])
    form, used = products.basket_pairs, []

    def basket_pairs(*args):
        pairs = form(*args)
        used.append(pairs.select(F.spark_partition_id()).distinct().count())
        return pairs

    monkeypatch.setattr(products, "LINES_PER_TASK", 10)
    monkeypatch.setattr(products, "basket_pairs", basket_pairs)
    assert pairs_of(d).count() == 3
    assert used[0] > 15


def test_lines_without_an_order_are_counted_before_they_move(spark):
    d = order_data(spark, {"lost": ["P1"] * 50}, ["found"])
    plan = products.basket_counts(d)._jdf.queryExecution().executedPlan().toString()
    scan = plan[:plan.index("ExistingRDD") if "ExistingRDD" in plan else len(plan)]
    below = scan[scan.rindex("Exchange hashpartitioning(order_id"):]
    assert "partial_count" in below
