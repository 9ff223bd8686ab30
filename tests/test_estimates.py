"""Estimates, samples and bundles checked against brute-force exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from basketry.operators import approximate, bundles
from basketry.operators.common import OrderData
from basketry.operators.customers import customer_revenue
from basketry.operators.products import product_pairs
from basketry.sources.raw import read_raw_tables, read_table

from oracle import canonical


def _data(spark, folder):
    return OrderData.from_raw(read_raw_tables(spark, folder))


def test_distinct_estimates_within_five_percent(spark, odd):
    d = _data(spark, odd)
    exact = {r[0]: r[1] for r in d.orders.where(F.col("order_ts").isNotNull()).groupBy(
        F.date_format("order_ts", "yyyy-MM")).agg(F.count_distinct("customer_id")).collect()}
    for r in approximate.approx_monthly_active_customers(d).collect():
        assert abs(r.active_customers - exact[r.order_month]) <= 0.05 * exact[r.order_month]
    lines = d.lines.where("quantity > 0").join(d.orders.select("order_id", "region_code"), "order_id")
    exact = {r[0]: r[1] for r in lines.groupBy("region_code").agg(F.count_distinct("product_id")).collect()}
    for r in approximate.approx_distinct_products_per_region(d).collect():
        assert abs(r.distinct_products - exact[r.region_code]) <= 0.05 * exact[r.region_code]


def test_quartile_cutoffs_within_rank_bound(spark, odd):
    d = _data(spark, odd)
    values = sorted(float(r.revenue) for r in customer_revenue(d).collect() if r.revenue is not None)
    n = len(values)
    for r in approximate.approx_value_quartile_cutoffs(d).collect():
        below = sum(v < r.cutoff for v in values)
        at_or_below = sum(v <= r.cutoff for v in values)
        assert below <= r.percentile * n + 0.01 * n
        assert at_or_below >= r.percentile * n - 0.01 * n


def test_frequent_pairs_and_top_products(spark, small):
    d = _data(spark, small)
    exact = {(r.product_a, r.product_b): r.times_bought_together for r in product_pairs(d).collect()}
    got = {(r.product_a, r.product_b): r.times_bought_together
           for r in approximate.approx_frequent_pairs(d, 20).collect()}
    assert {k for k, v in exact.items() if v >= 22} <= set(got)
    assert all(exact[k] >= 18 and abs(v - exact[k]) <= 0.1 * exact[k] for k, v in got.items())
    top = approximate.approx_top_products(d, 20).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_bundles_equal_union_find(spark, small):
    d = _data(spark, small)
    edges = [(r.product_a, r.product_b) for r in product_pairs(d).collect()
             if r.times_bought_together >= 20]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.product_id: (r.group_id, r.group_size)
           for r in bundles.product_bundle_groups(d, 20).collect()}
    assert got == expected


def test_sample_laws(spark, odd):
    lines = read_table(spark, odd, "order_lines")
    a = approximate.sampled_line_audit(lines, 0.05, seed=3)
    b = approximate.sampled_line_audit(lines.repartition(7), 0.05, seed=3)
    rows_a = canonical(a.collect())
    assert rows_a == canonical(b.collect())
    source = Counter(canonical(lines.collect()))
    assert all(source[r] >= c for r, c in Counter(rows_a).items())
    n = lines.count()
    assert abs(len(rows_a) - 0.05 * n) <= 4 * (n * 0.05 * 0.95) ** 0.5


def test_sample_of_a_hot_group_of_copies(spark):
    # One made-up line repeated 200,000 times, plus a few distinct lines.
    from basketry.schemas import ORDER_LINES
    hot = spark.range(200_000).select(
        F.lit("ITEM_1").alias("item_id"), F.lit("ORD_1").alias("order_id"), F.lit("PROD_1").alias("product_id"),
        F.lit(1).alias("quantity"), F.lit(None).cast("decimal(12,2)").alias("unit_price"),
        F.lit(None).cast("decimal(5,2)").alias("discount_percent"))
    rest = spark.createDataFrame([(f"I{i}", "O", "P", 1, None, None) for i in range(1000)], ORDER_LINES)
    lines = hot.unionByName(rest)
    n = lines.count()
    got = approximate.sampled_line_audit(lines, 0.1, seed=5).count()
    assert abs(got - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5


def test_copies_are_sampled_one_by_one(spark, small):
    line = read_table(spark, small, "order_lines").limit(1).drop("quantity")
    for groups, copies in ((20_000, 100), (1, 500_000)):
        rows = (spark.range(groups * copies, numPartitions=8)
                .select((F.col("id") % groups).cast("int").alias("quantity")).crossJoin(F.broadcast(line)))
        expected = groups * copies * 0.01
        kept = approximate.sampled_line_audit(rows).count()
        assert abs(kept - expected) <= 4 * (expected * 0.99) ** 0.5
