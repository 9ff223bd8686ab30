"""Distributed ordering helpers equal Spark's single-partition windows.

Small range sizes force many value ranges, so the cut points, offsets and
range boundaries are all exercised; ties, nulls and a hot key are included.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators import ranking
from basketry.operators.sequences import previous_time


@pytest.fixture()
def values(spark):
    rows = [(f"c{i:04d}", None if i % 97 == 0 else Decimal(i % 37) * Decimal("1.25"))
            for i in range(1500)]
    return spark.createDataFrame(rows, "customer_id string, v decimal(38,6)").repartition(5)


def test_global_position_and_tiles(spark, values, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 40)
    got, n = ranking.global_position(values, "v", ["customer_id"])
    w = Window.orderBy(F.desc_nulls_last("v"), "customer_id")
    expected = values.select("customer_id", F.row_number().over(w).alias("p"), F.ntile(4).over(w).alias("t"))
    joined = got.join(expected, "customer_id").select(
        "position", "p", ranking.tile_of(F.col("position"), n, 4).alias("tile"), "t").collect()
    assert len(joined) == 1500
    assert all(r.position == r.p and r.tile == r.t for r in joined)


def test_running_share_equals_range_frame(spark, values, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 40)
    got = ranking.running_share(values, "v")
    w = Window.orderBy(F.desc("v")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = values.agg(F.sum("v")).first()[0]
    expected = values.select("customer_id", F.when(F.col("v").isNull(), F.lit(total))
                             .otherwise(F.sum("v").over(w)).alias("e"))
    rows = got.join(expected, "customer_id").collect()
    assert len(rows) == 1500 and all(r.cumulative == r.e for r in rows)


def test_previous_time_equals_lag_with_hot_key(spark):
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 11}"
        ts = None if i % 101 == 0 else base + dt.timedelta(minutes=(i * 37) % 5000)
        rows.append((f"o{i}", key, ts))
    df = spark.createDataFrame(rows, "order_id string, customer_id string, ts timestamp_ntz").repartition(6)
    got = previous_time(df, "customer_id", "ts", "prev", tiebreak=["order_id"], slice_seconds=600)
    w = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("ts"), "order_id")
    expected = df.select("order_id", F.lag("ts").over(w).alias("e"))
    joined = got.join(expected, "order_id").collect()
    assert len(joined) == 3000 and all(r.prev == r.e for r in joined)


def test_bulk_buyer_with_millions_of_orders_gets_a_flag(spark):
    from basketry.operators.common import OrderData
    from basketry.operators.customers import gap_flags

    orders = spark.range(4_000_000).selectExpr(
        "concat('ORD_', id) as order_id", "'cust_1' as customer_id",
        "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id % 60) as order_ts",
        "'PLACED' as status", "'EAST' as region_code")
    assert [r.status_flag for r in gap_flags(OrderData(orders, None, None, None)).collect()] == ["Active"]
