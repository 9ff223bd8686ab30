"""Erasing inactive customers: what goes, what stays, and stops half-way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketry.plans import erasure
from basketry.sources.batch_log import read_tables, superseded_versions

LIMIT = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def tables(spark):
    # Customers made up for the test: each is named for what should happen.
    old, new = dt.date(2023, 5, 1), dt.date(2025, 1, 1)
    late = dt.datetime(2025, 1, 1)
    accounts = [("gone", "Ann", "a@x.org", old, "VIP"), ("gone", "Ann", "b@x.org", None, "VIP"),
                ("kept by day", "Bo", None, new, None), ("kept by order", "Cy", None, old, None),
                ("kept by bad date", "Di", None, old, None), ("kept by purchase", "Ed", None, old, None),
                ("Gone", "Flo", None, new, None), ("", "Nobody", None, old, None), ("UNKNOWN", "Nobody", None, old, None)]
    orders = [("1", "gone", "2024-12-31 23:59:59", "PLACED", "EAST"), ("1", "gone", "2024-12-31 23:59:59", "PLACED", "EAST"),
              ("2", "kept by order", "2025-01-01 00:00:00", None, None), ("3", "kept by bad date", "TBD", None, None),
              ("4", None, None, None, None), ("5", "", "2020-01-01 00:00:00", None, None),
              ("6", "UNKNOWN", "2020-01-01 00:00:00", None, None), ("7", "gone web only", "01-02-2024", None, None)]
    purchases = [(1, "kept by purchase", "p", late, 1), (2, "gone", "p", late - dt.timedelta(microseconds=1), 1),
                 (3, None, "p", late, 1), (4, "gone store only", "p", dt.datetime(2024, 1, 1), 2)]
    return {name: spark.createDataFrame(rows, schema) for (name, schema), rows in
            zip(erasure.ERASED_SCHEMAS.items(), (accounts, orders, purchases))}


def test_only_inactive_customers_go(spark, tables, scratch):
    report = {r.table_name: tuple(r)[1:] for r in
              erasure.inactive_customer_erasure(spark, tables, LIMIT, scratch).collect()}
    assert report == {"accounts": (9, 7, 2), "shop_orders": (8, 8, 3), "store_purchases": (4, 4, 2)}
    written = read_tables(spark, scratch, erasure.ERASED_SCHEMAS)
    assert not {r.customer_id for r in written["accounts"].collect()} & {"gone"}
    assert {r.order_id: r.customer_id for r in written["shop_orders"].collect()} == {
        "1": "UNKNOWN", "2": "kept by order", "3": "kept by bad date", "4": None, "5": "", "6": "UNKNOWN", "7": "UNKNOWN"}
    assert {r.purchase_id: r.customer_id for r in written["store_purchases"].collect()} == {
        1: "kept by purchase", 2: None, 3: None, 4: None}
    # A second run over the result erases nothing and replaces the first version.
    again = erasure.inactive_customer_erasure(spark, written, LIMIT, scratch).collect()
    assert all(r.rows_erased == 0 and r.rows_before == r.rows_after for r in again)
    assert [os.path.isdir(path) for path in superseded_versions(spark, scratch)] == [True]


def test_no_trace_is_left_in_any_file(spark, tables, scratch):
    erasure.inactive_customer_erasure(spark, tables, LIMIT, scratch)
    for folder, _, files in os.walk(scratch):
        for name in files:
            with open(os.path.join(folder, name), "rb") as file:
                content = file.read()
            assert not any(word in content for word in (b"gone", b"Ann", b"a@x.org")), name


def test_a_stop_leaves_the_old_tables(spark, tables, scratch):
    erasure.inactive_customer_erasure(spark, tables, "2000-01-01 00:00:00", scratch)
    broken = dict(tables, store_purchases=tables["store_purchases"].withColumn(
        "product_id", F.when(F.col("purchase_id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("product_id"))))
    with pytest.raises(Exception, match="stopped"):
        erasure.inactive_customer_erasure(spark, broken, LIMIT, scratch)
    kept = read_tables(spark, scratch, erasure.ERASED_SCHEMAS)
    assert {n: df.count() for n, df in kept.items()} == {n: df.count() for n, df in tables.items()}
    assert kept["accounts"].where("customer_id = 'gone'").count() == 2
