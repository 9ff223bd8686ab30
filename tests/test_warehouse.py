"""Warehouse jobs: schema checks, failed loads, resumable refresh, CSV round trip."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.plans import warehouse
from basketry.schemas import CLEANED_ORDERS, PRODUCTS
from basketry.sources import csv_io
from basketry.sources.batch_log import read_snapshot
from basketry.sources.raw import SchemaMismatch, read_table

from oracle import canonical

TABLES = ("accounts", "products", "shop_orders", "order_lines", "status_updates")


def _copy_raw(spark, source, target, broken=None):
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == broken:
            df = df.withColumn("quantity", F.col("quantity").cast("string"))
        df.coalesce(1).write.parquet(f"{target}/{name}.parquet")


def test_mistyped_column_fails_before_any_write(spark, small, scratch):
    raw = os.path.join(scratch, "raw")
    _copy_raw(spark, small, raw, broken="order_lines")
    with pytest.raises(SchemaMismatch):
        read_table(spark, raw, "order_lines")
    wh = os.path.join(scratch, "wh")
    with pytest.raises(SchemaMismatch):
        warehouse.warehouse_refresh(spark, raw, wh)
    assert not os.path.exists(os.path.join(wh, "cleaned_orders"))


def test_failed_source_keeps_previous_table(spark, small, scratch):
    stage, wh = os.path.join(scratch, "stage"), os.path.join(scratch, "wh")
    warehouse.clean_and_validate(spark, small, stage)
    sources = {n: f"{stage}/{n}" for n in warehouse.WAREHOUSE_TABLES}
    first = {r.table_name: r for r in warehouse.warehouse_load(spark, sources, wh).collect()}
    assert all(r.status == "loaded" for r in first.values())
    sources["cleaned_orders"] = os.path.join(scratch, "missing")
    second = {r.table_name: r for r in warehouse.warehouse_load(spark, sources, wh).collect()}
    assert second["cleaned_orders"].status == "failed" and second["cleaned_orders"].rows is None
    assert second["cleaned_products"].status == "loaded"
    kept = read_snapshot(spark, f"{wh}/cleaned_orders", CLEANED_ORDERS).count()
    assert kept == first["cleaned_orders"].rows


def test_refresh_twice_equals_once(spark, small, scratch):
    wh = os.path.join(scratch, "wh")
    once = canonical(warehouse.warehouse_refresh(spark, small, wh).collect())
    again = canonical(warehouse.warehouse_refresh(spark, small, wh).collect())
    assert once == again
    counts = {r.table_name: r.row_count for r in warehouse.clean_and_validate(
        spark, small, os.path.join(scratch, "c")).collect()}
    assert dict((k[1], v[1]) for k, v in once) == counts


def test_csv_round_trip_keeps_padding_quotes_and_nulls(spark, scratch):
    # Names made up for the test: padding, tabs, line breaks, quotes, commas, empty text.
    rows = [("P1", "  padded  ", "a,b", None, Decimal("1.50")),
            ("P2", '\tquote " inside\n', "", "x", None),
            ("P3", None, "line\nbreak", "y", Decimal("0.00"))]
    df = spark.createDataFrame(rows, PRODUCTS)
    path = os.path.join(scratch, "csv")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, PRODUCTS)
    assert csv_io.same_rows(df, back)
    assert {r.product_name for r in back.collect()} == {"  padded  ", '\tquote " inside\n', None}


def test_analysis_batch_over_cleaned_tables_equals_raw_queries(spark, odd, scratch):
    from basketry.plans import queries

    out = os.path.join(scratch, "analyses")
    report = {r.table_name: r.rows for r in
              warehouse.analysis_batch(spark, warehouse.cleaned_tables(spark, odd), out).collect()}
    assert set(report) == set(warehouse.ANALYSES)
    for name in warehouse.ANALYSES:
        direct = getattr(queries, name)(spark, odd)
        written = read_snapshot(spark, os.path.join(out, name), direct.schema)
        assert canonical(written.collect()) == canonical(direct.collect()), name


def test_analyses_read_stored_lines_in_tasks_that_grow_with_them(spark, small, scratch, monkeypatch):
    seen = []

    def analysis(d):
        seen.append((d.lines.rdd.getNumPartitions(), d.lines._jdf.queryExecution().optimizedPlan().toString()))
        return d.lines.groupBy("order_id").count()

    monkeypatch.setattr(warehouse.products, "LINES_PER_TASK", 50)
    monkeypatch.setattr(warehouse, "ANALYSES", {"lines_per_order": analysis})
    tables = warehouse.cleaned_tables(spark, small)
    warehouse.analysis_batch(spark, tables, os.path.join(scratch, "analyses"))
    (tasks, plan), = seen
    assert tasks == -(-tables["cleaned_order_items"].count() // 50)
    assert "Join" not in plan


def test_refresh_resumes_after_a_stop(spark, small, scratch):
    from basketry.sources.batch_log import committed_batches, write_batch

    wh = os.path.join(scratch, "wh")
    key = warehouse.run_name(set(), warehouse.input_key(spark, small))
    stage = f"{wh}/_staging/{key}"
    # A run that stopped after cleaning and after loading one table.
    warehouse.clean_and_validate(spark, small, stage)
    marker = spark.range(1).select(F.lit(key).alias("run"))
    write_batch(marker, f"{wh}/_steps", f"{key}-clean")
    warehouse.warehouse_load(spark, {"cleaned_orders": f"{stage}/cleaned_orders"}, wh)
    write_batch(marker, f"{wh}/_steps", f"{key}-load-cleaned_orders")
    resumed = canonical(warehouse.warehouse_refresh(spark, small, wh).collect())
    fresh = canonical(warehouse.warehouse_refresh(spark, small, os.path.join(scratch, "fresh")).collect())
    assert resumed == fresh
    # The finished steps were not redone: one committed version each.
    assert committed_batches(spark, f"{wh}/cleaned_orders") == ["000000000001"]
    assert committed_batches(spark, f"{stage}/cleaned_order_items") == ["000000000001"]


def test_refresh_notices_new_rows_and_another_day(spark, small, scratch):
    raw, wh = os.path.join(scratch, "raw"), os.path.join(scratch, "wh")
    for name in warehouse.RAW_SCHEMAS:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{raw}/{name}.parquet")

    def refreshed(as_of="2026-01-01"):
        return {r.table_name: r.row_count for r in
                warehouse.warehouse_refresh(spark, raw, wh, as_of=as_of).collect()}

    def future_orders():
        issues = read_snapshot(spark, f"{wh}/issue_report", warehouse.ISSUE_REPORT_SCHEMA)
        return issues.where("rule = 'future_order'").first().rows

    before, future = refreshed(), future_orders()
    accounts = spark.read.parquet(f"{small}/accounts.parquet")
    accounts.write.mode("append").parquet(f"{raw}/accounts.parquet")
    assert refreshed("2025-01-01")["cleaned_customers"] == 2 * before["cleaned_customers"]
    assert future_orders() > future


def test_refresh_continues_only_the_run_it_belongs_to():
    assert warehouse.run_name(set(), "a") == "000000-a"
    done = {"000000-a-clean", "000000-a-done"}
    assert warehouse.run_name(done, "a") == "000000-a"
    assert warehouse.run_name(done, "b") == "000001-b"
    assert warehouse.run_name(done | {"000001-b-clean"}, "a") == "000001-a"
