"""Add defects to the raw tables, then clean, load and report over the result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketry.operators import reporting
from basketry.operators.common import OrderData
from basketry.operators.defects import MISSING_ORDER
from basketry.plans import warehouse
from basketry.sources.batch_log import read_snapshot

from oracle import canonical

DEFECTIVE = ("accounts", "products", "shop_orders", "order_lines")


def test_inject_clean_load_report(spark, small, scratch):
    tables = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in DEFECTIVE}
    raw, wh = os.path.join(scratch, "raw"), os.path.join(scratch, "wh")
    report = warehouse.defect_injection(spark, tables, os.path.join(scratch, "defects"), seed=2)
    counts = {r.defect: r.rows_changed for r in report.collect()}
    after = {n: read_snapshot(spark, os.path.join(scratch, "defects", n), tables[n].schema) for n in tables}
    assert {n: t.count() for n, t in after.items()} == {n: t.count() for n, t in tables.items()}

    def without_at(t):
        return t.where(~F.col("email").contains("@")).count()

    assert counts["email_no_at"] == tables["accounts"].count() * 2 // 100
    assert without_at(after["accounts"]) - without_at(tables["accounts"]) == counts["email_no_at"]
    assert after["order_lines"].where(F.col("order_id") == MISSING_ORDER).count() == counts["order_missing"]
    for name, table in after.items():
        table.write.parquet(f"{raw}/{name}.parquet")
    spark.read.parquet(f"{small}/status_updates.parquet").write.parquet(f"{raw}/status_updates.parquet")
    loaded = {r.table_name: r.row_count for r in warehouse.warehouse_refresh(spark, raw, wh).collect()}
    assert loaded["cleaned_orders"] == tables["shop_orders"].count()
    assert loaded["cleaned_order_items"] + loaded["orphan_items"] == tables["order_lines"].count()
    assert loaded["orphan_items"] >= counts["order_missing"] > 0
    cleaned = warehouse.read_cleaned(spark, wh)
    d = OrderData.from_cleaned(*[cleaned[n] for n in warehouse.WAREHOUSE_TABLES])
    kpi = reporting.period_kpis(d, "2025-01-01", "2025-12-31").first()
    assert kpi.total_orders > 0 and kpi.total_revenue > 0


def test_repeated_rows_are_hit_one_by_one(spark, small, scratch):
    tables = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in DEFECTIVE}
    line = tables["order_lines"].where("order_id is not null").limit(1)
    tables["order_lines"] = line.crossJoin(spark.range(20_000)).drop("id")
    reports = []
    for parts in (3, 7):
        dealt = {n: t.repartition(parts) for n, t in tables.items()}
        out = os.path.join(scratch, str(parts))
        reports.append(canonical(warehouse.defect_injection(spark, dealt, out).collect()))
        hit = read_snapshot(spark, f"{out}/order_lines", line.schema).where(
            F.col("order_id") == MISSING_ORDER).count()
        assert abs(hit - 200) <= 4 * (20_000 * 0.01 * 0.99) ** 0.5
    assert reports[0] == reports[1]
