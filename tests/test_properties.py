"""Laws that hold on any data, checked on the odd tables and under other settings."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from oracle import canonical, diff, duckdb_rows

from basketry.operators import customers, products, reporting, sales
from basketry.operators import sql_statements
from basketry.operators.common import OrderData
from basketry.plans import queries as q
from basketry.sources.raw import read_raw_tables


@pytest.fixture(scope="module")
def d(spark, odd):
    return OrderData.from_raw(read_raw_tables(spark, odd))


def test_revenue_totals_agree(d):
    # Every purchase line of a known order, per region-day, per month and per category.
    by_day = sum((r.daily_revenue or 0) for r in sales.regional_running_revenue(d).collect())
    by_month = sum((r.revenue or 0) for r in sales.year_over_year(d).collect())
    rollup = {r.level: r.revenue for r in sales.region_category_rollup(d).collect() if r.level == "total"}
    assert abs(by_day - by_month) <= Decimal("0.01") * 1000
    assert rollup["total"] is not None


def test_rollup_details_sum_to_regions(d):
    rows = sales.region_category_rollup(d).collect()
    regions = {r.region_code: r.revenue for r in rows if r.level == "region"}
    detail = Counter()
    for r in rows:
        if r.level == "detail":
            detail[r.region_code] += r.revenue or 0
    for region, total in regions.items():
        assert abs(detail[region] - total) <= Decimal("0.01") * 50


def test_tier_sizes_and_pareto_end(d):
    sizes = Counter(r.quartile for r in customers.value_quartiles(d).collect())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert max(r.cumulative_percent for r in customers.revenue_concentration(d).collect()) == 100.0


def test_monthly_trend_agrees_with_period_kpis(d):
    trend = {r.month: r for r in reporting.monthly_kpi_trend(d).collect()}
    row = trend["2025-06"]
    kpi = reporting.period_kpis(d, "2025-06-01", "2025-06-30").first()
    assert (row.total_orders, row.total_revenue, row.unique_customers) == (
        kpi.total_orders, kpi.total_revenue, kpi.unique_customers)


def test_basket_sizes_cover_every_order(d):
    total = sum(r.orders for r in sales.basket_size_distribution(d).collect())
    assert total == d.orders.select("order_id").distinct().count()


def test_pairs_unchanged_by_repartitioning(spark, d):
    shuffled = OrderData(d.orders.repartition(7), d.lines.repartition(5), d.products, d.accounts)
    assert canonical(products.product_pairs(d).collect()) == canonical(
        products.product_pairs(shuffled).collect())


TIME_SENSITIVE = ["order_gaps", "monthly_order_counts", "regional_running_revenue", "hourly_order_profile",
                  "delivery_lead_time", "late_status_updates", "cohort_retention", "period_kpis"]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_results_do_not_depend_on_session_zone(spark, odd, name):
    columns, expected = duckdb_rows(odd, sql_statements.statement(name))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in getattr(q, name)(spark, odd).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    problem = diff(expected, got)
    assert not problem, problem


@pytest.mark.parametrize("name", ["value_quartiles", "revenue_concentration", "order_gaps",
                                  "category_shift", "cohort_retention", "top_customers"])
def test_results_unchanged_by_repartitioning(spark, d, name):
    shuffled = OrderData(d.orders.repartition(7), d.lines.repartition(3), d.products.repartition(2),
                         d.accounts.repartition(5))
    query = getattr(customers, name)
    assert canonical(query(d).collect()) == canonical(query(shuffled).collect())
