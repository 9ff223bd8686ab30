"""A hand-worked dataset of ties, thresholds, returns, bad dates and NULLs.

Every expected value below was worked out by hand from the business rules.
Names, emails and ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketry.operators import audits, cleaning, customers, products, reporting, sales
from basketry.operators.common import OrderData
from basketry.schemas import ACCOUNTS, ORDER_LINES, PRODUCTS, SHOP_ORDERS
from basketry.sources.raw import RawTables

D = Decimal


@pytest.fixture(scope="module")
def raw(spark):
    accounts = spark.createDataFrame([
        ("c1", "Ada", "ada@shop.test", dt.date(2024, 1, 31), "VIP"),
        ("c2", "Bo", "boshop.test", dt.date(2024, 1, 5), "REGULAR"),
        ("c3", "Cy", None, dt.date(2025, 3, 1), "PREMIUM"),
        ("c4", "Di", "di+x@shop.test", dt.date(2025, 1, 2), "REGULAR"),
        ("c5", "Eli", "eli@shop.test", dt.date(2024, 1, 20), "REGULAR")], ACCOUNTS)
    catalog = spark.createDataFrame([
        ("P1", "  t-shirt  ", "Clothing", "T-Shirt", D("5.00")),
        ("P2", "SCI-FI", "Books", "Sci-Fi", D("4.00")),
        ("P10", "sci-fi", "Books", "Sci-Fi", D("4.00")),
        ("P4", "lamp", "Home", "Lamp", D("9.00"))], PRODUCTS)
    orders = spark.createDataFrame([
        ("o1", "c1", "2024-02-01 00:00:00", "DELIVERED", "EAST"),
        ("o2", "c1", "01-02-2025", "SHIPPED", "EAST"),
        ("o3", "c2", "2024-01-10 12:00:00", "CANCELLED", "WEST"),
        ("o4", "c2", "2024-02-09 12:00:00", "RETURNED", "WEST"),
        ("o5", "", "2025-02-01 23:00:00", "PLACED", "EAST"),
        ("o6", "c3", "2025-01-31 08:00:00", "DELIVERED", "WEST"),
        ("o7", "c4", "31-02-2025", "PLACED", "EAST")], SHOP_ORDERS)
    items = spark.createDataFrame([
        ("i01", "o1", "P1", 10, D("500.00"), D("0")),
        ("i02", "o2", "P2", 10, D("600.00"), D("0")),
        ("i03", "o2", "P10", 10, D("500.00"), D("10")),
        ("i04", "o2", "P10", 1, D("500.00"), D("0")),
        ("i05", "o3", "P1", 20, D("500.00"), D("0")),
        ("i06", "o4", "P4", -2, D("50.00"), D("0")),
        ("i07", "o5", "P1", 2, D("100.00"), D("50")),
        ("i08", "o6", "P2", 20, D("500.00"), D("0")),
        ("i09", "o6", "P1", -8, D("100.00"), D("0")),
        ("i10", "o6", "P4", 0, D("50.00"), D("115")),
        ("i11", "o99", "P1", 1, D("10.00"), D("0"))], ORDER_LINES)
    return RawTables(accounts, catalog, orders, items)


@pytest.fixture(scope="module")
def d(raw):
    return OrderData.from_raw(raw)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_rules(raw):
    assert rows(cleaning.fill_missing_customers(raw.shop_orders).where("order_id = 'o5'"),
                "customer_id") == [("UNKNOWN",)]
    dates = dict(rows(cleaning.standardize_order_dates(raw.shop_orders), "order_id", "order_ts"))
    assert dates["o2"] == dt.datetime(2025, 2, 1) and dates["o7"] is None
    assert rows(cleaning.normalize_product_names(raw.products), "product_name") == [
        ("Lamp",), ("Sci-Fi",), ("Sci-Fi",), ("T-Shirt",)]
    assert rows(cleaning.invalid_emails(raw.accounts), "customer_id") == [("c2",), ("c3",), ("c4",)]
    assert rows(cleaning.orphan_order_lines(raw.order_lines, raw.shop_orders), "item_id") == [("i11",)]
    assert cleaning.drop_orphan_lines(raw.order_lines, raw.shop_orders).count() == 10
    assert rows(audits.invalid_discounts(raw.order_lines), "item_id") == [("i10",)]
    assert rows(audits.zero_quantities(raw.order_lines), "item_id") == [("i10",)]
    assert rows(audits.future_orders(raw.shop_orders, "2025-02-01 00:00:00"), "order_id") == [("o5",)]


def test_revenue_by_category_and_customer(d):
    assert rows(sales.category_revenue(d), "category", "total_revenue") == [
        ("Books", D("21000.00")), ("Clothing", D("15100.00"))]
    assert rows(customers.top_customers(d), "rank", "customer_id", "total_order_value") == [
        (1, "c1", D("16000.00")), (2, "c2", D("10000.00")), (3, "c3", D("10000.00"))]


def test_monthly_counts_and_never_delivered(d):
    assert rows(sales.monthly_order_counts(d, "2025-02-05 00:00:00"), "order_month", "total_orders") == [
        ("2024-02", 1), ("2025-01", 1), ("2025-02", 2)]
    assert rows(customers.never_delivered_customers(d), "customer_id") == [("c2",), ("c4",)]


def test_returns(d):
    assert rows(products.over_returned_products(d), "product_id", "product_name", "total_purchased",
                "total_returned") == [("P4", "Lamp", 0, 2)]
    assert rows(products.category_return_rate(d), "category", "returned_items", "purchased_items",
                "return_rate") == [("Books", 0, 41, 0.0), ("Clothing", 8, 32, 0.25), ("Home", 2, 0, None)]


def test_running_revenue_and_ranks(d):
    assert rows(sales.regional_running_revenue(d), "region_code", "running_total") == [
        ("EAST", D("5000.00")), ("EAST", D("16100.00")), ("WEST", D("10000.00")), ("WEST", D("20000.00"))]
    assert rows(products.product_rank_in_category(d), "product_name", "total_revenue", "rank_in_category") == [
        ("Sci-Fi", D("21000.00"), 1), ("T-Shirt", D("15100.00"), 1)]


def test_order_gaps(d):
    got = rows(customers.order_gaps(d, 30), "order_id", "days_gap", "status_flag")
    assert got == [("o1", None, "At Risk"), ("o2", 366.0, "At Risk"), ("o3", None, "Active"),
                   ("o4", 30.0, "Active"), ("o6", None, "Active"), ("o7", None, "Active")]


def test_segments_tiers_and_growth(d):
    assert rows(sales.monthly_spend_segments(d), "order_month", "customer_segment", "customer_count") == [
        ("2024-01", "Medium", 1), ("2024-02", "Medium", 1), ("2025-01", "Medium", 1), ("2025-02", "High", 1)]
    assert rows(customers.value_quartiles(d), "customer_id", "quartile_label") == [
        ("c1", "Platinum"), ("c2", "Gold"), ("c3", "Silver")]
    assert rows(sales.year_over_year(d), "year", "month", "yoy_growth_percent") == [
        (2024, 1, None), (2024, 2, None), (2025, 1, 0.0), (2025, 2, 122.0)]


def test_shift_concentration_cohorts_pairs(d):
    assert rows(customers.category_shift(d), "customer_id", "first_purchased_category",
                "most_recent_purchased_category", "category_shift") == [
        ("c1", "Clothing", "Books", "Yes"), ("c2", "Clothing", "Home", "Yes"), ("c3", "Books", "Home", "Yes")]
    assert rows(customers.revenue_concentration(d), "customer_id", "cumulative_revenue", "cumulative_percent") == [
        ("c1", D("16000.00"), 44.44), ("c2", D("36000.00"), 100.0), ("c3", D("36000.00"), 100.0)]
    assert rows(customers.cohort_retention(d), "cohort_month", "cohort_size", "month_0_active",
                "month_1_active", "month_2_active", "month_3_active") == [
        ("2024-01", 3, 1, 2, 0, 0), ("2025-01", 1, 0, 0, 0, 0), ("2025-03", 1, 0, 0, 0, 0)]
    assert rows(products.product_pairs(d), "product_a", "product_b", "times_bought_together") == [
        ("P1", "P2", 1), ("P1", "P4", 1), ("P10", "P2", 2), ("P2", "P4", 1)]


def test_period_reports(d):
    assert rows(reporting.period_kpis(d, "2025-02-01", "2025-02-01"), "total_orders", "total_revenue",
                "unique_customers") == [(2, D("11100.00"), 2)]
    assert rows(reporting.top_products(d, "2025-02-01", "2025-02-01"), "rank", "product_name", "total_qty") == [
        (1, "Sci-Fi", 21), (2, "T-Shirt", 2)]
    cmp = reporting.period_comparison(d, "2025-02-01", "2025-02-01", "daily").first()
    assert (cmp.previous_orders, cmp.previous_revenue, cmp.previous_customers) == (1, D("10000.00"), 1)
    assert (cmp.orders_change_percent, cmp.revenue_change_percent, cmp.customers_change_percent) == (
        100.0, 11.0, 100.0)
    zero = reporting.period_comparison(d, "2025-01-31", "2025-01-31", "daily").first()
    assert (zero.previous_orders, zero.previous_customers) == (0, 0)
    assert (zero.orders_change_percent, zero.revenue_change_percent, zero.customers_change_percent) == (
        0.0, 0.0, 0.0)
    empty = reporting.period_kpis(d, "2030-01-01", "2030-01-31").first()
    assert (empty.total_orders, empty.total_revenue, empty.unique_customers) == (0, D("0.00"), 0)
    with pytest.raises(ValueError):
        reporting.period_comparison(d, "2025-02-02", "2025-02-01")
