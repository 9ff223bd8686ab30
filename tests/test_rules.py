"""Cleaning and audit rules on small hand-built tables, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketry.functions.dates import twelve_months_before
from basketry.operators import audits, cleaning
from basketry.schemas import ACCOUNTS, ORDER_LINES, PRODUCTS, SHOP_ORDERS


def _lines(spark, rows):
    full = [(f"I{i}", o, "P1", q, Decimal("10.00"), d) for i, (o, q, d) in enumerate(rows)]
    return spark.createDataFrame(full, ORDER_LINES)


def _orders(spark, rows):
    return spark.createDataFrame(rows, SHOP_ORDERS)


def test_orphans_and_kept_lines_split_the_table(spark):
    orders = _orders(spark, [("ORD_1", "c", "2025-01-01 00:00:00", "PLACED", "EAST"),
                             ("ORD_1", "c", "2025-01-01 00:00:00", "PLACED", "EAST"),
                             ("ORD_2", None, None, None, None)])
    lines = _lines(spark, [("ORD_1", 1, Decimal(0)), ("ORD_999", 1, Decimal(0)),
                           (None, 1, Decimal(0)), ("ord_1", 1, Decimal(0))])
    orphans = {r.order_id for r in cleaning.orphan_order_lines(lines, orders).collect()}
    kept = cleaning.drop_orphan_lines(lines, orders).collect()
    assert orphans == {"ORD_999", None, "ord_1"}
    assert [r.order_id for r in kept] == ["ORD_1"]  # a repeated order does not repeat its line
    assert len(kept) + len(orphans) == lines.count()


def test_discount_bounds_are_valid(spark):
    values = ["115.00", "-0.01", "0.00", "100.00", "100.01", None]
    lines = _lines(spark, [("O", 1, None if v is None else Decimal(v)) for v in values])
    flagged = sorted(str(r.discount_percent) for r in audits.invalid_discounts(lines).collect())
    assert flagged == ["-0.01", "100.01", "115.00"]


def test_zero_quantity_only(spark):
    lines = _lines(spark, [("O", q, Decimal(0)) for q in (0, -1, 1, 0)])
    assert [r.quantity for r in audits.zero_quantities(lines).collect()] == [0, 0]


def test_future_orders_are_strictly_later(spark):
    orders = _orders(spark, [("A", "c", "2030-01-01 10:00:00", "PLACED", "E"),
                             ("B", "c", "2026-01-01 00:00:00", "PLACED", "E"),
                             ("C", "c", "junk", "PLACED", "E"),
                             ("D", "c", "02-01-2026", "PLACED", "E")])
    got = sorted(r.order_id for r in audits.future_orders(orders, "2026-01-01 00:00:00").collect())
    assert got == ["A", "D"]


def test_order_dates_and_customers(spark):
    orders = _orders(spark, [
        ("o1", "", "2025-1-5 3:4:5", "x", "E"), ("o2", None, "01-02-2025", "x", "E"),
        ("o3", "c", "31-02-2025", "x", "E"), ("o4", "c", "2025-02-30 00:00:00", "x", "E"),
        ("o5", "c", "2025-01-01", "x", "E"), ("o6", "c", "0000-00-00 00:00:00", "x", "E"),
        ("o7", "c", "2025-01-01 00:00:60", "x", "E"), ("o8", "c", "n/a", "x", "E"),
        ("o9", "c", None, "x", "E"), ("o10", " c ", "2025-001-05 00:00:00", "x", "E")])
    got = {r.order_id: (r.order_ts, r.parsed_format)
           for r in cleaning.standardize_order_dates(orders).collect()}
    assert got["o1"] == (dt.datetime(2025, 1, 5, 3, 4, 5), "ymd_hms")
    assert got["o2"] == (dt.datetime(2025, 2, 1), "dmy")
    for bad in ("o3", "o4", "o5", "o6", "o7", "o8", "o9", "o10"):
        assert got[bad] == (None, None), bad
    customers = {r.order_id: r.customer_id for r in cleaning.fill_missing_customers(orders).collect()}
    assert customers["o1"] == "UNKNOWN" and customers["o2"] == "UNKNOWN"
    assert customers["o10"] == " c "  # stored values are kept as they are


def test_title_case_matches_python_rules(spark):
    # Names made up for the test, with padding, hyphens, apostrophes and non-ASCII letters.
    names = ["  t-shirt  ", "MEN'S", "3d printer", "\tsci-fi\n", "ßeta ÉCOLE", "a  b", ""]
    products = spark.createDataFrame([(f"P{i}", n, "c", "s", None) for i, n in enumerate(names)],
                                     PRODUCTS)
    got = [r.product_name for r in cleaning.normalize_product_names(products).orderBy(
        F.length("product_id"), "product_id").collect()]
    assert got == [n.strip().title() for n in names]


def test_email_shapes(spark):
    # Made-up addresses: valid, missing '@', '+' tag, outer space, double '@', no suffix, Unicode.
    emails = ["a.b-c@x.example.com", "ab.example.com", "a+b@x.com", " a@x.com", "a@@x.com",
              "a@x", "jürgen@x.de", None, "A@X.COM"]
    accounts = spark.createDataFrame([(f"c{i}", "n", e, None, None) for i, e in enumerate(emails)],
                                     ACCOUNTS)
    bad = {r.email for r in cleaning.invalid_emails(accounts).collect()}
    assert bad == {"ab.example.com", "a+b@x.com", " a@x.com", "a@@x.com", "a@x", None}


def test_twelve_month_cutoff():
    assert twelve_months_before("2026-01-01 00:00:00") == "2025-01-01 00:00:00"
    assert twelve_months_before("2024-02-29 12:00:00") == "2023-03-01 00:00:00"


def test_quality_report_has_nine_rules_even_when_empty(spark):
    def empty(schema):
        return spark.createDataFrame([], schema)

    report = audits.quality_report(empty(ACCOUNTS), empty(PRODUCTS), empty(SHOP_ORDERS),
                                   empty(ORDER_LINES)).collect()
    assert len(report) == 9 and all(r.rows == 0 for r in report)
