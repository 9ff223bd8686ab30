"""Physical plans: no Python in the hot path, filters reach the scan, no global sort of customers."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from basketry.plans import queries as q

BATCH_QUERIES = [
    "category_revenue", "top_customers", "monthly_order_counts", "never_delivered_customers",
    "over_returned_products", "category_return_rate", "regional_running_revenue",
    "product_rank_in_category", "order_gaps", "monthly_spend_segments", "year_over_year",
    "category_shift", "cohort_retention", "product_pairs", "quality_report", "period_comparison",
    "daily_sales_summary", "customer_profile", "current_order_status", "edge_case_audit",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_udfs(spark, small, name):
    text = plan_text(getattr(q, name)(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_purchase_filter_and_pruning_reach_the_scan(spark, small):
    text = plan_text(q.category_revenue(spark, small))
    assert "GreaterThan(quantity,0)" in text
    scan = re.findall(r"ReadSchema: (struct<[^>]*>)", text) or re.findall(r"ReadSchema: \S+", text)
    assert not any("item_id" in s for s in scan)


def test_customer_windows_are_partitioned(spark, small):
    # Windows over customers must carry a partition key; only tiny tables (a
    # handful of value ranges or the n rows of a top-n) may use a global window.
    text = plan_text(q.order_gaps(spark, small))
    for line in text.splitlines():
        if "windowspecdefinition(" in line and "Window [" in line:
            assert "customer_id" in line
