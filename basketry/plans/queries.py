"""One job per question, each taking (spark, folder of raw Parquet tables).

These are the entry points a scheduler or notebook calls. Each returns a lazy
DataFrame; nothing runs until the caller writes or collects it (a few jobs
that need a global count or cut points run small jobs first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import (approximate, audits, backlog, bundles, channels, cleaning, customers, documents,
                                products, reporting, sales, status_feed, trends)
from basketry.operators.common import OrderData
from basketry.plans import erasure, merges, settlement, warehouse
from basketry.session import scratch_path
from basketry.sources.raw import read_raw_tables, read_table

AS_OF = "2026-01-01 00:00:00"
PERIOD_START, PERIOD_END = "2025-06-01", "2025-06-30"
FIRST_DAY, LAST_DAY = "2024-01-01", "2025-12-31"


def order_data(spark: SparkSession, folder: str) -> OrderData:
    return OrderData.from_raw(read_raw_tables(spark, folder))


# Cleaning and validation ---------------------------------------------------

def fill_missing_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_missing_customers(read_table(spark, folder, "shop_orders"))


def standardize_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.standardize_order_dates(read_table(spark, folder, "shop_orders"))


def normalize_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_product_names(read_table(spark, folder, "products"))


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.invalid_emails(read_table(spark, folder, "accounts"))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.orphan_order_lines(read_table(spark, folder, "order_lines"),
                                       read_table(spark, folder, "shop_orders"))


def drop_orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_orphan_lines(read_table(spark, folder, "order_lines"),
                                      read_table(spark, folder, "shop_orders"))


def invalid_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.invalid_discounts(read_table(spark, folder, "order_lines"))


def zero_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return audits.zero_quantities(read_table(spark, folder, "order_lines"))


def future_orders(spark: SparkSession, folder: str) -> DataFrame:
    return audits.future_orders(read_table(spark, folder, "shop_orders"), AS_OF)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_tables(spark, folder)
    return audits.quality_report(raw.accounts, raw.products, raw.shop_orders, raw.order_lines, AS_OF)


def edge_case_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.edge_case_audit(read_table(spark, folder, "shop_orders"),
                                  read_table(spark, folder, "order_lines"), AS_OF)


def unknown_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unknown_product_lines(read_table(spark, folder, "order_lines"),
                                        read_table(spark, folder, "products"))


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: read_table(spark, folder, name)
              for name in ("accounts", "products", "shop_orders", "order_lines")}
    return audits.key_conflicts(tables)


# Warehouse analyses --------------------------------------------------------

def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_revenue(order_data(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers(order_data(spark, folder))


def monthly_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_order_counts(order_data(spark, folder), AS_OF)


def never_delivered_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.never_delivered_customers(order_data(spark, folder))


def over_returned_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.over_returned_products(order_data(spark, folder))


def category_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return products.category_return_rate(order_data(spark, folder))


def regional_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.regional_running_revenue(order_data(spark, folder))


def product_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_rank_in_category(order_data(spark, folder))


def order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.order_gaps(order_data(spark, folder), risk_days=30)


def monthly_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_spend_segments(order_data(spark, folder))


def value_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return customers.value_quartiles(order_data(spark, folder))


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales.year_over_year(order_data(spark, folder))


def category_shift(spark: SparkSession, folder: str) -> DataFrame:
    return customers.category_shift(order_data(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return customers.revenue_concentration(order_data(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(order_data(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_pairs(order_data(spark, folder))


# Period reporting ----------------------------------------------------------

def period_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.period_kpis(order_data(spark, folder), PERIOD_START, PERIOD_END)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.top_products(order_data(spark, folder), PERIOD_START, PERIOD_END, 3)


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.period_comparison(order_data(spark, folder), PERIOD_START, PERIOD_END, "monthly")


def executive_period_report(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.executive_period_report(order_data(spark, folder), PERIOD_START, PERIOD_END,
                                             "monthly")


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.monthly_kpi_trend(order_data(spark, folder))


# Dashboards and summaries --------------------------------------------------

def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_sales_summary(order_data(spark, folder))


def hourly_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sales.hourly_order_profile(order_data(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return sales.basket_size_distribution(order_data(spark, folder))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_profile(order_data(spark, folder))


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_sales_summary(order_data(spark, folder))


def region_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sales.region_category_rollup(order_data(spark, folder))


def gross_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.gross_margin_by_category(order_data(spark, folder))


def discount_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.discount_cost_by_category(order_data(spark, folder))


# Status feed ---------------------------------------------------------------

def current_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.current_order_status(read_table(spark, folder, "status_updates"))


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.status_funnel(read_table(spark, folder, "status_updates"))


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.delivery_lead_time(read_table(spark, folder, "status_updates"))


def late_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.late_status_updates(read_table(spark, folder, "status_updates"), 2)


def status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.status_mismatch(read_table(spark, folder, "shop_orders"),
                                       read_table(spark, folder, "status_updates"))


# Jobs that write tables ----------------------------------------------------
# Each run writes under a fresh folder inside the session's checkpoint root
# (spark.checkpoint.dir, shared storage on a cluster) and returns its report.

def raw_table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.raw_table_ingest(spark, folder)


def dedup_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dedup_raw_tables(spark, folder, scratch_path(spark, "dedup"))


def clean_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.clean_and_validate(spark, folder, scratch_path(spark, "clean"), AS_OF)


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    stage = scratch_path(spark, "clean")
    warehouse.clean_and_validate(spark, folder, stage, AS_OF)
    sources = {name: f"{stage}/{name}" for name in warehouse.WAREHOUSE_TABLES}
    return warehouse.warehouse_load(spark, sources, scratch_path(spark, "warehouse"))


def cleaned_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.cleaned_csv_export(spark, folder, scratch_path(spark, "csv"))


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.warehouse_refresh(spark, folder, scratch_path(spark, "warehouse"), as_of=AS_OF)


ORDERS_BY_TYPE_AND_CATEGORY = """
SELECT c.customer_type, p.category, COUNT(DISTINCT o.order_id) AS orders, SUM(i.quantity) AS units
FROM cleaned_order_items i
JOIN cleaned_orders o ON i.order_id = o.order_id
JOIN cleaned_customers c ON o.customer_id = c.customer_id
JOIN cleaned_products p ON i.product_id = p.product_id
WHERE i.quantity > 0 AND o.order_date >= '2025-01-01'
GROUP BY c.customer_type, p.category
"""


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and units per customer type and category since 2025, asked of a freshly loaded warehouse."""
    root = scratch_path(spark, "warehouse-sql")
    warehouse.clean_and_validate(spark, folder, root, AS_OF)
    return warehouse.warehouse_sql(spark, root, ORDERS_BY_TYPE_AND_CATEGORY)


def analysis_batch(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = warehouse.cleaned_tables(spark, folder, AS_OF)
    return warehouse.analysis_batch(spark, cleaned, scratch_path(spark, "analyses"))


def incremental_line_merge(spark: SparkSession, folder: str) -> DataFrame:
    return merges.incremental_line_merge(spark, read_table(spark, folder, "order_lines"),
                                         read_table(spark, folder, "shop_orders"),
                                         scratch_path(spark, "line-merge"))


def customer_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return merges.customer_master_upsert(spark, read_table(spark, folder, "accounts"),
                                         scratch_path(spark, "customers"))


def order_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return merges.order_status_upsert(spark, read_table(spark, folder, "shop_orders"),
                                      read_table(spark, folder, "status_updates"),
                                      scratch_path(spark, "status-upsert"))


# Estimates, samples, bundles and test-data defects ---------------------------

def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_monthly_active_customers(order_data(spark, folder))


def approx_distinct_products_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_products_per_region(order_data(spark, folder))


def approx_value_quartile_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_value_quartile_cutoffs(order_data(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_top_products(order_data(spark, folder), 20)


def approx_frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_frequent_pairs(order_data(spark, folder), support=20)


def sampled_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.sampled_line_audit(read_table(spark, folder, "order_lines"), 0.01, seed=7)


def product_bundle_groups(spark: SparkSession, folder: str) -> DataFrame:
    return bundles.product_bundle_groups(order_data(spark, folder), min_support=20)


def defect_injection(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: read_table(spark, folder, name)
              for name in ("accounts", "products", "shop_orders", "order_lines")}
    return warehouse.defect_injection(spark, tables, scratch_path(spark, "defects"), seed=11)


# Streaming jobs ------------------------------------------------------------
# The raw tables are read as file streams: every file named <table>*.parquet in
# the folder, oldest first, so files that arrive later are picked up by the
# next run from the same checkpoint.

def _stream_source(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}*.parquet"


# Models --------------------------------------------------------------------


def status_transition_times(spark: SparkSession, folder: str) -> DataFrame:
    return status_feed.status_transition_times(read_table(spark, folder, "status_updates"))


# Channels, trends and backlog ------------------------------------------------

def monthly_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_net_revenue(read_table(spark, folder, "shop_orders"),
                                      read_table(spark, folder, "order_lines"))


def regional_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.regional_revenue_trend(read_table(spark, folder, "shop_orders"),
                                         read_table(spark, folder, "order_lines"), FIRST_DAY, LAST_DAY)


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.daily_order_backlog(read_table(spark, folder, "status_updates"),
                                       read_table(spark, folder, "shop_orders"), FIRST_DAY, LAST_DAY)


def channel_customers(spark: SparkSession, folder: str) -> DataFrame:
    return channels.channel_customers(read_table(spark, folder, "shop_orders"),
                                      read_table(spark, folder, "order_lines"),
                                      read_table(spark, folder, "store_purchases"))


def customer_activity_periods(spark: SparkSession, folder: str) -> DataFrame:
    return channels.customer_activity_periods(read_table(spark, folder, "shop_orders"),
                                              read_table(spark, folder, "store_purchases"))


# Return requests and order documents -----------------------------------------

def return_request_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.return_request_settlement(
        spark, read_table(spark, folder, "return_requests"), read_table(spark, folder, "order_lines"),
        read_table(spark, folder, "status_updates"), scratch_path(spark, "settlement"))


def order_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.order_documents(*[read_table(spark, folder, name) for name in (
        "shop_orders", "order_lines", "products", "status_updates", "return_requests")])


# Personal data -----------------------------------------------------------------

def inactive_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    tables = {name: read_table(spark, folder, name) for name in erasure.ERASED_SCHEMAS}
    return erasure.inactive_customer_erasure(spark, tables, "2025-01-01 00:00:00", scratch_path(spark, "erasure"))
