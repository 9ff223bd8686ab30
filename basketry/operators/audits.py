"""Data-quality audits: flag rows that break a rule without changing any table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import FORMAT_YMD_HMS, order_timestamp, parsed_format
from basketry.functions.text import is_valid_email, normalize_name

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def _as_of(as_of: str):
    return F.lit(as_of).cast("timestamp_ntz")


def _discount_out_of_range(low, high):
    d = F.col("discount_percent")
    return (d < F.lit(Decimal(str(low)))) | (d > F.lit(Decimal(str(high))))


def invalid_discounts(order_lines: DataFrame, low=0, high=100) -> DataFrame:
    """Lines whose discount lies below ``low`` or above ``high`` (both bounds valid)."""
    return (order_lines.where(_discount_out_of_range(low, high))
            .select("item_id", "discount_percent"))


def zero_quantities(order_lines: DataFrame) -> DataFrame:
    """Lines whose quantity is exactly zero."""
    return (order_lines.where(F.col("quantity") == 0)
            .select("item_id", "order_id", "quantity"))


def future_orders(shop_orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders whose parsed time is strictly later than ``as_of`` (no clock read)."""
    ts = order_timestamp(F.col("order_date"))
    return (shop_orders.select("order_id", ts.alias("order_ts"))
            .where(F.col("order_ts") > _as_of(as_of)))


def unknown_product_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines naming a product_id absent from the catalog."""
    return (order_lines.select("item_id", "order_id", "product_id")
            .join(products.select("product_id"), "product_id", "left_anti")
            .select("item_id", "order_id", "product_id"))


def _lines_with_order_flag(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Lines plus ``has_order``: whether some order row carries their order_id."""
    order_ids = shop_orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    return (order_lines.join(order_ids, "order_id", "left")
            .withColumn("has_order", F.coalesce(F.col("has_order"), F.lit(False))))


def edge_case_audit(shop_orders: DataFrame, order_lines: DataFrame,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per raw row and rule it breaks: table_name, row_key, rule.

    Line rules are evaluated in one pass over the lines (a single join with the
    distinct order ids); a line breaking several rules yields one row per rule.
    """
    lines = _lines_with_order_flag(
        order_lines.select("item_id", "order_id", "quantity", "discount_percent"), shop_orders)
    rules = F.array_compact(F.array(
        F.when(~F.col("has_order"), F.lit("orphan_line")),
        F.when(_discount_out_of_range(0, 100), F.lit("discount_out_of_range")),
        F.when(F.col("quantity") == 0, F.lit("zero_quantity"))))
    line_hits = lines.select(F.lit("order_lines").alias("table_name"),
                             F.col("item_id").alias("row_key"),
                             F.explode(rules).alias("rule"))
    order_hits = future_orders(shop_orders, as_of).select(
        F.lit("shop_orders").alias("table_name"), F.col("order_id").alias("row_key"),
        F.lit("future_order").alias("rule"))
    return line_hits.unionByName(order_hits)


QUALITY_RULES = [
    ("shop_orders", "missing_customer"),
    ("shop_orders", "date_not_first_format"),
    ("shop_orders", "date_unparseable"),
    ("shop_orders", "future_order"),
    ("products", "name_changed"),
    ("accounts", "invalid_email"),
    ("order_lines", "orphan_line"),
    ("order_lines", "discount_out_of_range"),
    ("order_lines", "zero_quantity"),
]


def _unpivot(counts: DataFrame, table: str) -> DataFrame:
    cols = counts.columns
    return counts.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("rows")) for c in cols
    ])).alias("r")).select("table_name", "r.rule", "r.rows")


def order_rule_counts(shop_orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The four shop_orders rules, counted in one pass."""
    cid = F.col("customer_id")
    ts = order_timestamp(F.col("order_date"))
    fmt = parsed_format(F.col("order_date"))
    counts = shop_orders.agg(
        F.count_if(cid.isNull() | (cid == "")).alias("missing_customer"),
        F.count_if(~F.coalesce(fmt == FORMAT_YMD_HMS, F.lit(False))).alias("date_not_first_format"),
        F.count_if(ts.isNull()).alias("date_unparseable"),
        F.count_if(F.coalesce(ts > _as_of(as_of), F.lit(False))).alias("future_order"))
    return _unpivot(counts, "shop_orders")


def line_rule_counts(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """The three order_lines rules. Lines are first reduced to one row per
    order_id (map-side), so only counts cross the shuffle to the order join."""
    per_order = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_discount_out_of_range(0, 100)).alias("bad_discount"),
        F.count_if(F.col("quantity") == 0).alias("zero_qty"))
    flagged = _lines_with_order_flag(per_order, shop_orders)
    counts = flagged.agg(
        F.coalesce(F.sum(F.when(~F.col("has_order"), F.col("n"))), F.lit(0)).alias("orphan_line"),
        F.coalesce(F.sum("bad_discount"), F.lit(0)).alias("discount_out_of_range"),
        F.coalesce(F.sum("zero_qty"), F.lit(0)).alias("zero_quantity"))
    return _unpivot(counts, "order_lines")


def quality_report(accounts: DataFrame, products: DataFrame, shop_orders: DataFrame,
                   order_lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Nine rows (table_name, rule, rows): every defect cleaning repairs or reports."""
    name = F.col("product_name")
    product_counts = _unpivot(products.agg(
        F.count_if(~normalize_name(name).eqNullSafe(name)).alias("name_changed")), "products")
    account_counts = _unpivot(accounts.agg(
        F.count_if(~is_valid_email(F.col("email"))).alias("invalid_email")), "accounts")
    return (order_rule_counts(shop_orders, as_of)
            .unionByName(product_counts)
            .unionByName(account_counts)
            .unionByName(line_rule_counts(order_lines, shop_orders)))


def _table_versions(df: DataFrame, table: str, key: str) -> DataFrame:
    # Exact copies collapse map-side first, so a key with many copies costs
    # one row per distinct version, not one row per copy.
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2)
            .select(F.lit(table).alias("table_name"), "key_value", "rows", "versions"))


KEYED_TABLES = [("accounts", "customer_id"), ("products", "product_id"),
                ("shop_orders", "order_id"), ("order_lines", "item_id")]


def key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys carried by rows that differ somewhere: table_name, key_value, rows, versions."""
    parts = [_table_versions(tables[name], name, key) for name, key in KEYED_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dedup_table(df: DataFrame) -> DataFrame:
    """One row of every group of rows equal in all columns (null equals null)."""
    return df.distinct()


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: its type, rows, nulls and the number of different values.

    All columns are counted in one pass. Equal values are counted where they lie
    before they move.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f.name).cast("string").alias("value")) for f in df.schema.fields])).alias("c"))
    counts = values.groupBy("c.column_name", "c.data_type", "c.value").agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value").isNull()
    return counts.groupBy("column_name", "data_type").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("null_values"),
        F.count("value").alias("distinct_values")).select(F.lit(table).alias("table_name"), "*")
