"""Add the project's five data defects to clean tables, to test a cleaning job.

Every choice is a hash of (seed, defect, row content, copy number), so the same
seed gives the same defects whatever the partitioning, and repeated rows are
chosen one by one. The email defect hits exactly floor(2% x rows) accounts that
have an ``@``: those with the largest hashes, found with the distributed ranking
of ``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import order_timestamp
from basketry.operators.copies import numbered_copies, uniform
from basketry.operators.ranking import global_position

# Exact share of account rows.
EMAIL_PERCENT = 2
RATES = {
    "name_padded": 0.10,       # chance per product row
    "customer_missing": 0.05,  # chance per order row
    "date_day_first": 0.05,    # chance per order row whose date parses
    "order_missing": 0.01,     # chance per line row
}
MISSING_ORDER = "ORD_MISSING"


def _draw(seed: int, defect: str, df: DataFrame) -> Column:
    return uniform(seed, F.lit(defect), *map(F.col, df.columns))


def inject_defects(tables: dict[str, DataFrame], seed: int = 0
                   ) -> tuple[dict[str, DataFrame], dict[str, tuple[str, Column]]]:
    """Defective copies of accounts, products, shop_orders and order_lines.

    Returns the tables (each with a boolean column per defect it carries,
    named after the defect) and, per defect, its table and flag column.
    """
    accounts, products, orders, lines = (
        numbered_copies(tables[n]) for n in ("accounts", "products", "shop_orders", "order_lines"))

    # Emails without an @ have no hash and come last.
    scored = accounts.withColumn(
        "_h", F.when(F.col("email").contains("@"), _draw(seed, "email_no_at", accounts)))
    ranked, n = global_position(scored, "_h", accounts.columns)
    hit = (F.col("position") <= n * EMAIL_PERCENT // 100) & F.col("_h").isNotNull()
    accounts_out = ranked.select(
        *[F.when(hit, F.regexp_replace("email", "@", "")).otherwise(F.col("email")).alias(c)
          if c == "email" else F.col(c) for c in tables["accounts"].columns], hit.alias("email_no_at"))

    pad = _draw(seed, "name_padded", products) < F.lit(RATES["name_padded"])
    products_out = products.select(
        *[F.when(pad, F.concat(F.lit("  "), "product_name", F.lit("  "))).otherwise(F.col(c)).alias(c)
          if c == "product_name" else F.col(c) for c in tables["products"].columns], pad.alias("name_padded"))

    ts = order_timestamp(F.col("order_date"))
    lose = _draw(seed, "customer_missing", orders) < F.lit(RATES["customer_missing"])
    flip = (_draw(seed, "date_day_first", orders) < F.lit(RATES["date_day_first"])) & ts.isNotNull()
    orders_out = orders.select(*[
        F.when(lose, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == "customer_id"
        else F.when(flip, F.date_format(ts, "dd-MM-yyyy")).otherwise(F.col(c)).alias(c)
        if c == "order_date" else F.col(c) for c in tables["shop_orders"].columns],
        lose.alias("customer_missing"), flip.alias("date_day_first"))

    dangle = _draw(seed, "order_missing", lines) < F.lit(RATES["order_missing"])
    lines_out = lines.select(
        *[F.when(dangle, F.lit(MISSING_ORDER)).otherwise(F.col(c)).alias(c)
          if c == "order_id" else F.col(c) for c in tables["order_lines"].columns], dangle.alias("order_missing"))

    out = {"accounts": accounts_out, "products": products_out,
           "shop_orders": orders_out, "order_lines": lines_out}
    flags = {"email_no_at": ("accounts", F.col("email_no_at")),
             "name_padded": ("products", F.col("name_padded")),
             "customer_missing": ("shop_orders", F.col("customer_missing")),
             "date_day_first": ("shop_orders", F.col("date_day_first")),
             "order_missing": ("order_lines", F.col("order_missing"))}
    return out, flags
