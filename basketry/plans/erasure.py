"""Removing the personal data of customers who have been inactive for long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import order_timestamp
from basketry.functions.measures import UNKNOWN_CUSTOMER
from basketry.operators.resent import names_somebody
from basketry.schemas import ACCOUNTS, SHOP_ORDERS, STORE_PURCHASES
from basketry.session import checkpoint_root
from basketry.sources.batch_log import commit_tables, read_tables

ERASED_SCHEMAS = {"accounts": ACCOUNTS, "shop_orders": SHOP_ORDERS, "store_purchases": STORE_PURCHASES}
# Rows without a customer would all meet in one task of the join; they are dealt out by their own key.
NOBODY_PARTS = 4096


def active_customers(tables: dict[str, DataFrame], limit: str) -> DataFrame:
    """customer_id of everyone who registered, ordered or bought at or after ``limit``.

    An order without a usable date counts as recent: nobody is erased on a guess.
    """
    moment = F.lit(limit).cast("timestamp_ntz")
    ordered = order_timestamp(F.col("order_date"))
    found = [tables["accounts"].where(F.col("registration_date") >= F.to_date(moment)),
             tables["store_purchases"].where(F.col("purchased_at") >= moment),
             tables["shop_orders"].where(ordered.isNull() | (ordered >= moment))]
    ids = [df.select("customer_id").where(names_somebody(F.col("customer_id"))) for df in found]
    return ids[0].union(ids[1]).union(ids[2]).distinct()


def _marked(df: DataFrame, active: DataFrame, row_key: str) -> DataFrame:
    """``df`` with ``_stays``: whether its customer is active or nobody at all."""
    named = names_somebody(F.col("customer_id"))
    nobody = F.concat(F.lit("\0"), F.pmod(F.hash(row_key), F.lit(NOBODY_PARTS)).cast("string"))
    keyed = df.withColumn("_id", F.when(named, F.col("customer_id")).otherwise(nobody))
    known = active.select(F.col("customer_id").alias("_id"), F.lit(True).alias("_active"))
    return keyed.join(known, "_id", "left").withColumn("_stays", ~named | F.col("_active").isNotNull())


def erased_tables(tables: dict[str, DataFrame], active: DataFrame) -> dict[str, DataFrame]:
    """The three tables without their inactive customers; every order and purchase stays."""

    def replaced(df: DataFrame, row_key: str, stand_in: Column) -> DataFrame:
        kept = F.when(F.col("_stays"), F.col("customer_id")).otherwise(stand_in)
        return _marked(df, active, row_key).withColumn("customer_id", kept).select(*df.columns)

    accounts = _marked(tables["accounts"], active, "email").where("_stays").select(*tables["accounts"].columns)
    return {"accounts": accounts,
            "shop_orders": replaced(tables["shop_orders"], "order_id", F.lit(UNKNOWN_CUSTOMER)),
            "store_purchases": replaced(tables["store_purchases"], "purchase_id", F.lit(None).cast("string"))}


def inactive_customer_erasure(spark: SparkSession, tables: dict[str, DataFrame], limit: str,
                              out_root: str) -> DataFrame:
    """Write the three tables anew in one commit and report the rows removed or changed.

    A stop leaves all old or all new tables. The tables that were read, and older
    versions under ``out_root`` (``batch_log.superseded_versions``), still hold the
    erased data and are their owner's to delete.
    """
    checkpoint_root(spark)
    active = active_customers(tables, limit).checkpoint()
    commit_tables(erased_tables(tables, active), out_root)
    written = read_tables(spark, out_root, ERASED_SCHEMAS)

    def counted(df: DataFrame):
        return df.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(names_somebody(F.col("customer_id"))).alias("named")).first()

    report = []
    for name in ERASED_SCHEMAS:
        before, after = counted(tables[name]), counted(written[name])
        report.append((name, before.rows, after.rows, before.named - after.named))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, rows_erased bigint")
