"""Raw input tables, read by name with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Select the declared columns by name, failing on a missing or mistyped one.

    Columns are never matched by position and never cast; extra columns are
    dropped, which also prunes them from the scan.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``<folder>/<name>.parquet`` and validate its schema."""
    df = spark.read.parquet(table_path(folder, name))
    return check_schema(df, TABLE_SCHEMAS[name], name)


@dataclass(frozen=True)
class RawTables:
    """The five raw tables. Each is a lazy DataFrame; nothing is read until used."""

    accounts: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_lines: DataFrame
    status_updates: DataFrame | None = None


def read_raw_tables(spark: SparkSession, folder: str, with_feed: bool = False) -> RawTables:
    """Read the raw order tables from a folder of ``<name>.parquet`` files."""
    return RawTables(
        accounts=read_table(spark, folder, "accounts"),
        products=read_table(spark, folder, "products"),
        shop_orders=read_table(spark, folder, "shop_orders"),
        order_lines=read_table(spark, folder, "order_lines"),
        status_updates=read_table(spark, folder, "status_updates") if with_feed else None,
    )
