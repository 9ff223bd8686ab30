"""CSV files read by header name, and SQL over the loaded warehouse."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from basketry.plans import warehouse
from basketry.schemas import PRODUCTS, SHOP_ORDERS
from basketry.sources import csv_io
from basketry.sources.raw import SchemaMismatch, read_table

from oracle import canonical


def _put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_every_file_is_read_by_its_own_header(spark, scratch):
    # Rows made up for the test; columns are reordered, added and repeated.
    folder = os.path.join(scratch, "some products")
    _put(folder, "a.csv", 'cost_price,product_id,category,product_name,subcategory\n'
                          '1.50,P1,Toys," padded ",x\n,P2,,"line\nbreak, ""quoted""",NULL\n')
    _put(folder, "b.csv", 'note,product_id,product_name,category,subcategory,cost_price,note\n'
                          'ignored,P3,n/a,Null,nan ,-3,again\nignored,P4,"windows\r\nbreak",NaN,é,7,\n')
    _put(folder, "empty.csv", "")
    rows = sorted(tuple(r) for r in csv_io.read_csv_by_name(spark, folder, PRODUCTS, "products").collect())
    assert rows == [("P1", " padded ", "Toys", "x", Decimal("1.50")),
                    ("P2", 'line\nbreak, "quoted"', None, None, None),
                    ("P3", None, "Null", "nan ", Decimal("-3.00")),
                    ("P4", "windows\r\nbreak", None, "é", Decimal("7.00"))]


@pytest.mark.parametrize("word", ["", *csv_io.NULL_WORDS])
def test_null_words(spark, scratch, word):
    _put(scratch, "a.csv", f'order_id,customer_id,order_date,status,region_code\nO1,"{word}", {word}x,{word},a\n')
    row = csv_io.read_csv_by_name(spark, scratch, SHOP_ORDERS, "shop_orders").first()
    assert (row.customer_id, row.order_date, row.status) == (None, f" {word}x", None)


def test_missing_columns_and_wrong_values_fail(spark, scratch):
    folder = os.path.join(scratch, "csv")
    for name in warehouse.CSV_TABLES:
        _put(os.path.join(folder, name), "a.csv", ",".join(warehouse.RAW_SCHEMAS[name].names) + "\n")
    _put(os.path.join(folder, "order_lines"), "b.csv", "item_id,order_id,product_id,QUANTITY,unit_price\n")
    out = os.path.join(scratch, "typed")
    with pytest.raises(SchemaMismatch, match="missing column discount_percent; missing column quantity"):
        warehouse.raw_csv_ingest(spark, folder, out)
    assert not os.path.exists(out)
    _put(scratch, "c.csv", "product_id,product_name,category,subcategory,cost_price\nP1,a,b,c,cheap\n")
    with pytest.raises(Exception, match="products.cost_price is no decimal"):
        csv_io.read_csv_by_name(spark, f"{scratch}/c.csv", PRODUCTS, "products").collect()


def test_typed_tables_equal_the_tables_written(spark, odd, scratch):
    for name in warehouse.CSV_TABLES:
        df = read_table(spark, odd, name)
        csv_io.write_csv(df.select(*df.columns[::-1]), f"{scratch}/csv/{name}")
    report = warehouse.raw_csv_ingest(spark, f"{scratch}/csv", f"{scratch}/typed").collect()
    for name in warehouse.CSV_TABLES:
        df = read_table(spark, odd, name)
        expected = df.select(*[F.when(~F.col(f.name).cast("string").isin("", *csv_io.NULL_WORDS), F.col(f.name))
                               .alias(f.name) for f in df.schema.fields])
        rows = [tuple(r) for r in expected.collect()]
        assert canonical(read_table(spark, f"{scratch}/typed", name).collect()) == canonical(rows)
        assert {r.column_name: (r.data_type, r.rows, r.null_values, r.distinct_values)
                for r in report if r.table_name == name} == {
            f.name: (f.dataType.simpleString(), len(rows), sum(r[i] is None for r in rows),
                     len({r[i] for r in rows} - {None})) for i, f in enumerate(df.schema.fields)}


def test_a_reload_shows_through_the_same_names(spark, small, scratch):
    raw, root = os.path.join(scratch, "raw"), os.path.join(scratch, "wh")
    for name in warehouse.RAW_SCHEMAS:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{raw}/{name}.parquet")
    count = "WITH c AS (SELECT * FROM cleaned_customers) SELECT COUNT(*) AS n, MAX(registration_date) AS d FROM c; "
    with pytest.raises(FileNotFoundError):
        warehouse.warehouse_sql(spark, root, count)
    warehouse.warehouse_refresh(spark, raw, root)
    before = warehouse.warehouse_sql(spark, root, count)
    n = before.first().n
    spark.createDataFrame([("cust_new", "A", None, dt.date(2030, 1, 1), "VIP")], warehouse.RAW_SCHEMAS["accounts"]) \
        .write.mode("append").parquet(f"{raw}/accounts.parquet")
    warehouse.warehouse_refresh(spark, raw, root)
    assert tuple(warehouse.warehouse_sql(spark, root, count).first()) == (n + 1, dt.date(2030, 1, 1))
    assert before.first().n == n
    with pytest.raises(ParseException):
        warehouse.warehouse_sql(spark, root, "DROP VIEW cleaned_customers")
