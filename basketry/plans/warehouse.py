"""Batch jobs that write tables: ingest, cleaning, warehouse load and refresh,
CSV export, de-duplication and the analysis batch.

Every written table is a committed snapshot (see ``sources.batch_log``): a
job that dies half-way leaves the previous version readable, and rerunning it
never doubles rows.
"""

from __future__ import annotations

import dataclasses
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import audits, cleaning, customers, defects, products, sales
from basketry.operators.common import OrderData
from basketry.schemas import CLEANED_SCHEMAS, ORDER_LINES, RAW_SCHEMAS
from basketry.sources import csv_io
from basketry.sources.batch_log import (commit_snapshot, committed_batches, read_snapshot,
                                        write_batch)
from basketry.session import checkpoint_root, scratch_path
from basketry.sources.raw import read_raw_tables, read_table, table_path

ISSUE_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("rows", T.LongType()),
])

CLEANED_OUTPUTS = {**CLEANED_SCHEMAS, "orphan_items": ORDER_LINES, "issue_report": ISSUE_REPORT_SCHEMA}

_COUNT_SCHEMA = "table_name string, row_count bigint"


def raw_table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the five raw tables and profile each declared column.

    Any missing or mistyped column raises ``SchemaMismatch`` before a row is
    read. One aggregate pass per table counts rows and nulls per column.
    """
    profiles = []
    for name, schema in RAW_SCHEMAS.items():
        df = read_table(spark, folder, name)
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[
            F.count_if(F.col(f.name).isNull()).alias(f.name) for f in schema.fields])
        cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.col(f.name).alias("null_values")) for f in schema.fields])
        profiles.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                      F.explode(cols).alias("c"))
                        .select("table_name", "c.column_name", "c.data_type", "rows", "c.null_values"))
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


CSV_TABLES = ["accounts", "products", "shop_orders", "order_lines"]


def raw_csv_ingest(spark: SparkSession, csv_folder: str, out_folder: str) -> DataFrame:
    """Turn ``<csv_folder>/<table>`` into typed tables ``<out_folder>/<table>.parquet``; profile them.

    The output is a raw folder that the cleaning jobs read. Headers of all four
    tables are checked before the first one is written.
    """
    tables = {name: csv_io.read_csv_by_name(spark, f"{csv_folder.rstrip('/')}/{name}", RAW_SCHEMAS[name], name)
              for name in CSV_TABLES}
    profiles = []
    for name, df in tables.items():
        df.write.parquet(table_path(out_folder, name))
        profiles.append(audits.column_profile(read_table(spark, out_folder, name), name))
    return reduce(DataFrame.unionByName, profiles)


def cleaned_tables(spark: SparkSession, raw_folder: str, as_of: str = audits.DEFAULT_AS_OF,
                   flagged_lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six outputs of the cleaning job, as lazy DataFrames.

    ``flagged_lines`` (from ``cleaning.flag_orphan_lines``) may be passed in
    already written, so both line outputs share one join.
    """
    raw = read_raw_tables(spark, raw_folder)
    if flagged_lines is None:
        flagged_lines = cleaning.flag_orphan_lines(raw.order_lines, raw.shop_orders)
    items, orphans = cleaning.split_orphan_lines(flagged_lines)
    return {
        "cleaned_customers": raw.accounts,
        "cleaned_products": cleaning.clean_products(raw.products),
        "cleaned_orders": cleaning.clean_orders(raw.shop_orders),
        "cleaned_order_items": items,
        "orphan_items": orphans,
        "issue_report": audits.quality_report(raw.accounts, raw.products, raw.shop_orders,
                                              raw.order_lines, as_of),
    }


def _count_rows(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, _COUNT_SCHEMA)


def clean_and_validate(spark: SparkSession, raw_folder: str, out_root: str,
                       as_of: str = audits.DEFAULT_AS_OF, skip_written: bool = False) -> DataFrame:
    """Write the four cleaned tables, the orphan lines and the issue report.

    Nothing is deduplicated and no row failing an email, discount, quantity or
    date check is dropped. Returns table_name, row_count of what was written.
    With ``skip_written``, tables that already have a committed version are
    kept (used when resuming an interrupted refresh).
    """
    raw = read_raw_tables(spark, raw_folder)
    # The flagged lines feed both cleaned_order_items and orphan_items. They are written
    # once, laid out by the flag, so the line table is joined once and each output
    # reads only its own part.
    flagged = cleaning.flag_orphan_lines(raw.order_lines, raw.shop_orders)
    lines = f"{out_root}/_flagged_items"
    if not (skip_written and committed_batches(spark, lines)):
        commit_snapshot(flagged, lines, ["is_orphan"])
    counts = []
    written = read_snapshot(spark, lines, flagged.schema)
    for name, df in cleaned_tables(spark, raw_folder, as_of, written).items():
        root = f"{out_root}/{name}"
        if not (skip_written and committed_batches(spark, root)):
            commit_snapshot(df, root)
        counts.append((name, read_snapshot(spark, root, CLEANED_OUTPUTS[name]).count()))
    return _count_rows(spark, counts)


def read_cleaned(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest committed cleaned tables under ``root``."""
    return {name: read_snapshot(spark, f"{root}/{name}", schema)
            for name, schema in CLEANED_OUTPUTS.items()}


WAREHOUSE_TABLES = ["cleaned_customers", "cleaned_products", "cleaned_orders", "cleaned_order_items"]


def warehouse_load(spark: SparkSession, sources: dict[str, str], warehouse_root: str) -> DataFrame:
    """Replace each warehouse table with its source; report status, rows and error.

    ``sources`` maps a warehouse table name to the folder of its cleaned table
    (a committed batch-log table). A source that is missing or unreadable fails
    only its own entry, and its warehouse table keeps its previous version.
    """
    report = []
    for name, source in sources.items():
        schema = CLEANED_OUTPUTS.get(name)
        try:
            df = read_snapshot(spark, source, schema)
            if df is None:
                raise FileNotFoundError(f"no committed table at {source}")
            target = f"{warehouse_root}/{name}"
            commit_snapshot(df, target)
            rows = read_snapshot(spark, target, schema).count()
            report.append((name, "loaded", rows, None))
        except Exception as exc:  # one bad source must not stop the others
            report.append((name, "failed", None, f"{type(exc).__name__}: {exc}"[:500]))
    return spark.createDataFrame(report, "table_name string, status string, rows bigint, error string")


def warehouse_sql(spark: SparkSession, warehouse_root: str, statement: str) -> DataFrame:
    """The result of a SELECT statement that names the warehouse tables.

    The four names are bound to the newest committed versions when the statement
    is given, so after a reload the same statement shows the new rows, while a
    result asked for earlier keeps to the version it started from. The names
    become temporary views of the session. Only a query is accepted: the
    statement is read as a subquery, so it cannot change anything.
    """
    for name in WAREHOUSE_TABLES:
        table = read_snapshot(spark, f"{warehouse_root}/{name}", CLEANED_SCHEMAS[name])
        if table is None:
            raise FileNotFoundError(f"{name} has not been loaded into {warehouse_root}")
        table.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")


def input_key(spark: SparkSession, raw_folder: str, as_of: str = audits.DEFAULT_AS_OF) -> str:
    """A key of the raw tables' files (names, sizes, times) and ``as_of``; no content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(raw_folder, name) for name in RAW_SCHEMAS])
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("h")))
    total = files.agg(F.count("h"), F.sum("h")).first()
    return hashlib.sha1(repr((*map(str, total), as_of)).encode()).hexdigest()[:16]


def run_name(done: set[str], key: str) -> str:
    """The run that a refresh with this key continues: numbered by the runs finished before it.

    The last finished run is named again if its inputs are the same and no other
    run has started since; all its steps are then done.
    """
    finished = sorted(step for step in done if step.endswith("-done"))
    number = f"{len(finished):06d}-"
    if finished and finished[-1].split("-")[1] == key and not any(s.startswith(number) for s in done):
        return finished[-1].removesuffix("-done")
    return number + key


def warehouse_refresh(spark: SparkSession, raw_folder: str, warehouse_root: str,
                      run_key: str | None = None, as_of: str = audits.DEFAULT_AS_OF) -> DataFrame:
    """Ingest, clean and load, resumable after a stop.

    Each finished step is recorded in ``<warehouse>/_steps`` under the run key
    (by default derived from the raw files and ``as_of``, so new data starts a
    new run; a key of your own has no hyphen). A restart with the same inputs
    skips recorded steps and redoes the interrupted one; committed snapshots
    mean no table is ever half-written or loaded twice. Schema validation runs
    before any write, so a bad input leaves the warehouse untouched.
    """
    steps = f"{warehouse_root}/_steps"
    key = run_name(set(committed_batches(spark, steps)), run_key or input_key(spark, raw_folder, as_of))
    stage = f"{warehouse_root}/_staging/{key}"
    marker = spark.range(1).select(F.lit(key).alias("run"))

    raw_table_ingest(spark, raw_folder).count()   # raises on a schema mismatch
    if f"{key}-clean" not in committed_batches(spark, steps):
        clean_and_validate(spark, raw_folder, stage, as_of, skip_written=True)
        write_batch(marker, steps, f"{key}-clean")
    targets = WAREHOUSE_TABLES + ["orphan_items", "issue_report"]
    for name in targets:
        step = f"{key}-load-{name}"
        if step in committed_batches(spark, steps):
            continue
        result = warehouse_load(spark, {name: f"{stage}/{name}"}, warehouse_root).first()
        if result["status"] != "loaded":
            raise RuntimeError(f"loading {name} failed: {result['error']}")
        write_batch(marker, steps, step)
    write_batch(marker, steps, f"{key}-done")
    counts = [(name, read_snapshot(spark, f"{warehouse_root}/{name}", CLEANED_OUTPUTS[name]).count())
              for name in targets]
    return _count_rows(spark, counts)


def cleaned_csv_export(spark: SparkSession, raw_folder: str, out_root: str) -> DataFrame:
    """Write each cleaned table as a CSV folder and check the round trip."""
    tables = cleaned_tables(spark, raw_folder)
    report = []
    for name in WAREHOUSE_TABLES:
        path = f"{out_root}/{name}"
        csv_io.write_csv(tables[name], path)
        back = csv_io.read_csv(spark, path, CLEANED_SCHEMAS[name])
        report.append((name, back.count(), csv_io.same_rows(tables[name], back)))
    return spark.createDataFrame(report, "table_name string, rows_written bigint, round_trip_equal boolean")


def dedup_raw_tables(spark: SparkSession, raw_folder: str, out_root: str) -> DataFrame:
    """Write a copy of each raw table without exact repeated rows; report the counts."""
    report = []
    for name, schema in RAW_SCHEMAS.items():
        df = read_table(spark, raw_folder, name)
        root = f"{out_root}/{name}"
        commit_snapshot(audits.dedup_table(df), root)
        report.append((name, df.count(), read_snapshot(spark, root, schema).count()))
    out = spark.createDataFrame(report, "table_name string, rows_in bigint, rows_out bigint")
    return out.withColumn("repeats_removed", F.col("rows_in") - F.col("rows_out"))


ANALYSES = {
    "category_revenue": sales.category_revenue,
    "top_customers": customers.top_customers,
    "monthly_order_counts": sales.monthly_order_counts,
    "never_delivered_customers": customers.never_delivered_customers,
    "over_returned_products": products.over_returned_products,
    "category_return_rate": products.category_return_rate,
    "regional_running_revenue": sales.regional_running_revenue,
    "product_rank_in_category": products.product_rank_in_category,
    "order_gaps": customers.order_gaps,
    "monthly_spend_segments": sales.monthly_spend_segments,
    "value_quartiles": customers.value_quartiles,
    "year_over_year": sales.year_over_year,
    "category_shift": customers.category_shift,
    "revenue_concentration": customers.revenue_concentration,
    "cohort_retention": customers.cohort_retention,
    "product_pairs": products.product_pairs,
}


def analysis_batch(spark: SparkSession, cleaned: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Run the sixteen warehouse analyses over cleaned tables; one table each."""
    d = OrderData.from_cleaned(cleaned["cleaned_customers"], cleaned["cleaned_products"],
                               cleaned["cleaned_orders"], cleaned["cleaned_order_items"])
    # Nearly every analysis reads the lines, and telling them from orphans takes a join: they are stored once.
    stored = f"{scratch_path(spark, 'analysed-lines')}/rows"
    d.lines.write.parquet(stored)
    d = dataclasses.replace(d, lines=spark.read.schema(d.lines.schema).parquet(stored))
    # Whole orders are dealt over tasks that grow in number with the lines, so that one task's lines don't.
    d = dataclasses.replace(d, lines=d.lines.repartition(products.pairing_tasks(d), "order_id"))
    # Six analyses start from per-order revenue: aggregate the lines once and
    # keep the result in the shared checkpoint folder for all of them.
    checkpoint_root(spark)
    shared = sales.per_order_purchase_revenue(d).checkpoint(eager=True)
    d = dataclasses.replace(d, order_revenue=shared)
    report = []
    for name, analysis in ANALYSES.items():
        root = f"{out_root}/{name}"
        result = analysis(d)
        commit_snapshot(result, root)
        report.append((name, read_snapshot(spark, root, result.schema).count()))
    return spark.createDataFrame(report, "table_name string, rows bigint")


def defect_injection(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                     seed: int = 0) -> DataFrame:
    """Write defective copies of the four tables; report rows changed per defect.

    Each defective table is written once with its defect flags, then the
    flags are counted from the written copy and the table is republished
    without them, so the counts always describe exactly the rows written.
    """
    out, flags = defects.inject_defects(tables, seed)
    report = []
    for name, df in out.items():
        staged = f"{out_root}/_flagged/{name}"
        commit_snapshot(df, staged)
        written = read_snapshot(spark, staged, df.schema)
        commit_snapshot(written.select(*tables[name].columns), f"{out_root}/{name}")
        mine = [(d, col) for d, (t, col) in flags.items() if t == name]
        counts = written.agg(*[F.count_if(col).alias(d) for d, col in mine]).first()
        report += [(d, name, int(counts[d])) for d, _ in mine]
    return spark.createDataFrame(report, "defect string, table_name string, rows_changed bigint")
