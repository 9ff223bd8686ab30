"""Tables built from batches, safe to replay and to restart.

A batch table lives in one folder:

- ``<root>/data/batch=<id>/``: the rows a batch contributed. A batch id is
  written once: applying an already committed batch again is a no-op.
- ``<root>/_commits/``: an append-only log of committed batch ids. A batch
  counts only after its commit row is written, so a job killed half-way
  through a write leaves nothing visible; the rerun overwrites the partial
  folder and commits it.

Readers see the union of committed batches. Snapshots (a whole table replaced
at once) are the special case of one batch per version; ``read_snapshot``
returns the newest committed one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException:
        return None


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Committed batch ids (a short list: one entry per batch, not per row)."""
    commits = _commits(spark, root)
    if commits is None:
        return []
    return sorted({r["batch"] for r in commits.select("batch").distinct().collect()})


def write_batch(df: DataFrame, root: str, batch: str, partition_by: list[str] | None = None) -> bool:
    """Write and commit one batch; False (and nothing written) if already committed.

    A folder left by an attempt that died before committing is overwritten.
    ``partition_by`` lays the batch out in sub-folders so readers can prune.
    """
    spark = df.sparkSession
    commits = _commits(spark, root)
    if commits is not None and not commits.where(F.col("batch") == batch).isEmpty():
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/data/batch={batch}")
    spark.createDataFrame([(batch, dt.datetime.now())], _COMMIT_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    return True


def _base(spark: SparkSession, root: str) -> str | None:
    """Id of the newest committed compaction (the last batch it includes)."""
    bases = committed_batches(spark, f"{root}/_compacted")
    return bases[-1] if bases else None


def _read(spark: SparkSession, base_path: str, paths: list[str], schema: T.StructType) -> DataFrame:
    # One base folder for all paths, so partition sub-folders are discovered alike.
    return (spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            .select(*schema.fieldNames()))


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: str | None = None) -> DataFrame:
    """Union of all committed batches (only those with ids below ``before``, if given).

    After a compaction, its base table stands in for every batch up to the
    base id, and only later batches are read on top of it. Batches are never
    deleted, so a reader looking further back than the base still can.
    """
    base = _base(spark, root)
    if base is not None and before is not None and base >= before:
        base = None
    batches = [b for b in committed_batches(spark, root)
               if (before is None or b < before) and (base is None or b > base)]
    frames = []
    if base is not None:
        frames.append(_read(spark, f"{root}/_compacted/data",
                            [f"{root}/_compacted/data/batch={base}"], schema))
    if batches:
        frames.append(_read(spark, f"{root}/data", [f"{root}/data/batch={b}" for b in batches], schema))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def compact(spark: SparkSession, root: str, schema: T.StructType, reduce) -> str | None:
    """Fold all committed batches into one base with ``reduce`` (log -> smaller log).

    ``reduce`` must keep the log's schema and meaning, e.g. keep only the
    newest row per key. Returns the id of the last batch folded in. Running it
    again without new batches is a no-op.
    """
    batches = committed_batches(spark, root)
    if not batches or batches[-1] == _base(spark, root):
        return _base(spark, root)
    upto = batches[-1]
    folded = reduce(read_batches(spark, root, schema)).select(*schema.fieldNames())
    write_batch(folded, f"{root}/_compacted", upto)
    return upto


def commit_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of a whole table; earlier versions stay readable until then."""
    spark = df.sparkSession
    versions = committed_batches(spark, root)
    version = f"{(int(versions[-1]) + 1) if versions else 1:012d}"
    write_batch(df, root, version, partition_by)
    return version


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version of a table, or None if there is none."""
    versions = committed_batches(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/data/batch={versions[-1]}")


def commit_tables(tables: dict[str, DataFrame], root: str) -> str:
    """Write a new version of several tables that appears as a whole or not at all.

    Every attempt writes into a folder of its own, and one commit row makes all its
    tables the newest version. Older versions stay until their owner deletes them
    (see ``superseded_versions``).
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"{len(committed_batches(spark, root)) + 1:012d}-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        df.write.parquet(f"{root}/data/{version}/{name}")
    spark.createDataFrame([(version, dt.datetime.now())], _COMMIT_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{root}/_commits")
    return version


def read_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame] | None:
    """The newest version written by ``commit_tables``, or None if there is none."""
    versions = committed_batches(spark, root)
    if not versions:
        return None
    return {name: spark.read.schema(schema).parquet(f"{root}/data/{versions[-1]}/{name}")
            for name, schema in schemas.items()}


def superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of older versions that ``commit_tables`` has replaced; nothing reads them any more."""
    return [f"{root}/data/{version}" for version in committed_batches(spark, root)[:-1]]


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: each row's file and its index in that file.

    Together they give the stored order of rows however the files are split
    into tasks, which jobs use to replay records in the order they were sent.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
