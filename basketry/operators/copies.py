"""Telling exact repeated rows apart, so that each can be treated on its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group of more copies than this is split, and its parts are spread over tasks.
COPY_CHUNK = 4096


def numbered_copies(df: DataFrame) -> DataFrame:
    """Every row with ``_copy``: 0, 1, ... within each group of equal rows.

    Equal rows are counted before they move and written out again in parts, so a
    group that holds a large share of the table never meets in one task. The
    result does not depend on partitioning.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = groups.select("*", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPY_CHUNK))).alias("_part"))
    spread = parts.where("_part = 0").unionByName(
        parts.where("_part > 0").repartition("_part", *df.columns))
    first = F.col("_part") * COPY_CHUNK
    last = F.least(F.col("_n"), first + COPY_CHUNK) - 1
    return spread.select(*df.columns, F.explode(F.sequence(first, last)).alias("_copy"))


def uniform(seed: int, *parts: Column) -> Column:
    """A uniform [0, 1) draw from a hash of the seed and the given values."""
    h = F.xxhash64(F.lit(seed), *parts)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
