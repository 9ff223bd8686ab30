"""Global order over customer-sized tables without a single-partition window.

A window with no PARTITION BY sorts every row in one task. Instead, rows are cut
into value ranges at approximate quantiles (ties always land in the same range),
each range is ranked by its own window partition, and a tiny per-range table of
row counts and sums supplies the offsets that turn local positions into global
ones. Results equal the single-sort answer exactly; only the work is spread.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_root

ROWS_PER_RANGE = 250_000
MAX_RANGES = 4096


def _range_index(value: Column, cuts: list[float]) -> Column:
    """0 for values above every cut, len(cuts) for values below all; nulls last.

    A balanced tree of comparisons, so the expression stays in generated code
    and costs log2(len(cuts)) comparisons per row.
    """
    def build(lo: int, hi: int) -> Column:
        # Index among cuts[lo:hi] (ascending): the count of cuts strictly above value.
        if lo == hi:
            return F.lit(0)
        mid = (lo + hi) // 2
        above_mid = build(lo, mid) + F.lit(hi - mid)
        return F.when(value < F.lit(cuts[mid]), above_mid).otherwise(build(mid + 1, hi))
    idx = build(0, len(cuts)) if cuts else F.lit(0)
    return F.when(value.isNull(), F.lit(len(cuts) + 1)).otherwise(idx)


def ranged(df: DataFrame, value: str) -> tuple[DataFrame, int]:
    """Add ``_range`` (descending value order) to a checkpointed copy of ``df``.

    Returns the frame and its row count. The frame is checkpointed to the
    shared checkpoint folder because it is read by several jobs (count, cut
    points, ranking) and must not recompute its whole lineage each time.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    stats = df.agg(F.count(F.lit(1)).alias("n")).first()
    n = int(stats["n"])
    ranges = max(1, min(MAX_RANGES, n // ROWS_PER_RANGE))
    cuts: list[float] = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        row = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10 * ranges)
                     .alias("q")).first()
        cuts = sorted(set(float(x) for x in (row["q"] or []) if x is not None))
    return df.withColumn("_range", _range_index(F.col(value).cast("double"), cuts)), n


def _range_offsets(df: DataFrame, value: str) -> DataFrame:
    """Per range: rows and value sum of all earlier ranges (a tiny table)."""
    per_range = df.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"),
                                         F.sum(value).alias("_sum"))
    # This window runs over one row per range (at most MAX_RANGES + 2 rows).
    w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select(
        "_range", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_rows_before"),
        F.sum("_sum").over(w).alias("_sum_before"))


def global_position(df: DataFrame, value: str, tiebreak: list[str]) -> tuple[DataFrame, int]:
    """Add ``position``: 1-based place in (value desc nulls last, tiebreak asc)."""
    df, n = ranged(df, value)
    offsets = F.broadcast(_range_offsets(df, value))
    w = Window.partitionBy("_range").orderBy(F.desc_nulls_last(value), *tiebreak)
    local = df.withColumn("_local", F.row_number().over(w))
    out = local.join(offsets, "_range").withColumn(
        "position", F.col("_local") + F.col("_rows_before"))
    return out.drop("_range", "_local", "_rows_before", "_sum_before"), n


def running_share(df: DataFrame, value: str) -> DataFrame:
    """Add ``cumulative``: sum of ``value`` over rows with value >= this one.

    Tied rows share one cumulative value; a null value gets the sum of all.
    """
    df, _ = ranged(df, value)
    offsets = F.broadcast(_range_offsets(df, value))
    w = (Window.partitionBy("_range").orderBy(F.desc_nulls_last(value))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local_sum", F.sum(value).over(w))
    out = local.join(offsets, "_range").withColumn(
        "cumulative",
        F.coalesce(F.col("_sum_before"), F.lit(Decimal(0)))
        + F.coalesce(F.col("_local_sum"), F.lit(Decimal(0))))
    return out.drop("_range", "_local_sum", "_rows_before", "_sum_before")


def tile_of(position: Column, n: int, tiles: int) -> Column:
    """NTILE: the first n % tiles tiles take one extra row."""
    q, m = divmod(n, tiles)
    big = m * (q + 1)
    first = F.floor((position - 1) / F.lit(q + 1)) + 1
    if q == 0:
        return first.cast("int")
    rest = F.lit(m) + F.floor((position - 1 - F.lit(big)) / F.lit(q)) + 1
    return F.when(position <= F.lit(big), first).otherwise(rest).cast("int")
