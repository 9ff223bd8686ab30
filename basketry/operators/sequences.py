"""Previous event per key in time order, without putting a whole key in one task.

A window partitioned by customer sends every order of a customer to one task;
one bulk buyer can hold a large share of all orders. Here rows are windowed per
(key, time slice); only the first row of each slice needs the previous slice's
last time, which comes from a small table of one row per (key, slice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import epoch_micros

SLICE_SECONDS = 3600
# Rows without a time come before all others. They are dealt out over slices of their own.
_NULL_SLICE = -(1 << 62)
_NULL_SLICES = 4096


def previous_time(df: DataFrame, key: str, ts: str, out: str = "previous_ts",
                  tiebreak: list[str] | None = None, per_key: DataFrame | None = None,
                  slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add ``out``: ``ts`` of the key's preceding row in ``ts`` order, nulls first.

    Rows with equal times are ordered by ``tiebreak``. The result equals
    ``lag(ts)`` over a window partitioned by ``key``. Columns of ``per_key``
    (one row per key, e.g. a per-customer flag) are attached through the small
    slice table, so the large side is joined only once, on (key, slice).
    """
    order = [F.asc_nulls_first(ts)] + [F.col(c) for c in (tiebreak or [])]
    # The order among null times doesn't matter: what precedes or follows one is null.
    undated = F.lit(_NULL_SLICE) + F.pmod(F.hash(*df.columns), F.lit(_NULL_SLICES))
    sliced = df.withColumn("_slice", F.coalesce(
        F.floor(epoch_micros(F.col(ts)) / F.lit(slice_seconds * 1_000_000)), undated))
    w_in = Window.partitionBy(key, "_slice").orderBy(*order)
    local = (sliced.withColumn("_prev_local", F.lag(ts).over(w_in))
             .withColumn("_pos", F.row_number().over(w_in)))
    # One row per (key, slice): the previous slice's last time.
    slices = sliced.groupBy(key, "_slice").agg(F.max(ts).alias("_last"))
    w_slices = Window.partitionBy(key).orderBy("_slice")
    slices = slices.select(key, "_slice", F.lag("_last").over(w_slices).alias("_prev_slice_last"))
    if per_key is not None:
        slices = slices.join(per_key, key, "left")
    joined = local.join(slices, [key, "_slice"], "left")
    return (joined.withColumn(out, F.when(F.col("_pos") == 1, F.col("_prev_slice_last"))
                              .otherwise(F.col("_prev_local")))
            .drop("_slice", "_prev_local", "_pos", "_prev_slice_last"))
