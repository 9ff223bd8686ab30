"""The value that held at a moment: each row joined to its key's newest earlier change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_at(points: DataFrame, changes: DataFrame, key: str, at: str, newest: str) -> DataFrame:
    """``points`` with ``newest``: the largest ``newest`` of the key's changes at or before ``at``.

    ``changes`` has ``key``, ``at`` and ``newest``, a struct that starts with the
    time. Both sides are cut into calendar days. Within a day points and changes
    are walked together; what held before the day comes from a table with one row
    per key and day. So a key with very many rows is shared out by time.
    """
    day = F.to_date(at).alias("_day")
    kind = changes.schema[newest].dataType
    carried_names = [c for c in points.columns if c not in (key, at)]
    rest = F.struct(*carried_names).alias("_rest") if carried_names else F.struct(F.lit(0)).alias("_rest")
    rows = points.select(key, at, day, rest, F.lit(None).cast(kind).alias("_change"), F.lit(1).alias("_point"))
    steps = changes.select(key, at, day, F.lit(None).cast(rows.schema["_rest"].dataType).alias("_rest"),
                           F.col(newest).alias("_change"), F.lit(0).alias("_point"))
    together = rows.unionByName(steps)
    within = (Window.partitionBy(key, "_day").orderBy(at, "_point")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = together.groupBy(key, "_day").agg(F.max("_change").alias("_of_day"))
    held = days.select(key, "_day", F.max("_of_day").over(before).alias("_held"))
    walked = together.withColumn("_change", F.max("_change").over(within)).where("_point = 1")
    return walked.join(held, [key, "_day"], "left").select(
        key, at, *[F.col(f"_rest.{c}").alias(c) for c in carried_names],
        F.coalesce("_change", "_held").alias(newest))
