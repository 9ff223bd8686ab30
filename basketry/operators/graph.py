"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """node, component: the smallest node id reachable from each linked node.

    Every node points at smaller nodes. Each round first moves a node's pointers
    to the smallest node its targets point at, then hangs all of a node's targets
    under the smallest one. Paths shorten by a constant factor per round, so a
    chain of n nodes takes about log(n) rounds; the rounds end when nothing moves.
    Only pointers are shuffled, and a hub's incoming pointers never gather in one
    group: a hub that is the smallest of its component has no row to join.

    Self-links and null ends are ignored; repeated links count once.
    """
    checkpoint_root(edges.sparkSession)
    pointers = _pointers(edges.select(F.col(src).alias("x"), F.col(dst).alias("y"))).checkpoint()
    state = _state(pointers)
    while state[0]:
        pointers = _hang_targets(_follow_targets(pointers)).checkpoint()
        updated = _state(pointers)
        if updated == state:
            break
        state = updated
    smallest = pointers.groupBy("node").agg(F.min("target").alias("component"))
    roots = pointers.select(F.col("target").alias("node")).distinct() \
        .join(smallest.select("node"), "node", "left_anti")
    return smallest.unionByName(roots.select("node", F.col("node").alias("component")))


def _pointers(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("x") != F.col("y"))
            .select(F.greatest("x", "y").alias("node"), F.least("x", "y").alias("target"))
            .distinct())


def _follow_targets(pointers: DataFrame) -> DataFrame:
    lowest = pointers.groupBy(F.col("node").alias("target")).agg(F.min("target").alias("lower"))
    return (pointers.join(lowest, "target", "left")
            .select("node", F.coalesce("lower", "target").alias("target")).distinct())


def _hang_targets(pointers: DataFrame) -> DataFrame:
    lowest = pointers.groupBy("node").agg(F.min("target").alias("lower"))
    several = pointers.join(lowest, "node").where(F.col("target") != F.col("lower"))
    return (lowest.select("node", F.col("lower").alias("target"))
            .unionByName(several.select(F.col("target").alias("node"),
                                        F.col("lower").alias("target")))
            .distinct())


def _state(pointers: DataFrame) -> tuple:
    """Row count and two order-free checksums: equal when no pointer has moved."""
    row = pointers.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "target")),
                       F.sum(F.xxhash64("target", "node").cast("decimal(20,0)"))).first()
    return tuple(row)
