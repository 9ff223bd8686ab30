"""Product bundles: connected components of the frequent co-purchase graph.

A bundle is named by its smallest product id, whatever the order of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.common import OrderData
from basketry.operators.graph import connected_components
from basketry.operators.products import basket_counts, pair_counts, pairing_tasks


def product_bundle_groups(d: OrderData, min_support: int = 20) -> DataFrame:
    """product_id, group_id (smallest id in its component), group_size."""
    edges = pair_counts(basket_counts(d), tasks=pairing_tasks(d)).where(F.col("times") >= F.lit(min_support)) \
        .select(F.col("product_a").alias("a"), F.col("product_b").alias("b"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("group_id"), "group_size")
