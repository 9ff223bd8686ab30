"""Fast estimates for dashboards, and reproducible samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna sketches (``percentile_approx``): both merge per-task
sketches instead of shuffling the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.measures import purchased_units
from basketry.operators.common import OrderData, known_order_lines
from basketry.operators.copies import numbered_copies, uniform
from basketry.operators.customers import customer_revenue
from basketry.operators.products import basket_counts, pair_counts, pairing_tasks
from basketry.schemas import LINE_COLUMNS

# Relative standard error of the distinct-count sketches: 1%, so a 5% bound
# holds with a wide margin.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(d: OrderData) -> DataFrame:
    """Estimated distinct customers (UNKNOWN counts as one) per order month."""
    return (d.orders.where(F.col("order_ts").isNotNull())
            .groupBy(F.date_format("order_ts", "yyyy-MM").alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                 .alias("active_customers")))


def approx_distinct_products_per_region(d: OrderData) -> DataFrame:
    """Estimated distinct products bought (purchase lines) per region."""
    lines = d.lines.where(F.col("quantity") > 0).select("order_id", "product_id")
    pairs = d.orders.select("order_id", "region_code").join(lines, "order_id")
    return pairs.groupBy("region_code").agg(
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("distinct_products"))


def approx_value_quartile_cutoffs(d: OrderData) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of customer lifetime value."""
    totals = customer_revenue(d).where(F.col("revenue").isNotNull())
    probs = [0.25, 0.5, 0.75]
    cuts = totals.agg(F.percentile_approx(F.col("revenue").cast("double"), probs,
                                          QUANTILE_ACCURACY).alias("q"))
    return cuts.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("percentile"),
                                              F.col("q").alias("cutoff"))).alias("z")) \
        .select(F.col("z.percentile").alias("percentile"), F.col("z.cutoff").alias("cutoff"))


def approx_top_products(d: OrderData, n: int = 20) -> DataFrame:
    """The n products with the most purchased units, ranked.

    Units are summed with map-side partial aggregation and the top n is taken
    per task before the final merge, so one pass over the lines suffices.
    """
    units = (known_order_lines(d, "order_id", "product_id", "quantity")
             .groupBy("product_id").agg(F.sum(purchased_units()).alias("units"))
             .where(F.col("units") > 0))
    top = units.orderBy(F.desc("units"), "product_id").limit(n)
    w = Window.orderBy(F.desc("units"), "product_id")  # at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id",
                      F.col("units").cast("double").alias("units"))


def approx_frequent_pairs(d: OrderData, support: int = 20) -> DataFrame:
    """Pairs bought together at least ``support`` times.

    A-priori pruning: a pair's count is at most L_a x M, where L_a is the
    product's number of lines and M the largest number of lines one product
    has in one order. Products that cannot reach the support are dropped before
    pairs are formed, so only candidate pairs are counted (exactly).
    """
    baskets = basket_counts(d)
    stats = baskets.groupBy("product_id").agg(F.sum("n").alias("lines"), F.max("n").alias("m"))
    biggest = stats.agg(F.max("m").alias("m")).first()["m"] or 0
    candidates = stats.where(F.col("lines") * F.lit(biggest) >= F.lit(support)).select("product_id")
    kept = baskets.join(candidates, "product_id", "left_semi")
    return (pair_counts(kept, tasks=pairing_tasks(d)).where(F.col("times") >= F.lit(support))
            .select("product_a", "product_b", F.col("times").cast("double").alias("times_bought_together")))


def sampled_line_audit(order_lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each line row independently with chance ``fraction``.

    Draws come from a hash of (seed, row content, copy number), so every copy of
    a repeated row has its own draw and the sample does not depend on
    partitioning or file layout.
    """
    rows = numbered_copies(order_lines.select(*LINE_COLUMNS))
    return rows.where(uniform(seed, *map(F.col, rows.columns)) < fraction).drop("_copy")
