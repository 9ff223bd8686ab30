"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Vectors are scaled to whole numbers once, so distances and centroids do not
depend on how rows are spread over tasks. The centroids are few and of fixed
length: every round writes them into the query as literals and gets back one row
of column sums per cluster. No vector leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import pick, stored

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
SCALE = 64
# Squared distances over 64 components of at most this size fit in a long.
LARGEST = float(1 << 27)


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """vec_id and vector: floor(scale * x) for every component x of ``embedding``.

    Left out are vectors that are null, of another length, or with a component
    that is null, not finite or larger than LARGEST once scaled.
    """

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * F.lit(float(scale))
        return F.when(F.abs(scaled) <= F.lit(LARGEST), F.floor(scaled))

    rows = pick(vectors, "vec_id", "embedding").where(F.size("embedding") == components)
    return (rows.select("vec_id", F.transform("embedding", whole).alias("vector"))
            .where(~F.exists("vector", lambda x: x.isNull())))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters)
    return [list(row["vector"]) for row in chosen.collect()]


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """distance (squared) and cluster of the closest centroid; the lower number wins a tie."""

    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(vector, F.lit(centroid).cast("array<bigint>"), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid moved to the floored mean of its vectors; one without vectors stays."""
    sums = (vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
            .groupBy("cluster").agg(F.count("vector").alias("n"), *[
                F.sum(F.get("vector", F.lit(i))).alias(f"c{i}") for i in range(len(centroids[0]))]))
    after = list(centroids)
    for row in sums.collect():
        after[row["cluster"]] = [row[f"c{i}"] // row["n"] for i in range(len(centroids[0]))]
    return after


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
              components: int = COMPONENTS, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid: one row per usable vector.

    ``whole_vectors`` says which vectors are usable. The inertias are the squared
    distances summed over the cluster and over all rows. With fewer vectors than
    ``clusters`` each starts a cluster of its own; without any the result is
    empty. Repeated rows count each time, equal vectors share a cluster, and
    other columns are ignored.
    """
    whole = stored(whole_vectors(vectors, components, scale), "whole-vectors")
    centroids = first_centroids(whole, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(whole, centroids)
    # A stand-in keeps the columns' types when there is nothing to assign.
    centroids = centroids or [[0] * components]
    placed = stored(whole.select("vec_id", nearest(F.col("vector"), centroids).alias("at"))
                    .select("vec_id", "at.cluster", "at.distance"), "vector-clusters")
    sums = {row["cluster"]: row["total"] for row in
            placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertias = F.lit([sums.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    places = F.array(*[F.lit(c).cast("array<bigint>") for c in centroids])
    return placed.select("vec_id", "cluster", "distance", F.get(inertias, F.col("cluster")).alias("cluster_inertia"),
                         F.lit(sum(sums.values())).cast("bigint").alias("inertia"),
                         F.get(places, F.col("cluster")).alias("centroid"))
