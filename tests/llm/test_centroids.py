"""Vector clusters against a plain loop in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from basketry.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_clusters(rows, clusters, rounds, components):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    middles = [v for _, v in by_hash[:clusters]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middles))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(closest(v)[1], []).append(v)
        for k, found in members.items():
            middles[k] = [sum(column) // len(found) for column in zip(*found)]
    placed = [(i, *closest(v)[::-1]) for i, v in kept]
    inertia = {k: sum(d for _, c, d in placed if c == k) for k in range(len(middles))}
    return sorted((i, k, d, inertia[k], sum(inertia.values()), middles[k]) for i, k, d in placed)


def found(df, **options):
    return sorted(tuple(row) for row in centroids.clustered(df, **options).collect())


def test_equals_a_plain_loop(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(i % 4, 0.6) for _ in range(64)]) for i in range(300)]
    # Equal vectors, and vectors that can't be used.
    rows += [(1000 + i, rows[0][1]) for i in range(40)]
    rows += [(2000, None), (2001, [1.0]), (2002, [math.nan] * 64), (2003, [None] * 64),
             (2004, [math.inf] * 64), (2005, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    assert found(df) == plain_clusters(exact, 16, 3, 64)
    assert found(df.repartition(7)) == found(df)


def test_ties_go_to_the_lower_number_and_empty_centroids_stay(spark):
    # Two vectors start at the same place: the second centroid never gets a member.
    rows = [(i, [1.0, -0.01]) for i in range(5)]
    df = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    got = found(df, clusters=3, components=2)
    assert got == [(i, 0, 0, 0, 0, [64, -1]) for i in range(5)]


def test_few_vectors_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5], 0), (1, [0.5, 0.5], 0), (None, [9.0, 9.0], 0)], SCHEMA)
    assert centroids.clustered(df, components=2).count() == 3
    empty = centroids.clustered(df.where("vec_id = 7"), components=2)
    assert empty.count() == 0
    assert empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def test_other_columns_do_not_matter(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0], 0) for i in range(9)], SCHEMA)
    more = df.selectExpr("*", "'x' as EMBEDDING", "1 as cluster", "2 as _0")
    assert found(more, components=2, clusters=3) == found(df, components=2, clusters=3)
