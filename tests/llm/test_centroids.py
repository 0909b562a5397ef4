"""Clusters against plain Python with exact integers, on vectors made up for the test."""

import hashlib
import math
import random

import pytest

from payguard.llm.centroids import cluster_vectors


def plain_clusters(rows, size=64, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda v: min(range(len(centroids)), key=lambda i: (away(v, centroids[i]), i))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(assign(v), []).append(v)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    found = [(i, assign(v), away(v, centroids[assign(v)])) for i, v in kept]
    inertia = [sum(d for _, c, d in found if c == n) for n in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found)


def made_up_vectors(n=700):
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(9)]
    rows = [(i, [rng.gauss(x, 0.05) for x in centres[i % 9]]) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(300)]
    return rows + [(-1, None), (-2, []), (-3, [0.5] * 63), (-4, [0.1] * 65), (-5, [math.nan] + [0.0] * 63), (-6, [math.inf] * 64),
                   (-7, [None] + [0.0] * 63), (-8, [0.0] * 64), (-9, [-1000.5] * 64), rows[0]]


def test_clusters_equal_plain_rounds(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    assert sorted(map(tuple, cluster_vectors(frame).collect())) == plain_clusters(rows)


def test_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [0.25] * 64), (2, [0.5] * 64), (2, [0.5] * 64)]
    assert sorted(map(tuple, cluster_vectors(spark.createDataFrame(rows, schema)).collect())) == plain_clusters(rows)


def test_components_too_large_for_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="in size"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")).collect()
