"""Centroid clustering: exact results, and blocks that need few comparisons when vectors lie in clusters."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np

from tessera.llm.centroids import candidates, cluster, curve_positions


def plain_clusters(rows, count, rounds, size, scale):
    """The same clusters from integers alone, one vector at a time."""
    points = [(k, [int(np.floor(scale * float(x))) for x in v]) for k, v in rows
              if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [p for _, p in sorted(points, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:count]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, point in points:
            own[nearest(point)[1]].append(point)
        centroids = [[sum(x) // len(group) for x in zip(*group, strict=True)] if group else old for group, old in zip(own, centroids, strict=True)]
    return sorted((k, nearest(p)[1], nearest(p)[0]) for k, p in points), centroids


def test_curve_visits_neighbours():
    places = np.array(list(itertools.product(range(8), repeat=3)))
    path = places[np.argsort(curve_positions(places, 3))]
    assert len(set(curve_positions(places, 3).tolist())) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_far_centroids():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-60, 60, (12, 4)).astype(float)
    for _ in range(200):
        points = rng.integers(-60, 60, 4) + rng.integers(0, 15, (30, 4))
        near = candidates(points.min(axis=0), points.max(axis=0), centroids)
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert set(distances.argmin(axis=1)) <= set(near)
    one = candidates(centroids[0] - 1, centroids[0] + 1, centroids)
    assert 0 in one and len(one) < 4


def test_odd_vectors(spark):
    rng = np.random.default_rng(8)
    rows = [(int(k), rng.normal(size=4).round(1).tolist()) for k in rng.permutation(400)]
    rows += [(1000 + k, [0.5, -0.5, 0.0, 1.0]) for k in range(300)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [1.0, None, 0.0, 0.0]), (2004, [1.0, float("nan"), 0.0, 0.0]), (2005, [float("inf")] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS position", "2 AS cluster").repartition(5)
    found, about = cluster(vectors, count=6, rounds=3, size=4)
    expected, centroids = plain_clusters(rows, 6, 3, 4, 64)
    assert sorted(map(tuple, found.collect())) == expected
    assert [r.centroid for r in about.orderBy("cluster").collect()] == centroids
    assert about.selectExpr("sum(n)", "sum(inertia)").first()[:] == (700, sum(d for *_, d in expected))
    assert cluster(vectors.where("false"))[0].count() == 0
    assert cluster(vectors.where("vec_id < 3"), size=4)[1].count() == 3


def test_stored_embeddings(spark, sf0001):
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    expected, _ = plain_clusters([(r.vec_id, r.embedding) for r in vectors.collect()], 16, 3, 64, 64)
    assert sorted(map(tuple, cluster(vectors)[0].collect())) == expected
