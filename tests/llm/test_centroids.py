"""K-means on whole numbers against plain loops."""

from __future__ import annotations

import random
from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm.centroids import Centroids, assign_clusters, fit_clusters


def nearest(vector, centroids):
    away = [sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)) for c in centroids]
    return away.index(min(away)), min(away)


@pytest.mark.parametrize(("count", "size", "spread"), [(1, 3, 9), (8, 64, 200), (8, 2, 3), (40, 5, 4)])
def test_nearest_with_ties(count, size, spread):
    draw = np.random.default_rng(count)
    centroids = draw.integers(-spread, spread, (count, size))
    centroids[-1] = centroids[0]
    vectors = draw.integers(-spread, spread, (500, size))
    found, distances = Centroids(centroids).nearest(vectors)
    assert list(zip(found.tolist(), distances.tolist(), strict=True)) == [nearest(v, centroids.tolist()) for v in vectors.tolist()]


def expected(vectors, order, count, scale, rounds):
    whole = {k: [floor(scale * x) for x in v] for k, v in vectors.items()}
    centroids = [whole[k] for k in sorted(whole, key=order)][:count]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for v in whole.values():
            groups[nearest(v, centroids)[0]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return {k: nearest(v, centroids) for k, v in whole.items()}, centroids


def test_vectors(spark):
    draw = random.Random(1)
    vectors = {n: [draw.gauss(n % 5, 1) for _ in range(4)] for n in range(300)}
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] + [0.0] * 3, [1e30] * 4]
    rows = [(k, v, 0) for k, v in vectors.items()] + [(1000 + n, v, 0) for n, v in enumerate(odd)]
    data = spark.createDataFrame(rows, "id long, vector array<double>, Distance int").repartition(5)
    order = F.lpad(F.pmod(F.col("id") * 11, F.lit(301)).cast("string"), 3, "0")
    clusters = fit_clusters(data, "vector", order, centroids=6, size=4, scale=100, rounds=4)
    got = assign_clusters(data, "vector", clusters, scale=100)
    assert got.columns == ["id", "vector", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    want, centroids = expected(vectors, lambda k: k * 11 % 301, 6, 100, 4)
    rows = got.collect()
    assert {r.id: (r.cluster, r.distance) for r in rows} == want
    assert len(rows) == len(want)
    for r in rows:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())


def test_few_or_no_vectors(spark):
    same = spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4), (None, [0.5] * 4)], "id long, vector array<float>")
    clusters = fit_clusters(same, "vector", F.col("id").cast("string"), size=4)
    assert len(clusters.centroids) == 3
    got = assign_clusters(same, "vector", clusters).select("cluster", "distance").collect()
    assert [tuple(r) for r in got] == [(0, 0)] * 3
    none = same.limit(0)
    clusters = fit_clusters(none, "vector", F.col("id").cast("string"), size=4)
    assert assign_clusters(none, "vector", clusters).collect() == []
    assert assign_clusters(same, "vector", clusters).collect() == []
