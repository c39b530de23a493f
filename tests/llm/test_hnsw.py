"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from postlens.llm.hnsw import nearest


def test_recall_and_scores(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 24))
    vectors = [(n, (centres[n % 12] + draw.normal(size=24) * (0.05 if n % 2 else 1)).tolist()) for n in range(6000)]
    vectors += [(6000 + n, vectors[40][1]) for n in range(50)]
    odd = [(7000, None), (7020, [0.0] * 24), (7040, [float("nan")] * 24), (7060, [None] + [1.0] * 23), (None, [1.0] * 24), (7080, [float("inf")] * 24)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(5)
    rows = nearest(frame, frame.where("vec_id % 20 = 0"), count=20).collect()
    x = np.array([v for _, v in vectors])
    found = {}
    for r in rows:
        assert abs(r["score"] - x[r["query_id"]] @ x[r["vec_id"]]) < 1e-9 and r["query_id"] != r["vec_id"]
        found.setdefault(r["query_id"], []).append((r["rank"], -r["score"], r["vec_id"]))
    assert set(found) == {n for n in range(6050) if n % 20 == 0}
    hits = 0
    for query, results in found.items():
        results.sort()
        assert [r[0] for r in results] == list(range(1, 21))
        assert [r[1:] for r in results] == sorted(r[1:] for r in results)
        scores = x @ x[query]
        scores[query] = -np.inf
        hits += sum(-r[1] >= np.sort(scores)[-20] - 1e-9 for r in results)
    assert hits / (20 * len(found)) >= 0.9


def test_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest(frame, frame.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 4.0), (0, 2, 2, 4.0)]
    assert nearest(frame.limit(0), frame.limit(0)).collect() == []


def test_large_group_of_copies(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(4000, 16))
    x[::2] = x[0]
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = nearest(frame, frame.where("vec_id in (0, 1000) or vec_id % 40 = 1"), count=20).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, ids in found.items():
        scores = np.round(x @ x[query], 9)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores))[:20].tolist()
        if query % 2 == 0:
            assert ids == best
        hits += len(set(ids) & set(best))
    assert len(found) == 102 and hits / (20 * len(found)) >= 0.9


def test_recall_without_clusters(spark):
    """Random vectors have no near neighbours that links could lead to."""
    draw = np.random.default_rng(11)
    x = draw.normal(size=(24_000, 64))
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = nearest(frame, frame.where("vec_id % 100 = 0")).collect()
    bars = {q: np.sort(np.delete(x @ x[q], q))[-20] - 1e-9 for q in range(0, len(x), 100)}
    assert len(rows) == 20 * len(bars)
    assert sum(r["score"] >= bars[r["query_id"]] for r in rows) / len(rows) >= 0.9
