"""Saved topic models, renumbered clusters, clusters of users and trends."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import cohort, reports
from postlens.operators.joins import join_split_hot_keys
from postlens.operators.kmeans import EmptySampleError
from postlens.operators.matching import best_pairs, renumber
from postlens.plans import models, topics
from postlens.sources.posts import read_posts
from postlens.sources.tables import TableSet

AT = datetime(2025, 5, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def posts(spark, data_root):
    return read_posts(spark, f"{data_root}/sf0.001/posts.parquet")


def made_posts(spark, rows):
    """Posts from (id, username, caption); all made up."""
    schema = "id long, username string, desc_image string, source_image string, created_at timestamp, updated_at timestamp"
    return spark.createDataFrame([(*r, None, AT, AT) for r in rows], schema)


@pytest.mark.parametrize("size", range(1, 7))
def test_best_pairs_against_all_orders(size):
    draw = random.Random(size)
    for _ in range(60):
        weights = [[draw.choice([0, 0, 1, 2, 5, 40]) for _ in range(size)] for _ in range(size)]
        chosen = best_pairs(weights)
        assert sorted(chosen) == list(range(size))
        best = max(sum(weights[r][c] for r, c in enumerate(p)) for p in permutations(range(size)))
        assert sum(weights[r][c] for r, c in enumerate(chosen)) == best


def test_numbers_for_clusters_without_an_earlier_one():
    shared = {(0, 5): 3, (1, 5): 9, (2, 0): 1}
    assert renumber([0, 1, 2, 3], shared, [0, 1, 5]) == {1: 5, 2: 0, 0: 2, 3: 3}
    assert renumber([0, 1], {}, []) == {0: 0, 1: 1}
    assert renumber([], {}, [1]) == {}


def test_recluster_keeps_as_many_labels_as_possible(spark):
    new = spark.createDataFrame([(n, n % 3) for n in range(30)] + [(0, 0), (99, 1)], "id long, cluster int")
    old = spark.createDataFrame([(n, (n + 1) % 3 + 4 if n < 27 else 9) for n in range(30)], "id long, cluster int")
    rows = models.recluster_posts(new, old).collect()
    assert len(rows) == 32
    assert all(r.cluster == (r.id + 1) % 3 + 4 for r in rows if r.id < 27)
    assert [(r.previous, r.cluster) for r in rows if r.id == 99] == [(None, 6)]


def test_saved_model_labels_other_posts(spark, posts, tmp_path):
    store = TableSet(spark, str(tmp_path / "model"))
    version = models.fit_model(posts, store, k=4)
    # Everything below reads the saved tables only.
    model = models.load_model(TableSet(spark, str(tmp_path / "model")))
    assert store.latest_run() == version and len(model.centres.labels) == 4
    flagged = cohort.with_sample_flag(posts)
    rows = models.label_posts(flagged, model).select("id", "desc_image", "username", "in_sample", "cluster").collect()
    assert len(rows) == cohort.nonblank_posts(posts).count()
    assert sum(r.in_sample for r in rows) == cohort.active_user_posts(posts).count()
    assert any(r.username is None for r in rows)
    labels = {}
    for r in rows:
        assert 0 <= r.cluster < 4
        assert labels.setdefault(r.desc_image, r.cluster) == r.cluster

    centres = np.zeros((4, 1 + model.vocabulary.count()))
    index = {r.term: n for n, r in enumerate(model.vocabulary.collect())}
    for r in model.centres.table.collect():
        centres[r.cluster, index[r.term]] = r.weight
    for r in rows[:50]:
        vector = np.zeros(centres.shape[1])
        for token in r.desc_image.lower().split():
            if token in index:
                vector[index[token]] += 1
        away = ((centres - vector) ** 2).sum(axis=1)
        assert away[r.cluster] == pytest.approx(away.min())

    made = made_posts(spark, [(1, None, "never seen before"), (2, "x", " "), (3, "x", None)])
    assert [r.id for r in models.label_posts(made, model).collect()] == [1]


def test_labelling_shuffles_nothing(spark, posts, tmp_path):
    store = TableSet(spark, str(tmp_path))
    model = models.load_model(store, models.fit_model(posts, store, k=2))
    plan = models.label_posts(posts, model)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_empty_sample_is_an_error(spark, tmp_path):
    few = made_posts(spark, [(1, "ana", "dog")])
    with pytest.raises(EmptySampleError):
        models.fit_model(few, TableSet(spark, str(tmp_path / "none")))
    with pytest.raises(EmptySampleError):
        models.cluster_users(few)


def test_users_with_the_same_mix_share_a_cluster(spark):
    rows = []
    for user, caption, times in [
        ("ana", "dog cat dog", 1),
        ("ben", "dog cat dog", 3),
        ("Ben", "dog dog cat dog cat dog", 7),
        ("cy", "sun sea", 2),
        ("di", "sea sun", 5),
        ("eve", "!!! 123", 2),
    ]:
        rows += [(len(rows), user, caption)] * times
    found = {r.username: (r.posts, r.cluster) for r in models.cluster_users(made_posts(spark, rows), k=3, min_posts=1).collect()}
    assert {u: n for u, (n, _) in found.items()} == {"ana": 1, "ben": 3, "Ben": 7, "cy": 2, "di": 5, "eve": 2}
    cluster = {u: c for u, (_, c) in found.items()}
    assert cluster["ana"] == cluster["ben"] == cluster["Ben"]
    assert cluster["cy"] == cluster["di"]
    assert len({cluster["ana"], cluster["cy"], cluster["eve"]}) == 3


def test_trends_use_months_of_utc(spark):
    rows = [
        (0, "2025-03-31 23:30:00", "ana"),
        (0, "2025-03-01 00:00:00", "ana"),
        (2, "2025-03-15 00:00:00", "Ana"),
        (2, "2025-04-01 00:00:00", "ben"),
    ]
    rows = [(c, datetime.fromisoformat(t).replace(tzinfo=timezone.utc), u) for c, t, u in rows]
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = [
        (date(2025, 3, 1), 0, 2, 1, 2 / 3),
        (date(2025, 3, 1), 2, 1, 1, 1 / 3),
        (date(2025, 4, 1), 0, 0, 0, 0.0),
        (date(2025, 4, 1), 2, 1, 1, 1.0),
    ]
    try:
        for name in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            labelled = spark.createDataFrame(rows, "cluster int, created_at timestamp, username string")
            assert sorted(map(tuple, reports.cluster_trends(labelled).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert reports.cluster_trends(labelled.limit(0)).collect() == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_one_very_active_user(spark, how):
    big = spark.range(3000).select(
        F.when(F.col("id") < 2000, "hot").when(F.col("id") < 2500, F.concat(F.lit("u"), F.col("id") % 7)).alias("user"), "id"
    )
    keyed = big.where("user is not null and user != 'u3'").groupBy("user").agg(F.count("*").alias("n"))
    got = join_split_hot_keys(big, keyed, "user", "n", partitions=4, min_hot_rows=100, how=how, spread_by=["id"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, big.join(keyed, "user", how).select("user", "n", "id").collect()), key=str)


def test_sample_reads_posts_once_after_the_count(posts):
    plan = cohort.active_user_posts(posts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
