"""Fit-dependent queries, checked against brute-force NumPy versions and
the laws a fit must obey."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import kmeans
from postlens.plans import topics
from postlens.sources.posts import read_posts


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return topics.Corpus(read_posts(spark, f"{data_root}/sf0.001/posts.parquet"))


def _dense(corpus):
    """Every sample row as a dense NumPy vector over the vocabulary."""
    terms = sorted(r["term"] for r in corpus.vocabulary.collect())
    index = {t: i for i, t in enumerate(terms)}
    keys = [(r["id"], r["text_key"], r["copies"]) for r in corpus.docs.collect()]
    pos = {(i, t): j for j, (i, t, _) in enumerate(keys)}
    x = np.zeros((len(keys), len(terms)))
    for r in corpus.doc_terms.collect():
        x[pos[(r["id"], r["text_key"])], index[r["term"]]] = r["n"]
    rows = np.repeat(x, [c for _, _, c in keys], axis=0)
    return terms, index, rows


def _silhouette(x, labels):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    out = []
    for i, li in enumerate(labels):
        own = labels == li
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != li)
        out.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(out))


def test_fit_laws_and_scores_match_brute_force(corpus):
    fitted, scores = topics.fit_and_score(corpus, k=8)
    terms, index, x = _dense(corpus)
    maxima = x.max(axis=0)
    centres = np.zeros((len(fitted.labels), len(terms)))
    for r in fitted.table.collect():
        assert r["term"] in index
        assert 0 < r["weight"] <= maxima[index[r["term"]]] + 1e-9
        centres[r["cluster"], index[r["term"]]] = r["weight"]
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    labels = d.argmin(axis=1)
    row = scores.first()
    assert row["k"] == 8 and row["clusters"] == len(fitted.labels) <= 8
    assert row["wssse"] == pytest.approx(d.min(axis=1).sum(), rel=1e-9)
    assert row["silhouette"] == pytest.approx(_silhouette(x, labels), abs=1e-6)


def test_lloyd_steps_match_brute_force(corpus, spark, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.001/centres.parquet")
    terms, index, x = _dense(corpus)
    extra = sorted({r["term"] for r in given.collect()} - set(index))
    full = {t: i for i, t in enumerate(terms + extra)}
    x = np.hstack([x, np.zeros((x.shape[0], len(extra)))])
    labels = sorted({r["cluster"] for r in given.collect()})
    c = np.zeros((len(labels), len(full)))
    for r in given.collect():
        c[labels.index(r["cluster"]), full[r["term"]]] = r["weight"]
    for _ in range(20):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(labels)):
            if (lab == j).any():
                new[j] = x[lab == j].mean(axis=0)
        shift = np.sqrt(((new - c) ** 2).sum(-1)).max()
        c = new
        if shift <= 1e-4:
            break
    got = kmeans.lloyd_from_centres(corpus.docs, corpus.doc_terms, given)
    want = {
        (labels[j], t): c[j, i] for t, i in full.items() for j in range(len(labels)) if c[j, i] != 0
    }
    have = {(r["cluster"], r["term"]): r["weight"] for r in got.collect()}
    assert have.keys() == want.keys()
    for key, w in want.items():
        assert have[key] == pytest.approx(w, rel=1e-9)


def test_cluster_posts_labels_every_sample_row(spark, data_root, tmp_path):
    from postlens.sources.tables import TableSet

    posts = read_posts(spark, f"{data_root}/odd/posts.parquet")
    sink = TableSet(spark, str(tmp_path / "out"))
    rows = topics.cluster_posts(posts, k=8, output=sink)
    sample = topics.Corpus(posts).sample.drop("image_count")
    assert sorted(map(tuple, rows.drop("cluster").collect()), key=repr) == sorted(
        map(tuple, sample.collect()), key=repr
    )
    assert rows.filter(~F.col("cluster").between(0, 7)).count() == 0
    packed = sink.read("cluster_words")
    labels = {r["cluster"] for r in rows.select("cluster").distinct().collect()}
    assert {r["cluster"] for r in packed.collect()} == labels
    for name in ("accounts", "sample_accounts", "word_counts", "sample_posts"):
        assert sink.read(name).count() > 0


def test_k_sweep_restarts_where_it_stopped(spark, data_root, tmp_path):
    posts = read_posts(spark, f"{data_root}/sf0.001/posts.parquet")
    progress = str(tmp_path / "progress")
    first = topics.k_sweep(posts, 2, 3, progress_path=progress).collect()
    again = topics.k_sweep(posts, 2, 4, progress_path=progress).collect()
    assert [r["k"] for r in again] == [2, 3, 4]
    assert [tuple(r) for r in again[:2]] == [tuple(r) for r in first]
    for r in again:
        assert r["wssse"] >= 0
        assert r["silhouette"] is None or -1 <= r["silhouette"] <= 1


def test_k_sweep_scores_each_k_like_a_single_fit(corpus):
    swept = {r["k"]: r for r in topics.k_sweep(corpus.posts, 2, 5).collect()}
    for k in (2, 5):
        single = topics.fit_and_score(corpus, k)[1].first()
        assert swept[k]["wssse"] == pytest.approx(single["wssse"], rel=1e-9)
        assert swept[k]["silhouette"] == pytest.approx(single["silhouette"], abs=1e-9)


@pytest.mark.parametrize("caption", ["same words", "123 !!"])
def test_k_sweep_of_equal_captions_has_no_silhouette(spark, data_root, caption):
    schema = spark.read.parquet(f"{data_root}/sf0.001/posts.parquet").schema
    row = dict.fromkeys(schema.names) | {"username": "a", "desc_image": caption}
    posts = spark.createDataFrame([row | {"id": n} for n in range(30)], schema)
    assert [tuple(r) for r in topics.k_sweep(posts, 2, 2).collect()] == [(2, 0.0, None)]


# 400 posts of one user with 20,000 words, made up for the test.
WIDE_SWEEP = """
import sys
from pyspark.sql import SparkSession, functions as F
from postlens.plans import topics

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.driver.maxResultSize", "1m")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
numbers = F.sequence(F.col("id") * 50, F.col("id") * 50 + 49)
words = F.transform(numbers, lambda n: F.translate(n.cast("string"), "0123456789", "abcdefghij"))
empty = [F.lit(None).cast("string").alias(c) for c in ("source_image", "created_at", "updated_at")]
posts = spark.range(400).select("id", F.lit("a").alias("username"), F.array_join(words, " ").alias("desc_image"), *empty)
assert topics.k_sweep(posts, 20, 20).first()["wssse"] > 0
"""


def test_k_sweep_keeps_cluster_sums_off_the_driver(tmp_path):
    # The sums of 20 clusters over 20,000 words take 3 MB, more than the driver accepts here.
    root = Path(__file__).parents[1]
    run = subprocess.run(
        [sys.executable, "-c", WIDE_SWEEP, str(tmp_path)], cwd=root, capture_output=True, text=True, timeout=600
    )
    assert run.returncode == 0, run.stderr[-2000:]


def test_point_fits_match_brute_force(spark, data_root):
    points = spark.read.parquet(f"{data_root}/sf0.001/feature_points.parquet")
    rows = points.orderBy("id").collect()
    x = np.array([r["features"] for r in rows])
    sweep = {r["k"]: r for r in kmeans.point_sweep(points, 2, 4).collect()}
    for k in (2, 3, 4):
        centres, labelled = kmeans.fit_points(points, k=k)
        c = np.array(centres)
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        got = {r["id"]: (r["cluster"], r["distance"]) for r in labelled.collect()}
        for i, r in enumerate(rows):
            assert got[r["id"]][0] == int(d[i].argmin())
        assert sweep[k]["wssse"] == pytest.approx(d.min(axis=1).sum(), rel=1e-9)
        labels = d.argmin(axis=1)
        if len(set(labels)) > 1:
            assert sweep[k]["silhouette"] == pytest.approx(_silhouette(x, labels), abs=1e-6)
        lo, hi = x.min(axis=0), x.max(axis=0)
        assert ((c >= lo - 1e-9) & (c <= hi + 1e-9)).all()


def test_point_sweep_counts_points_not_ids(spark):
    x = np.array([[0.0, 0.0], [0.0, 2.0], [10.0, 0.0], [10.0, 3.0], [11.0, 1.0]])
    points = spark.createDataFrame([(n // 2, p.tolist()) for n, p in enumerate(x)], "id bigint, features array<double>")
    row = kmeans.point_sweep(points, 2, 2).first()
    assert row["silhouette"] == pytest.approx(_silhouette(x, x[:, 0] > 5), abs=1e-6)


def test_distinct_word_estimate_within_two_percent(spark, data_root):
    from postlens.operators import cohort, sketches, words

    posts = read_posts(spark, f"{data_root}/sf0.01/posts.parquet")
    sample = cohort.active_user_posts(posts)
    exact = words.word_occurrences(sample).count()
    estimate = sketches.approx_distinct_words(sample).first()["distinct_words"]
    assert abs(estimate - exact) <= 0.02 * exact


def test_cleaned_and_token_variants_label_every_sample_row(spark, data_root):
    posts = read_posts(spark, f"{data_root}/sf0.001/posts.parquet")
    sample = topics.Corpus(posts).sample.drop("image_count")
    want = sorted(map(tuple, sample.collect()), key=repr)
    cleaned = topics.cluster_posts(posts, k=8, cleaned=True)
    assert sorted(map(tuple, cleaned.drop("cluster").collect()), key=repr) == want
    rows, scores = topics.cluster_posts_with_tokens(posts, k=8)
    assert sorted(map(tuple, rows.drop("tokens", "cluster").collect()), key=repr) == want
    assert rows.filter(~F.col("cluster").between(0, 7)).count() == 0
    score = scores.first()
    assert score["k"] == 8 and 1 <= score["clusters"] <= 8 and score["wssse"] >= 0


def test_sample_without_letters_is_one_cluster(spark, data_root):
    schema = spark.read.parquet(f"{data_root}/sf0.001/posts.parquet").schema
    row = dict.fromkeys(schema.names) | {"username": "a", "desc_image": "123 !!"}
    posts = spark.createDataFrame([row | {"id": n} for n in range(30)], schema)
    assert [r["cluster"] for r in topics.cluster_posts(posts, k=2).collect()] == [0] * 30
