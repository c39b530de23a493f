"""Hand-checkable cases for the cohort, text, vector and scoring steps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import clean_caption, dictionary_words, profile_words, raw_tokens
from postlens.operators import cohort, features, kmeans, profiles, vectors, words
from postlens.sources.posts import MissingColumnsError

T0 = dt.datetime(2025, 3, 1)

# Made-up posts for the test: usernames, counts and captions are invented.
EDGE_ROWS = [
    (1, "ana", 10, "Dog, cat"),
    (2, "ana", 10, "dog  dog "),
    (3, "ana", 10, "   "),
    (4, "ana", 10, None),
    (5, "ben", 20, "a\nb"),
    (6, "ben", 20, "123 !!"),
    (7, "ben", 21, "Café 2 go"),
    (8, "ben", 21, "\t"),
    (9, "cy", 30, "cat"),
    (10, "cy", 30, "cat"),
    (11, "cy", 30, None),
    (12, None, None, "cat"),
    (13, None, None, "cat"),
    (14, None, None, "cat"),
    (15, "dee", 40, " "),
    (16, "dee", 40, " "),
    (17, "dee", 40, " "),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, u, f, d, "img", T0, T0) for i, u, f, d in EDGE_ROWS]
    return spark.createDataFrame(
        rows,
        "id bigint, username string, followers int, desc_image string, "
        "source_image string, created_at timestamp, updated_at timestamp",
    )


@pytest.fixture(scope="module")
def sample(edge):
    return cohort.active_user_posts(edge, min_posts=3).persist()


def test_counts_threshold_and_sample(edge, sample):
    counts = {r["username"]: r["image_count"] for r in cohort.user_post_counts(edge).collect()}
    assert counts == {"ana": 3, "ben": 4, "cy": 2, "dee": 3, None: 3}
    active = {r["username"] for r in cohort.active_users(edge, 3).collect()}
    assert active == {"ana", "ben", "dee", None}
    assert sorted(r["id"] for r in sample.collect()) == [1, 2, 5, 6, 7, 8]
    assert sample.columns[0] == "image_count"


def test_accounts(edge, sample):
    acc = {(r["username"], r["followers"]) for r in cohort.accounts(edge).collect()}
    assert acc == {("ana", 10), ("ben", 20), ("ben", 21), ("cy", 30), ("dee", 40), (None, None)}
    sacc = {
        (r["username"], r["image_count"], r["followers"])
        for r in cohort.sample_accounts(sample).collect()
    }
    assert sacc == {("ana", 3, 10), ("ben", 4, 20), ("ben", 4, 21)}


def test_missing_post_column_is_named(edge):
    with pytest.raises(MissingColumnsError, match="created_at"):
        cohort.active_user_posts(edge.drop("created_at"))
    with pytest.raises(MissingColumnsError, match="source_image"):
        cohort.accounts(edge.drop("source_image"))


def test_word_counts_and_vocabulary(sample):
    wc = {r["value"]: (r["count"], r["id"]) for r in words.word_counts(sample).collect()}
    assert {k: v[0] for k, v in wc.items()} == {"dog": 3, "a\nb": 1, "caf": 1, "cat": 1, "go": 1}
    assert sorted(v[1] for v in wc.values()) == list(range(5))
    assert wc["a\nb"][1] == 0 and wc["go"][1] == 4
    vocab = features.vocabulary(words.word_counts(sample))
    assert {r["term"] for r in vocab.collect()} == {"a", "b", "caf", "cat", "dog", "go"}


def _vectors(sample):
    docs = features.sample_documents(sample)
    terms = features.document_terms(docs, features.vocabulary(words.word_counts(sample)))
    return docs, terms


def test_term_vectors_and_empty_posts(sample):
    docs, terms = _vectors(sample)
    got: dict[int, dict] = {}
    for r in features.term_vectors(terms).collect():
        got.setdefault(r["id"], {})[r["term"]] = r["n"]
    assert got == {1: {"cat": 1}, 2: {"dog": 2}, 5: {"a": 1, "b": 1}, 7: {"go": 1}}
    empty = sorted(r["id"] for r in features.empty_vector_posts(docs, terms).collect())
    assert empty == [6, 8]


@pytest.fixture(scope="module")
def fixed_labels(spark):
    return spark.createDataFrame([(1, 0), (2, 0), (5, 1), (6, 1), (7, 1), (8, 1)], "id bigint, cluster int")


def test_profiles_with_fixed_labels(sample, fixed_labels):
    labelled = profiles.labelled_rows(sample, fixed_labels)
    got = {(r["cluster"], r["word"]): r["count"] for r in profiles.cluster_word_counts(labelled).collect()}
    assert got == {
        (0, "dog"): 3, (0, ""): 1, (0, "cat"): 1,
        (1, ""): 3, (1, "a\nb"): 1, (1, "caf"): 1, (1, "go"): 1,
    }
    packed = {r["cluster"]: (r["words"], r["counts"]) for r in profiles.pack_cluster_words(profiles.cluster_word_counts(labelled)).collect()}
    assert packed[0] == (["dog", "", "cat"], [3, 1, 1])
    assert packed[1] == (["", "a\nb", "caf", "go"], [3, 1, 1, 1])


def test_centres_costs_and_silhouette(sample, fixed_labels):
    docs, terms = _vectors(sample)
    ld = docs.join(fixed_labels, "id")
    means = {(r["cluster"], r["term"]): r["weight"] for r in vectors.cluster_means(ld, docs, terms).collect()}
    assert means == {(0, "cat"): 0.5, (0, "dog"): 1.0, (1, "a"): 0.25, (1, "b"): 0.25, (1, "go"): 0.25}
    cost = sum(r["cost"] for r in vectors.within_cluster_cost(ld, docs, terms).collect())
    assert cost == pytest.approx(4.75)
    centres = vectors.cluster_means(ld, docs, terms)
    near = vectors.nearest_centres(docs, terms, centres)
    assert sum(r["distance"] * r["copies"] for r in near.collect()) == pytest.approx(4.6875)
    assert {r["id"]: r["cluster"] for r in near.collect()}[1] == 1
    sil = vectors.mean_silhouette(vectors.point_silhouettes(ld, docs, terms)).first()
    assert sil["silhouette"] == pytest.approx(0.250882, abs=1e-6)
    assert sil["rows"] == 6


def test_single_cluster_silhouette_is_null(sample, spark):
    docs, terms = _vectors(sample)
    one = docs.select("id", F.lit(0).alias("cluster"))
    ld = docs.join(one, "id")
    assert vectors.mean_silhouette(vectors.point_silhouettes(ld, docs, terms)).first()["silhouette"] is None


def test_evaluator_silhouette_matches_long_form(sample, fixed_labels):
    docs, terms = _vectors(sample)
    vocab = features.vocabulary(words.word_counts(sample))
    fit_input = kmeans.prepare_fit_input(
        features.vector_column(docs, features.ordered_terms(vocab))
    )
    ld = docs.join(fixed_labels, "id")
    long_form = vectors.mean_silhouette(vectors.point_silhouettes(ld, docs, terms)).first()
    assert kmeans.vector_silhouette(fit_input, ld) == pytest.approx(long_form["silhouette"], abs=1e-9)


# Caption, cleaned profile words, dictionary words, raw tokens.
STRINGS = [
    ("Dog, cat", ["dog", "cat"], ["dog", "cat"], ["dog,", "cat"]),
    ("don't #Sun", ["dont", "sun"], ["dont", "sun"], ["don't", "#sun"]),
    ("Café 2 go", ["caf", "", "go"], ["caf", "go"], ["café", "2", "go"]),
    ("a  b ", ["a", "", "b"], ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["a"], ["", "a"]),
    ("a\n\nb", ["a\n\nb"], ["a\n\nb"], ["a", "", "b"]),
    ("a \n b", ["a", "\n", "b"], ["a", "b"], ["a", "", "", "b"]),
    ("123 !!", [""], [], ["123", "!!"]),
    ("\t", [""], [], []),
]


def test_three_ways_to_split(spark):
    df = spark.createDataFrame([(s[0],) for s in STRINGS], "desc_image string")
    got = df.select(
        "desc_image",
        profile_words("desc_image").alias("p"),
        dictionary_words("desc_image").alias("d"),
        raw_tokens("desc_image").alias("t"),
        clean_caption("desc_image").alias("c"),
    ).collect()
    by = {r["desc_image"]: r for r in got}
    for text, prof, dic, tok in STRINGS:
        r = by[text]
        assert (r["p"], r["d"], r["t"]) == (prof, dic, tok), text
        assert r["c"] == r["c"].strip(" \t\n\x0b\f\r")


def test_points_kmeans(spark):
    pts = spark.createDataFrame(
        [(1, [0.0, 0.0]), (2, [0.0, 2.0]), (3, [10.0, 0.0]), (4, [10.0, 2.0])],
        "id bigint, features array<double>",
    )
    centres, labelled = kmeans.fit_points(pts, k=2, seed=1)
    assert sorted(map(tuple, centres)) == [(0.0, 1.0), (10.0, 1.0)]
    assert sum(r["distance"] for r in labelled.collect()) == pytest.approx(4.0)
    sil = kmeans.point_silhouette(labelled, kmeans.point_vectors(pts))
    assert sil == pytest.approx(0.960784, abs=1e-6)
    sizes = kmeans.point_clusters(pts, k=8, seed=1)
    assert sizes.count() == 4
    assert sum(r["size"] for r in sizes.collect()) == 4


def test_k_below_two_and_empty_input_fail(spark):
    pts = spark.createDataFrame([(1, [0.0, 0.0])], "id bigint, features array<double>")
    with pytest.raises(ValueError):
        kmeans.fit_points(pts, k=1)
    with pytest.raises(kmeans.EmptySampleError):
        kmeans.fit_points(pts.limit(0), k=2)


def test_lloyd_from_given_centres_converges_to_means(sample, spark, fixed_labels):
    docs, terms = _vectors(sample)
    start = vectors.cluster_means(docs.join(fixed_labels, "id"), docs, terms)
    final = kmeans.lloyd_from_centres(docs, terms, start)
    near = vectors.nearest_centres(docs, terms, final)
    again = vectors.cluster_means(near, docs, terms)
    a = {(r["cluster"], r["term"]): r["weight"] for r in final.collect()}
    b = {(r["cluster"], r["term"]): r["weight"] for r in again.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key])


def test_all_zero_centre_is_kept(sample, spark):
    docs, terms = _vectors(sample)
    # Cluster 1 is the origin: it has no long-form rows at all.
    centres = spark.createDataFrame([(0, "cat", 1.0)], "cluster int, term string, weight double")
    near = {r["id"]: (r["cluster"], r["distance"]) for r in vectors.nearest_centres(docs, terms, centres, labels=[0, 1]).collect()}
    assert near[6] == (1, 0.0) and near[8] == (1, 0.0)
    assert near[1] == (0, 0.0)
    assert near[2] == (1, 4.0)


def test_vocabulary_cap_keeps_highest_counts_then_terms(spark):
    # Made-up dictionary words and counts for the test.
    wc = spark.createDataFrame(
        [("b", 5, 0), ("a", 5, 1), ("c", 2, 2), ("d\ne", 2, 3), ("f", 9, 4), ("g", 1, 5)],
        "value string, count bigint, id bigint",
    )
    full = {r["term"]: r["corpus_count"] for r in features.vocabulary(wc).collect()}
    assert full == {"a": 5, "b": 5, "c": 2, "d": 2, "e": 2, "f": 9, "g": 1}
    capped = {r["term"] for r in features.vocabulary(wc, vocab_size=4).collect()}
    assert capped == {"f", "a", "b", "c"}
    cleaned = {r["term"] for r in features.cleaned_vocabulary(wc, vocab_size=2).collect()}
    assert cleaned == {"f", "a"}
