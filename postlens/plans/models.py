"""Jobs around a saved topic model.

A model is the vocabulary and the final centres of one fit, kept as tables.
They suffice to label any posts later, without the posts of the fit:

* :func:`fit_model` - fit topics on the active users' posts and save them.
* :func:`label_posts` - the nearest saved topic of every non-blank post.
* :func:`recluster_posts` - a new fit whose topics keep the numbers of an
  earlier run.
* :func:`cluster_users` - topics of users instead of posts.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

import numpy as np
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import raw_tokens
from postlens.operators import cohort, features, kmeans, vectors
from postlens.operators.matching import renumber
from postlens.plans import topics
from postlens.session import materialize
from postlens.sources.tables import TableSet


@dataclass
class TopicModel:
    """The vocabulary ``(term, corpus_count)`` and the centres of a fit."""

    vocabulary: DataFrame
    centres: kmeans.FittedCentres


def fit_model(
    posts: DataFrame,
    store: TableSet,
    k: int = kmeans.DEFAULT_K,
    min_posts: int = cohort.DEFAULT_MIN_POSTS,
    seed: int = kmeans.DEFAULT_SEED,
) -> str:
    """Fit ``k`` topics on the posts of active users and save them in ``store``.

    Returns the name of the saved version.  An empty sample is an error.
    """
    kmeans._check_k(k)
    corpus = topics.Corpus(posts, min_posts=min_posts)
    try:
        topics._require_sample(corpus)
        fitted = topics.fit_centres(corpus, k, seed)
        labels = posts.sparkSession.createDataFrame([(n,) for n in fitted.labels], "cluster int")
        return store.write({"vocabulary": corpus.vocabulary, "centres": fitted.table, "clusters": labels})
    finally:
        corpus.close()


def load_model(store: TableSet, version: str | None = None) -> TopicModel:
    """A saved model, by default the newest."""
    version = version or store.latest_run()
    labels = [r["cluster"] for r in store.read("clusters", version).collect()]
    centres = kmeans.FittedCentres(store.read("centres", version), sorted(labels))
    return TopicModel(store.read("vocabulary", version), centres)


def label_posts(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Every non-blank row of ``posts`` with its nearest topic as ``cluster``.

    Ties go to the lowest label.  Posts with equal captions get equal labels.
    Each row is labelled where it is read; nothing is shuffled.
    """
    kept = [c for c in posts.columns if c.lower() != "cluster"]
    terms = features.ordered_terms(model.vocabulary)
    rows = cohort.nonblank_posts(posts).select(F.struct(*kept).alias("row"), "desc_image")
    counted = features.vector_column(rows, terms)
    label = kmeans.nearest_vector_centre(F.col("features"), model.centres, terms)
    return counted.select("row.*", label.alias("cluster"))


def recluster_posts(clustered: DataFrame, earlier: DataFrame) -> DataFrame:
    """Number new clusters after those of an earlier run.

    ``clustered`` has rows with ``id`` and a new ``cluster``, ``earlier`` one
    label per id.  Returns ``(id, previous, cluster)`` for every row.  Clusters
    are matched one to one, so that as many rows as possible keep their label;
    one that keeps no row gets a number that the earlier run doesn't use.
    """
    rows = materialize(
        clustered.select("id", F.col("cluster").alias("new")).join(
            earlier.select("id", F.col("cluster").alias("previous")), "id", "left"
        )
    )
    # One row per pair of labels comes to the driver.
    pairs = rows.groupBy("new", "previous").count().collect()
    known = [r["cluster"] for r in earlier.select("cluster").distinct().collect() if r["cluster"] is not None]
    shared = {(r["new"], r["previous"]): r["count"] for r in pairs if r["previous"] is not None}
    numbers = renumber((r["new"] for r in pairs), shared, known)
    if not numbers:
        return rows.select("id", "previous", F.col("new").alias("cluster"))
    table = F.create_map(*[F.lit(n) for pair in numbers.items() for n in pair])
    return rows.select("id", "previous", table[F.col("new")].alias("cluster"))


def user_terms(sample: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(username, term, n)``: how often a user's posts hold each term.

    Counts are combined before they are shuffled, so a user with very many
    posts is no single task's work.
    """
    tokens = sample.select("username", F.explode(raw_tokens("desc_image")).alias("term"))
    known = tokens.join(F.broadcast(vocabulary.select("term")), "term", "left_semi")
    return known.groupBy("username", "term").agg(F.count(F.lit(1)).alias("n"))


def cluster_users(
    posts: DataFrame,
    k: int = kmeans.DEFAULT_K,
    min_posts: int = cohort.DEFAULT_MIN_POSTS,
    seed: int = kmeans.DEFAULT_SEED,
) -> DataFrame:
    """``(username, posts, cluster)``: active users grouped by their words.

    A user's vector is the sum of the vectors of their posts, scaled to length
    1, so the mix of words counts and not how much someone writes.  Users
    without a known word have an all-zero vector.  An empty sample is an error.
    """
    kmeans._check_k(k)
    corpus = topics.Corpus(posts, min_posts=min_posts)
    topics._require_sample(corpus)
    terms = features.ordered_terms(corpus.vocabulary)
    size = max(1, len(terms))
    places = posts.sparkSession.createDataFrame(list(enumerate(terms)), "place int, term string")
    counts = user_terms(corpus.sample, corpus.vocabulary).join(F.broadcast(places), "term")
    packed = counts.groupBy("username").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("terms"))
    users = corpus.sample.groupBy("username").agg(F.count(F.lit(1)).alias("posts")).join(packed, "username", "left")

    @F.udf(VectorUDT())
    def unit_vector(found):
        if not found:
            return SparseVector(size, [], [])
        # Equal mixes give equal vectors to the last bit.
        common = gcd(*(n for _, n in found))
        values = np.array([n // common for _, n in found], float)
        return SparseVector(size, [p for p, _ in found], values / np.sqrt(values @ values))

    points = materialize(
        kmeans.ordered_for_fit(users.select("username", "posts", unit_vector("terms").alias("features")), ["username"])
    )
    model = kmeans.fit_kmeans(points, k=k, seed=seed, weight_col=None)
    centres = np.vstack(model.clusterCenters())
    squares = (centres**2).sum(axis=1)

    @F.udf("int")
    def nearest(vector):
        away = squares - 2 * centres[:, vector.indices] @ vector.values
        return int(np.flatnonzero(away <= away.min() + vectors.TIE_TOLERANCE)[0])

    labelled = points.select("username", "posts", nearest("features").alias("cluster"))
    corpus.close()
    return labelled
