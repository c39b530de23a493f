"""Distances, centres and scores over long-form sparse vectors.

Vectors are rows ``(id, text_key, copies, term, n)`` (see
:mod:`postlens.operators.features`); centres are rows ``(cluster, term,
weight)`` where a missing term has weight 0.  Squared Euclidean distances
use ``|x - c|^2 = |x|^2 + |c|^2 - 2 x.c``.  For the dot products, the centres
become one row per term with the weights of all clusters.  These rows, at most
the vocabulary cap, are broadcast after a check of their number, so each token
count is joined once, whatever the number of clusters, and a frequent term
never lands in a single task.  Per-cluster constants (|c|^2, sizes, sums) have
one row per cluster and are passed to the executors as literals.

Every document stands for ``copies`` identical sample rows, which count as
separate points everywhere (cluster sizes, means, silhouettes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.features import DOC_KEY
from postlens.operators.joins import bounded_broadcast

# Distances within this relative difference count as equal; ties go to the
# lowest label.
TIE_TOLERANCE = 1e-9


def doc_norms(docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``(id, text_key, copies, xx)`` for every document, zero rows included."""
    sq = doc_terms.groupBy(*DOC_KEY).agg(F.sum(F.col("n") * F.col("n")).alias("xx"))
    return (
        docs.select(*DOC_KEY, "copies")
        .join(sq, DOC_KEY, "left")
        .fillna(0, subset=["xx"])
        .withColumn("xx", F.col("xx").cast("double"))
    )


def _numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _with_dots(
    docs: DataFrame, doc_terms: DataFrame, cluster_terms: DataFrame, value_col: str, labels: list[int]
) -> DataFrame:
    """``(id, text_key, copies, xx, dots)`` for every document: its squared
    norm, and the sum over its terms of n * value for each of ``labels``."""
    values = [F.sum(F.when(F.col("cluster") == lab, F.col(value_col))) for lab in labels]
    by_term = cluster_terms.groupBy("term").agg(F.array(*values).alias("values"))
    dots = [F.coalesce(F.sum(F.col("n") * F.col("values")[i]), F.lit(0.0)) for i in range(len(labels))]
    scored = (
        doc_terms.select(*DOC_KEY, "term", "n")
        .join(bounded_broadcast(by_term), "term", "left")
        .groupBy(*DOC_KEY)
        .agg(F.sum(F.col("n") * F.col("n")).cast("double").alias("xx"), F.array(*dots).alias("dots"))
    )
    return docs.select(*DOC_KEY, "copies").join(scored, DOC_KEY, "left").select(
        *DOC_KEY,
        "copies",
        F.coalesce("xx", F.lit(0.0)).alias("xx"),
        F.coalesce("dots", _numbers([0.0] * len(labels))).alias("dots"),
    )


def _first_min(values: Column, labels: Column) -> tuple[Column, Column]:
    """(label, value) of the smallest value, lowest label among near-ties."""
    # The smallest value is found once per row, not once per element.
    label = F.transform(
        F.array(F.array_min(values)),
        lambda vmin: F.array_min(
            F.zip_with(values, labels, lambda v, lab: F.when(v - vmin <= F.abs(v) * TIE_TOLERANCE, lab))
        ),
    )[0]
    return label, F.element_at(values, F.array_position(labels, label).cast("int"))


def nearest_centres(
    docs: DataFrame,
    doc_terms: DataFrame,
    centres: DataFrame,
    labels: list[int] | None = None,
    centre_sq: dict[int, float] | None = None,
) -> DataFrame:
    """``(id, text_key, copies, cluster, distance)`` for every document:
    the nearest centre by squared Euclidean distance over the union of
    terms, ties to the lowest label.

    ``labels`` lists every centre label.  The long form has no rows for an
    all-zero centre (a cluster of empty posts, say), so such centres exist
    only through ``labels``; without it, the labels present in ``centres``
    are used.  ``centre_sq`` (label -> squared norm) may be passed when
    already known."""
    if centre_sq is None:
        centre_norms = centres.groupBy("cluster").agg(F.sum(F.col("weight") ** 2).alias("cc"))
        centre_sq = {int(r["cluster"]): float(r["cc"]) for r in centre_norms.collect()}
    all_labels = sorted(set(centre_sq) | set(labels or []))
    if not all_labels:
        raise ValueError("no centres given")
    squares = _numbers([centre_sq.get(lab, 0.0) for lab in all_labels])
    distances = F.zip_with(
        "dots", squares, lambda dot, cc: F.greatest(F.lit(0.0), F.col("xx") + cc - 2 * dot)
    )
    away = _with_dots(docs, doc_terms, centres, "weight", all_labels).select(
        *DOC_KEY, "copies", distances.alias("distances")
    )
    label, value = _first_min(F.col("distances"), F.array(*[F.lit(lab) for lab in all_labels]))
    return away.select(*DOC_KEY, "copies", label.alias("cluster"), value.alias("distance"))


def cluster_sums(labelled_docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``(cluster, term, y)``: per cluster, the sum of its rows' vectors."""
    return (
        doc_terms.select(*DOC_KEY, "term", "n")
        .join(labelled_docs.select(*DOC_KEY, "cluster", "copies"), DOC_KEY)
        .groupBy("cluster", "term")
        .agg(F.sum(F.col("n") * F.col("copies")).cast("double").alias("y"))
    )


def cluster_sizes(labelled_docs: DataFrame, docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``(cluster, size, sq)``: row count and summed squared norms."""
    norms = doc_norms(docs, doc_terms)
    return (
        labelled_docs.select(*DOC_KEY, "cluster")
        .join(norms, DOC_KEY)
        .groupBy("cluster")
        .agg(
            F.sum("copies").alias("size"),
            F.sum(F.col("copies") * F.col("xx")).alias("sq"),
        )
    )


def cluster_counts(labelled_docs: DataFrame) -> DataFrame:
    """``(cluster, size)``: rows per populated cluster."""
    return labelled_docs.groupBy("cluster").agg(F.sum("copies").alias("size"))


def cluster_means(labelled_docs: DataFrame, docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``(cluster, term, weight)``: mean vector of each populated cluster,
    zero rows included in the count, nonzero weights only."""
    sizes = cluster_counts(labelled_docs)
    return (
        cluster_sums(labelled_docs, doc_terms)
        # One row per populated cluster; AQE broadcasts it once its
        # measured size is small, which it is for any practical k.
        .join(sizes, "cluster")
        .select("cluster", "term", (F.col("y") / F.col("size")).alias("weight"))
        .filter(F.col("weight") != 0)
    )


def within_cluster_cost(labelled_docs: DataFrame, docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``(cluster, size, cost)``: squared error about the cluster's mean,
    ``sum |x|^2 - |sum x|^2 / size``."""
    sizes = cluster_sizes(labelled_docs, docs, doc_terms)
    yy = (
        cluster_sums(labelled_docs, doc_terms)
        .groupBy("cluster")
        .agg(F.sum(F.col("y") * F.col("y")).alias("yy"))
    )
    return (
        sizes.join(yy, "cluster", "left")
        .fillna(0.0, subset=["yy"])
        .select(
            "cluster",
            "size",
            F.greatest(F.lit(0.0), F.col("sq") - F.col("yy") / F.col("size")).alias("cost"),
        )
    )


def point_silhouettes(labelled_docs: DataFrame, docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``(id, text_key, copies, cluster, silhouette)`` per labelled document.

    Linear-time silhouette under squared Euclidean distance: the mean
    distance from x to the rows of cluster c is
    ``|x|^2 + sq_c / size_c - 2 x.y_c / size_c``.  a(x) excludes x itself
    (its own copies remain members), b(x) is the smallest mean distance to
    another populated cluster.  Null on every row when fewer than two
    clusters are populated.
    """
    stats = cluster_sizes(labelled_docs, docs, doc_terms).orderBy("cluster").collect()
    rows = labelled_docs.select(*DOC_KEY, "copies", "cluster")
    if len(stats) < 2:
        return rows.withColumn("silhouette", F.lit(None).cast("double"))
    labels = [r["cluster"] for r in stats]
    scored = _with_dots(docs, doc_terms, cluster_sums(labelled_docs, doc_terms), "y", labels)
    sizes = _numbers([r["size"] for r in stats])
    squares = _numbers([r["sq"] / r["size"] for r in stats])
    # Mean distance to the rows of each cluster, in the order of the labels.
    means = F.zip_with(
        F.zip_with("dots", sizes, lambda dot, size: F.col("xx") - 2 * dot / size),
        squares,
        lambda part, square: F.greatest(F.lit(0.0), part + square),
    )
    placed = rows.join(scored.drop("copies"), DOC_KEY).select(
        *DOC_KEY,
        "copies",
        "cluster",
        means.alias("means"),
        F.array_position(F.array(*[F.lit(lab) for lab in labels]), F.col("cluster")).cast("int").alias("own"),
    )
    size = F.element_at(sizes, F.col("own"))
    a = F.element_at("means", F.col("own")) * size / F.nullif(size - 1, F.lit(0.0))
    b = F.array_min(F.filter("means", lambda _, i: i != F.col("own") - 1))
    s = F.when((size <= 1) | (a == b), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return placed.select(*DOC_KEY, "copies", "cluster", s.alias("silhouette"))


def mean_silhouette(point_scores: DataFrame) -> DataFrame:
    """``(silhouette, rows)``: copy-weighted mean of point silhouettes."""
    return point_scores.agg(
        (F.sum(F.col("silhouette") * F.col("copies")) / F.sum("copies")).alias("silhouette"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
    )


def centre_shift(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(cluster, shift)``: Euclidean distance each centre moved."""
    o = old.select("cluster", "term", F.col("weight").alias("w0"))
    n = new.select("cluster", "term", F.col("weight").alias("w1"))
    return (
        o.join(n, ["cluster", "term"], "full")
        .groupBy("cluster")
        .agg(
            F.sqrt(
                F.sum((F.coalesce("w1", F.lit(0.0)) - F.coalesce("w0", F.lit(0.0))) ** 2)
            ).alias("shift")
        )
    )
