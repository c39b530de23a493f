"""k-means: MLlib fits on the term vectors, and Lloyd steps from given centres.

Fits use MLlib's distributed k-means (k-means|| initialisation, two steps,
at most 20 iterations, tolerance 1e-4) with a fixed seed on the sparse
count vectors of the documents, weighted by ``copies`` so repeated sample
rows count as separate points.  Rows are put in a fixed order first,
because MLlib's sampling depends on partitioning.  Scores are computed from
the *final* centres (MLlib's training cost is that of the previous step).

Only the centres reach the driver: k times the vocabulary cap values at
most, the same bound MLlib itself broadcasts on every iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import vectors
from postlens.operators.features import DOC_KEY
from postlens.session import arrow_transfers, default_parallelism, materialize

DEFAULT_K = 8
DEFAULT_SEED = 42
MAX_ITER = 20
TOLERANCE = 1e-4
INIT_STEPS = 2


class EmptySampleError(ValueError):
    """Clustering was asked for on a sample with no rows."""


@dataclass
class FittedCentres:
    """Centres of a fit: long-form nonzero weights and every label.

    A centre can be all zeros (for instance one holding only posts whose
    vector is empty); it then has no rows in ``table`` but is still in
    ``labels``.
    """

    table: DataFrame
    labels: list[int]


def _check_k(k: int) -> None:
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")


def ordered_for_fit(df: DataFrame, key: list[str]) -> DataFrame:
    """Fix partitioning and row order so a seeded fit is repeatable."""
    parts = default_parallelism(df.sparkSession)
    return df.repartitionByRange(parts, *key).sortWithinPartitions(*key)


def fit_kmeans(
    features: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    weight_col: str | None = "copies",
    max_iter: int = MAX_ITER,
):
    """Fit MLlib k-means on the ``features`` vector column."""
    from pyspark.ml.clustering import KMeans

    _check_k(k)
    est = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=TOLERANCE,
        initMode="k-means||",
        initSteps=INIT_STEPS,
        featuresCol="features",
        distanceMeasure="euclidean",
    )
    if weight_col:
        features = features.withColumn("_w", F.col(weight_col).cast("double"))
        est = est.setWeightCol("_w")
    return est.fit(features)


def centres_long(spark: SparkSession, model, terms: list[str]) -> DataFrame:
    """``(cluster, term, weight)``: nonzero entries of the model's centres.

    Built column-wise with NumPy; with Arrow enabled in the session
    (``spark.sql.execution.arrow.pyspark.enabled``) the transfer is one
    columnar batch.
    """
    import pandas as pd

    centres = np.vstack([np.asarray(c) for c in model.clusterCenters()])
    label, index = np.nonzero(centres)
    frame = pd.DataFrame(
        {
            "cluster": label.astype("int32"),
            "term": np.asarray(terms, dtype=object)[index],
            "weight": centres[label, index].astype("float64"),
        }
    )
    with arrow_transfers(spark):
        return spark.createDataFrame(frame, "cluster int, term string, weight double")


def prepare_fit_input(docs_with_features: DataFrame) -> DataFrame:
    """Documents in a fixed order, persisted, ready for repeated fits.

    Raises :class:`EmptySampleError` when there is nothing to cluster.
    """
    fit_input = ordered_for_fit(
        docs_with_features.select(*DOC_KEY, "copies", "features"), DOC_KEY
    ).persist()
    if fit_input.limit(1).count() == 0:
        fit_input.unpersist()
        raise EmptySampleError("the sample is empty; nothing to cluster")
    return fit_input


def fit_prepared_centres(
    fit_input: DataFrame, terms: list[str], k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> FittedCentres:
    """Fit k-means on prepared documents; final centres in long form."""
    model = fit_kmeans(fit_input, k=k, seed=seed)
    # Built from the model's values: no lineage back into the fit.
    table = centres_long(fit_input.sparkSession, model, terms)
    return FittedCentres(table, list(range(len(model.clusterCenters()))))


def fit_document_centres(
    docs_with_features: DataFrame,
    terms: list[str],
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> FittedCentres:
    """Fit k-means on documents and return the final centres."""
    _check_k(k)
    fit_input = prepare_fit_input(docs_with_features)
    try:
        return fit_prepared_centres(fit_input, terms, k=k, seed=seed)
    finally:
        fit_input.unpersist()


def vector_silhouette(
    fit_input: DataFrame, labelled: DataFrame, populated: int | None = None
) -> float | None:
    """Mean silhouette (squared Euclidean) with MLlib's linear-time
    evaluator.  Each document is repeated ``copies`` times so repeated
    sample rows are separate members of their cluster.  None when fewer
    than two clusters are populated (``populated``, when already known)."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    if populated is None:
        populated = labelled.select("cluster").distinct().limit(2).count()
    if populated < 2:
        return None
    data = fit_input.select(*DOC_KEY, "features").join(
        labelled.select(*DOC_KEY, "copies", F.col("cluster").cast("double").alias("label")),
        DOC_KEY,
    )
    rows = data.select(
        "features",
        "label",
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_c"),
    )
    evaluator = ClusteringEvaluator(
        featuresCol="features",
        predictionCol="label",
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(evaluator.evaluate(rows))


def score_centres(
    docs: DataFrame,
    doc_terms: DataFrame,
    fitted: FittedCentres,
    k: int,
    fit_input: DataFrame | None = None,
) -> DataFrame:
    """``(k, clusters, wssse, silhouette)`` of fitted centres, each row
    labelled by its nearest centre.  With ``fit_input`` (the documents'
    vector column) the silhouette uses MLlib's evaluator; otherwise the
    long-form computation."""
    labelled = vectors.nearest_centres(
        docs, doc_terms, fitted.table, labels=fitted.labels
    ).persist()
    try:
        totals = labelled.agg(
            F.sum(F.col("distance") * F.col("copies")).alias("w"),
            F.countDistinct("cluster").alias("populated"),
        ).first()
        wssse = totals["w"]
        if fit_input is not None:
            sil = vector_silhouette(fit_input, labelled, totals["populated"])
        else:
            sil = vectors.mean_silhouette(
                vectors.point_silhouettes(labelled, docs, doc_terms)
            ).first()["silhouette"]
        clusters = len(fitted.labels)
    finally:
        labelled.unpersist()
    return docs.sparkSession.createDataFrame(
        [(int(k), int(clusters), float(wssse or 0.0), sil)],
        "k int, clusters int, wssse double, silhouette double",
    )


def lloyd_from_centres(
    docs: DataFrame,
    doc_terms: DataFrame,
    centres: DataFrame,
    max_steps: int = MAX_ITER,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Run Lloyd steps from given centres and return the final centres.

    Each step labels every document with its nearest centre (ties to the
    lowest label) and moves each centre to the mean of its rows; a centre
    with no rows stays.  Stops after ``max_steps`` steps or after the first
    step in which no centre moves by more than ``tolerance``.

    The labelling and the means are distributed jobs over the documents.
    The centres themselves - at most k times the vocabulary, the same bound
    MLlib keeps on the driver - come back as one Arrow batch per step, so
    norms, shifts and the next step's centre table need no further jobs and
    the lineage never grows past one step.
    """
    import pandas as pd

    spark = docs.sparkSession
    cols = ["cluster", "term", "weight"]
    with arrow_transfers(spark):
        current = centres.select(*cols).toPandas()
    labels = sorted(int(c) for c in current["cluster"].unique())
    for _ in range(max_steps):
        sq = (current["weight"] ** 2).groupby(current["cluster"]).sum()
        with arrow_transfers(spark):
            table = spark.createDataFrame(current[cols], "cluster int, term string, weight double")
        labelled = vectors.nearest_centres(
            docs,
            doc_terms,
            table,
            labels=labels,
            centre_sq={int(c): float(v) for c, v in sq.items()},
        ).persist()
        populated = {int(r["cluster"]) for r in vectors.cluster_counts(labelled).collect()}
        with arrow_transfers(spark):
            means = vectors.cluster_means(labelled, docs, doc_terms).toPandas()
        labelled.unpersist()
        kept = current[~current["cluster"].isin(populated)]
        moved = pd.concat([means[cols], kept[cols]], ignore_index=True)
        shift = _largest_shift(current, moved)
        current = moved
        if shift <= tolerance:
            break
    with arrow_transfers(spark):
        return spark.createDataFrame(current[cols], "cluster int, term string, weight double")


def _largest_shift(old, new) -> float:
    """Largest Euclidean distance any centre moved between two long-form
    centre tables (pandas)."""
    merged = old.merge(new, on=["cluster", "term"], how="outer", suffixes=("_0", "_1")).fillna(0.0)
    moved = ((merged["weight_1"] - merged["weight_0"]) ** 2).groupby(merged["cluster"]).sum()
    return float(np.sqrt(moved.max())) if len(moved) else 0.0


def point_vectors(points: DataFrame) -> DataFrame:
    """``(id, features)`` with an MLlib dense vector from an array column."""
    from pyspark.ml.functions import array_to_vector

    return points.select("id", array_to_vector("features").alias("features"))


def _nearest_labels(vector: Column, fits: list[np.ndarray]) -> Column:
    """For each fit's centres, the nearest one to an array column: an array of
    ``(cluster, distance)`` in the order of ``fits``, ties to the lowest label."""

    @F.arrow_udf("array<struct<cluster:int,distance:double>>")
    def nearest(vectors_: pa.Array) -> pa.Array:
        rows = len(vectors_)
        x = vectors_.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
        labels, distances = np.zeros((rows, len(fits)), "int32"), np.zeros((rows, len(fits)))
        for n, centres in enumerate(fits):
            away = np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)
            near = away - away.min(axis=1, keepdims=True) <= away * vectors.TIE_TOLERANCE
            labels[:, n] = near.argmax(axis=1)
            distances[:, n] = away[np.arange(rows), labels[:, n]]
        found = pa.StructArray.from_arrays(
            [pa.array(labels.ravel()), pa.array(distances.ravel())], ["cluster", "distance"]
        )
        return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * len(fits), pa.int32()), found)

    return nearest(vector)


def nearest_point_centres(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``(id, cluster, distance)``: nearest centre of each array point, ties
    to the lowest label."""
    near = points.select("id", _nearest_labels(F.col("features"), [np.array(centres)])[0].alias("near"))
    return near.select("id", "near.cluster", "near.distance")


def dot_products(sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Dot products of sparse vectors with the columns of ``weights``, and in the
    last column their squared norms.  ``sizes`` has the number of terms of each."""
    sums = np.zeros((len(sizes), weights.shape[1] + 1), order="F")
    filled = sizes > 0
    if filled.any():
        starts = (np.cumsum(sizes) - sizes)[filled]
        # Long single columns add up several times faster than many short rows.
        for n, column in enumerate(weights.T):
            sums[filled, n] = np.add.reduceat(column[terms] * counts, starts)
        sums[filled, -1] = np.add.reduceat(counts**2, starts)
    return sums


def nearest_columns(products: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre and its squared distance from the :func:`dot_products`
    with all centres, whose squared norms are ``squares``; ties to the first."""
    away = np.maximum(0, products[:, -1:] + squares - 2 * products[:, :-1])
    near = (away - away.min(axis=1, keepdims=True) <= away * vectors.TIE_TOLERANCE).argmax(axis=1)
    return near, away[np.arange(len(near)), near]


def nearest_vector_centre(vector: Column, centres: FittedCentres, terms: list[str]) -> Column:
    """The label of the nearest centre to a sparse vector of counts over
    ``terms``, ties to the lowest label.

    The centres, at most k times the vocabulary cap values, go to every task.
    """
    with arrow_transfers(centres.table.sparkSession):
        table = centres.table.select("cluster", "term", "weight").toPandas()
    labels = np.array(sorted({*centres.labels, *table["cluster"]}), "int32")
    weights = np.zeros((max(1, len(terms)), len(labels)), order="F")
    places = table["term"].map({term: n for n, term in enumerate(terms)})
    known = places.notna()
    weights[places[known].astype(int), np.searchsorted(labels, table["cluster"][known])] = table["weight"][known]
    squares = np.zeros(len(labels))
    np.add.at(squares, np.searchsorted(labels, table["cluster"]), table["weight"] ** 2)

    @F.arrow_udf("int")
    def nearest(found: pa.Array) -> pa.Array:
        sizes = found.field("indices").value_lengths().to_numpy(zero_copy_only=False)
        terms_ = found.field("indices").flatten().to_numpy()
        counts = found.field("values").flatten().to_numpy()
        near, _ = nearest_columns(dot_products(sizes, terms_, counts, weights), squares)
        return pa.array(labels[near])

    return nearest(F.unwrap_udt(vector))


def prepare_points(points: DataFrame) -> DataFrame:
    """Points as vectors in a fixed order, persisted for repeated fits."""
    fit_input = ordered_for_fit(point_vectors(points), ["id"]).persist()
    if fit_input.limit(1).count() == 0:
        fit_input.unpersist()
        raise EmptySampleError("no points to cluster")
    return fit_input


def fit_prepared_points(fit_input: DataFrame, points: DataFrame, k: int, seed: int = DEFAULT_SEED):
    """Fit k-means on prepared points; returns (centres, labelled points)."""
    model = fit_kmeans(fit_input, k=k, seed=seed, weight_col=None)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return centres, nearest_point_centres(points, centres)


def fit_points(points: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED):
    """Fit k-means on ``feature_points``; returns (centres, labelled points)."""
    _check_k(k)
    fit_input = prepare_points(points)
    try:
        return fit_prepared_points(fit_input, points, k, seed)
    finally:
        fit_input.unpersist()


def point_sweep(
    points: DataFrame,
    k_from: int = 2,
    k_to: int = 20,
    seed: int = DEFAULT_SEED,
    parallel_fits: int = 4,
) -> DataFrame:
    """``(k, wssse, silhouette)`` of k-means of array points for each k.

    The points are ordered and persisted once for all fits; a few fits run
    at once, each independent and seeded.  One pass then labels every point
    for all fits.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.functions import vector_to_array

    spark = points.sparkSession
    sizes = range(k_from, k_to + 1)
    for k in sizes:
        _check_k(k)
    fit_input = prepare_points(points)
    labelled = None

    def fit_one(k: int) -> np.ndarray:
        return np.array(fit_kmeans(fit_input, k=k, seed=seed, weight_col=None).clusterCenters())

    def silhouette_of(n: int) -> float | None:
        return _silhouette(labelled.select("features", F.col("near")[n]["cluster"].alias("cluster")), totals[f"n{n}"])

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            fits = list(pool.map(fit_one, sizes))
            near = _nearest_labels(vector_to_array("features"), fits)
            labelled = fit_input.select("features", near.alias("near")).persist()
            sums = [F.sum(F.col("near")[n]["distance"]).alias(f"w{n}") for n in range(len(fits))]
            used = [F.size(F.collect_set(F.col("near")[n]["cluster"])).alias(f"n{n}") for n in range(len(fits))]
            totals = labelled.agg(*sums, *used).first()
            scores = list(pool.map(silhouette_of, range(len(fits))))
    finally:
        if labelled is not None:
            labelled.unpersist()
        fit_input.unpersist()
    rows = [(k, float(totals[f"w{n}"]), scores[n]) for n, k in enumerate(sizes)]
    return spark.createDataFrame(rows, "k int, wssse double, silhouette double")


def point_clusters(points: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(cluster, centre, size)``: the fitted centres and how many points
    are nearest to each."""
    spark = points.sparkSession
    centres, labelled = fit_points(points, k, seed)
    table = spark.createDataFrame(
        [(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return (
        table.join(sizes, "cluster", "left")
        .fillna(0, subset=["size"])
        .select("cluster", "centre", F.col("size").cast("bigint"))
    )


def point_silhouette(
    labelled_points: DataFrame, vector_points: DataFrame, populated: int | None = None
) -> float | None:
    """Mean silhouette (squared Euclidean) of labelled points; ``vector_points``
    holds ``(id, features)`` vectors.  None when fewer than two clusters are
    populated (``populated``, when already known)."""
    if populated is None:
        populated = labelled_points.select("cluster").distinct().limit(2).count()
    return _silhouette(vector_points.join(labelled_points.select("id", "cluster"), "id"), populated)


def _silhouette(labelled: DataFrame, populated: int) -> float | None:
    """Mean silhouette of ``(features, cluster)`` rows with ``populated``
    clusters; None for fewer than two."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    if populated < 2:
        return None
    evaluator = ClusteringEvaluator(
        featuresCol="features",
        predictionCol="cluster",
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(evaluator.evaluate(labelled.withColumn("cluster", F.col("cluster").cast("double"))))
