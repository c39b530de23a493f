"""K-means on whole numbers, with the threshold algorithm for assignments.

For every dimension, the centroids stand in a list sorted by their component.
Each vector starts at its own component's place in every list and walks outward
to the next nearest centroid, in all dimensions at once.  The squared distances
at these frontiers add up to a lower bound for every centroid not met yet, so
the walk ends when the sum exceeds the best exact distance found.  It goes on
while the two are equal, since a centroid as near may have a smaller number.

A round is one pass over the vectors.  Tasks add up components by centroid, and
only these sums, one row for each centroid and task, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import with_results

#: Components beyond this can make a squared distance too long for 64 bits.
_LARGEST = 1 << 27
_FAR = np.int64(1 << 40)


def whole_numbers(vectors: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold usable vectors, and ``floor(scale * x)`` of their components.

    A usable vector has ``size`` components, none null, not finite or too large.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
    # Nulls become NaN here.
    scaled = np.floor(flat.to_numpy(zero_copy_only=False).reshape(len(rows), size) * scale)
    usable = (np.abs(scaled) <= _LARGEST).all(axis=1)
    return rows[usable], scaled[usable].astype(np.int64)


class Centroids:
    """Centroids with a sorted list of them for every dimension."""

    def __init__(self, components: np.ndarray) -> None:
        self.components = components
        count, size = components.shape
        order = np.argsort(components, axis=0, kind="stable")
        ends = np.full((1, size), _FAR)
        ordered = np.concatenate([-ends, np.take_along_axis(components, order, 0), ends])
        self.lists = np.ascontiguousarray(ordered.T)
        self.numbers = np.pad(order.T, ((0, 0), (1, 1)))
        self.offsets = np.arange(size) * (count + 2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance."""
        count, size = self.components.shape
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.full(len(vectors), count)
        met = np.zeros((len(vectors), count), bool)
        right = np.stack([np.searchsorted(self.lists[d], vectors[:, d]) for d in range(size)], axis=1) + self.offsets
        left = right - 1
        rows = np.arange(len(vectors))
        lists, numbers = self.lists.ravel(), self.numbers.ravel()
        while len(rows):
            now = vectors[rows]
            below, above = now - lists[left], lists[right] - now
            down = below <= above
            reached = numbers[np.where(down, left, right)]
            frontier = np.where(down, below, above)
            left, right = left - down, right + ~down
            new = np.zeros((len(rows), count), bool)
            new[np.arange(len(rows))[:, None], reached] = True
            new &= ~met[rows]
            met[rows] |= new
            for number in range(count):
                at = np.flatnonzero(new[:, number])
                away = now[at] - self.components[number]
                distance = np.einsum("ij,ij->i", away, away)
                at = rows[at]
                nearer = (distance < best[at]) | ((distance == best[at]) & (number < found[at]))
                best[at[nearer]], found[at[nearer]] = distance[nearer], number
            going = (np.einsum("ij,ij->i", frontier, frontier) <= best[rows]) & ~met[rows].all(axis=1)
            rows, left, right = rows[going], left[going], right[going]
        return found, best


@dataclass
class Clusters:
    """Final centroids, and the distances of their vectors added up."""

    centroids: np.ndarray
    inertia: list[int]


def _slices(batch: pa.RecordBatch, centroids: int, size: int) -> Iterator[pa.RecordBatch]:
    step = max(64, (1 << 20) // (centroids + 4 * size))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def _totals(vectors: DataFrame, components: np.ndarray, scale: int) -> tuple[np.ndarray, list[list[int]], list[int]]:
    """Vectors, added components and added distances of every centroid."""
    count, size = components.shape
    spread = Centroids(components)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, inertia = [0] * count, [0] * count
        sums = np.zeros((count, size), np.int64)
        for batch in batches:
            for part in _slices(batch, count, size):
                _, whole = whole_numbers(part.column(0), size, scale)
                found, distances = spread.nearest(whole)
                for number in np.unique(found).tolist():
                    own = found == number
                    counts[number] += int(own.sum())
                    sums[number] += whole[own].sum(axis=0)
                    inertia[number] += sum(distances[own].tolist())
        used = [n for n in range(count) if counts[n]]
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": pa.array(used, pa.int32()),
                "vectors": pa.array([counts[n] for n in used], pa.int64()),
                "inertia": pa.array([str(inertia[n]) for n in used], pa.string()),
                "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64())),
            }
        )

    parts = vectors.mapInArrow(add, "cluster int, vectors long, inertia string, sums array<long>")
    # Decimals hold sums that a long doesn't.
    long = "decimal(38,0)"
    added = parts.groupBy("cluster").agg(
        F.sum("vectors").alias("vectors"),
        F.sum(F.col("inertia").cast(long)).alias("inertia"),
        F.array(*[F.sum(F.col("sums")[d].cast(long)) for d in range(size)]).alias("sums"),
    )
    counts, sums, inertia = np.zeros(count, np.int64), [[0] * size] * count, [0] * count
    for row in added.collect():
        counts[row["cluster"]], inertia[row["cluster"]] = row["vectors"], int(row["inertia"])
        sums[row["cluster"]] = [int(x) for x in row["sums"]]
    return counts, sums, inertia


def _starts(vectors: DataFrame, centroids: int, size: int, scale: int) -> np.ndarray:
    """The usable vectors that come first by their place."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_numbers(batch.column(0), size, scale)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * size, pa.int32()), pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([flat, batch.column(1).take(pa.array(rows))], ["whole", "place"])

    first = vectors.mapInArrow(usable, "whole array<long>, place string")
    rows = first.orderBy(F.col("place").asc_nulls_last(), "whole").limit(centroids).collect()
    return np.array([r["whole"] for r in rows], np.int64).reshape(len(rows), size)


def fit_clusters(
    vectors: DataFrame,
    vector_col: str,
    order: Column,
    centroids: int = 8,
    size: int = 64,
    scale: int = 1024,
    rounds: int = 10,
) -> Clusters:
    """Move ``centroids`` centroids for a number of rounds.

    They start as the vectors that come first by ``order``, a text (nulls last,
    equal ones by their components), fewer if there are fewer vectors.  Each becomes
    the componentwise floor of its vectors' mean, and one without vectors stays.
    The driver holds ``centroids * size`` numbers.
    """
    placed = vectors.select(F.col(vector_col).alias("vector"), order.alias("place"))
    only = placed.select("vector")
    components = _starts(placed, centroids, size, scale)
    for _ in range(rounds if len(components) else 0):
        counts, sums, _ = _totals(only, components, scale)
        moved = [
            [total // int(n) for total in added] if n else old
            for n, added, old in zip(counts, sums, components.tolist(), strict=True)
        ]
        if moved == components.tolist():
            break
        components = np.array(moved, np.int64)
    return Clusters(components, _totals(only, components, scale)[2] if len(components) else [])


def assign_clusters(vectors: DataFrame, vector_col: str, clusters: Clusters, scale: int = 1024) -> DataFrame:
    """Every usable vector's row with its nearest centroid.

    Adds ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (the distances of the cluster and of all clusters added up, null beyond 64
    bits) and ``centroid``, its components.  A vector takes no part if it has
    another number of components than the centroids, a null or infinite one, or
    one whose whole number exceeds 2^27 in size.
    """
    count, size = clusters.centroids.shape
    spread = Centroids(clusters.centroids) if count else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, count, size) if spread else ():
                rows, whole = whole_numbers(part.column(1), size, scale)
                found, distances = spread.nearest(whole)
                kept = part.column(0).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([kept, pa.array(found, pa.int32()), pa.array(distances)], ["row", "cluster", "distance"])

    packed = vectors.select(F.struct("*").alias("row"), F.col(vector_col).alias("vector"))
    schema = packed.select("row").schema.add("cluster", "integer").add("distance", "long")
    found = packed.mapInArrow(assign, schema)
    longest = (1 << 63) - 1
    total = sum(clusters.inertia)
    table = [(i, n if n <= longest else None, total if total <= longest else None, c) for i, (n, c) in enumerate(zip(clusters.inertia, clusters.centroids.tolist(), strict=True))]
    spark = vectors.sparkSession
    about = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    found = found.join(F.broadcast(about), "cluster")
    added = ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    return found.select(*with_results("row", vectors, {c: F.col(c) for c in added}))
