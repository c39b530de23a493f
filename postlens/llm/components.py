"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link nodes to the smallest node next to them.

    ``links`` run from the larger to the smaller node.  Each node passes its
    smallest neighbour on to its larger neighbours (``larger_only``) or to its
    smaller ones and itself.  The minimum is aggregated before the join, so a
    node with very many links costs no task more than its share.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select(F.col("high").alias("low"), F.least("high", "least").alias("least"))
        moved = links.join(least, "low").select("high", F.col("least").alias("low"))
    else:
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.unionByName(least.select("high", F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b, one type).

    The root is the component's smallest node.  Links are turned towards
    smaller nodes in alternating steps until every component is a star, which
    takes a number of steps that grows with the logarithm of its size.
    """
    now = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    state = None
    while True:
        now = materialize(_to_smallest(_to_smallest(now, True), False))
        new = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return now.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        now.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
