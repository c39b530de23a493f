"""Approximate word statistics that stay small however large the sample.

* :func:`approx_distinct_words` uses Spark's HyperLogLog++ aggregate with a
  0.5% relative standard deviation, so a 2% error is four deviations away.
* :func:`heavy_words` reports every word at or above a share ``phi`` of all
  occurrences.  Counts come from a partial (map-side combined) aggregation,
  which merges the per-partition counts of a frequent word before the
  shuffle, and are exact, so they meet any error bound ``eps``.  The output
  holds at most ``1 / (phi - eps)`` words per group, unlike a packed list
  of every word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import dictionary_words, profile_words

DISTINCT_RSD = 0.005
PHI = 0.001
EPS = 0.0001


def approx_distinct_words(sample: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(distinct_words)``: estimated number of distinct dictionary words."""
    return sample.select(F.explode(dictionary_words("desc_image")).alias("w")).agg(
        F.approx_count_distinct("w", rsd).cast("double").alias("distinct_words")
    )


def _heavy(counts: DataFrame, group: list[str], phi: float, eps: float) -> DataFrame:
    """Keep rows whose count reaches ``phi`` of their group's total.

    The counts are exact, so every word at or above ``phi`` is kept, none
    below ``phi - eps`` is, and each count is within ``eps`` of the truth.
    """
    if not group:
        total = counts.agg(F.sum("count").alias("t")).first()["t"] or 0
        return counts.filter(F.col("count") >= F.lit(phi * total))
    # One row per group (cluster); AQE broadcasts it once its measured size
    # is small.
    totals = counts.groupBy(*group).agg(F.sum("count").alias("_total"))
    joined = counts.join(totals, group)
    kept = joined.filter(F.col("count") >= F.lit(phi) * F.col("_total"))
    return kept.drop("_total")


def heavy_words(sample: DataFrame, phi: float = PHI, eps: float = EPS) -> DataFrame:
    """``(word, count)`` for every dictionary word with at least ``phi`` of
    all occurrences."""
    counts = (
        sample.select(F.explode(dictionary_words("desc_image")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _heavy(counts, [], phi, eps)


def cluster_heavy_words(labelled: DataFrame, phi: float = PHI, eps: float = EPS) -> DataFrame:
    """``(cluster, word, count)`` for every profile word with at least
    ``phi`` of its cluster's occurrences (the empty word included)."""
    counts = (
        labelled.select("cluster", F.explode(profile_words("desc_image")).alias("word"))
        .groupBy("cluster", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _heavy(counts, ["cluster"], phi, eps)
