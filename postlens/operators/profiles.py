"""Cluster word profiles: which words each cluster's posts use.

The profile counts the cleaned caption split at single spaces with nothing
removed, so the empty word and pieces such as ``"\\n"`` are words; the
``nonblank`` option applies the dictionary's stripping instead.  Counting is
a partial aggregation on ``(cluster, word)``.  ``cluster_words`` packs a
cluster's counts into two parallel arrays, most frequent first; that row
holds every distinct word of the cluster, so for very large clusters prefer
the long form or :func:`postlens.operators.sketches.cluster_heavy_words`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import dictionary_words, profile_words


def labelled_rows(sample: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample rows whose id has a label, with ``cluster`` attached."""
    return sample.join(labels.select("id", "cluster"), "id", "inner")


def cluster_word_counts(labelled: DataFrame, nonblank: bool = False) -> DataFrame:
    """``(cluster, word, count)`` over labelled sample rows."""
    words = dictionary_words("desc_image") if nonblank else profile_words("desc_image")
    return (
        labelled.select("cluster", F.explode(words).alias("word"))
        .groupBy("cluster", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def pack_cluster_words(counts: DataFrame) -> DataFrame:
    """``(cluster, words, counts)``: parallel arrays sorted by count
    descending, then word ascending."""
    packed = counts.groupBy("cluster").agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col("word").alias("w")))
        ).alias("pairs")
    )
    return packed.select(
        "cluster",
        F.transform("pairs", lambda p: p["w"]).alias("words"),
        F.transform("pairs", lambda p: -p["neg"]).alias("counts"),
    )
