"""Short reports on given clusters: who writes in them, which words name them
and which hashtags belong to them.

Ranks keep only the first rows of each cluster.  Spark applies that limit
before it shuffles the rows, so a large cluster is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import materialize

# '#' and the letters, digits, marks and underscores after it.
HASHTAG = r"#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*)"


def _first_of_each_cluster(rows: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each cluster, numbered from 1 by ``rank``."""
    within = Window.partitionBy("cluster").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= n)


def top_users(user_cluster_mix: DataFrame, n: int = 10) -> DataFrame:
    """``(cluster, rank, username, posts, share)``: the users with most posts
    in each cluster, ties by name, and their share of all its posts.

    ``user_cluster_mix`` has one row per user and cluster (see
    :func:`postlens.operators.cohort.user_cluster_mix`)."""
    sizes = user_cluster_mix.groupBy("cluster").agg(F.sum("posts").alias("size"))
    top = _first_of_each_cluster(user_cluster_mix, n, F.desc("posts"), F.asc("username"))
    return top.join(sizes, "cluster").select(
        "cluster", "rank", "username", "posts", (F.col("posts") / F.col("size")).alias("share")
    )


def keywords(word_counts: DataFrame, n: int = 20) -> DataFrame:
    """``(cluster, rank, word, count, score)``: the words that are more
    frequent in a cluster than in all others together, by log-likelihood
    ratio.

    ``word_counts`` has rows ``(cluster, word, count)``."""
    sizes = word_counts.groupBy("cluster").agg(F.sum("count").alias("size"))
    # One row per cluster.
    sizes = sizes.withColumn("others", F.sum("size").over(Window.partitionBy()) - F.col("size"))
    # A word has at most one row per cluster.
    elsewhere = F.sum("count").over(Window.partitionBy("word")) - F.col("count")
    rows = word_counts.withColumn("elsewhere", elsewhere).join(sizes, "cluster")

    a, b, size, others = (F.col(c).cast("double") for c in ("count", "elsewhere", "size", "others"))
    rate = (a + b) / (size + others)
    score = 2 * (a * F.log(a / (size * rate)) + F.when(b > 0, b * F.log(b / (others * rate))).otherwise(0.0))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    typical = rows.where(exact("count") * exact("others") > exact("elsewhere") * exact("size"))
    top = _first_of_each_cluster(typical.withColumn("score", score), n, F.desc("score"), F.desc("count"), F.asc("word"))
    return top.select("cluster", "rank", "word", "count", "score")


def hashtag_clusters(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """``(tag, posts, users, cluster, in_cluster)``: for each hashtag its
    posts and users, and the label that most of its posts have.

    Ties go to the lowest label; without any label ``cluster`` is null and
    ``in_cluster`` 0.  Tags are lower-cased, and count once in a post."""
    found = F.regexp_extract_all("desc_image", F.lit(HASHTAG), F.lit(1))
    tags = F.array_distinct(F.transform(found, F.lower))
    tagged = (
        posts.select("id", "username", tags.alias("tags"))
        .where(F.size("tags") > 0)
        .join(labels.select("id", "cluster"), "id", "left")
        .select("username", "cluster", F.explode("tags").alias("tag"))
    )
    # Combined per user first, so that a very common tag stays spread out.
    per_user = tagged.groupBy("tag", "username", "cluster").agg(F.count(F.lit(1)).alias("n"))
    users = per_user.groupBy("tag").agg(F.count_distinct("username").alias("users"))
    per_label = per_user.groupBy("tag", "cluster").agg(F.sum("n").alias("n"))
    labelled = F.when(F.col("cluster").isNotNull(), F.struct("n", (-F.col("cluster")).alias("minus")))
    most = per_label.groupBy("tag").agg(F.sum("n").alias("posts"), F.max(labelled).alias("most"))
    return most.join(users, "tag").select(
        "tag",
        "posts",
        "users",
        (-F.col("most.minus")).alias("cluster"),
        F.coalesce("most.n", F.lit(0)).cast("long").alias("in_cluster"),
    )


def cluster_trends(labelled: DataFrame) -> DataFrame:
    """``(month, cluster, posts, users, share)``: each cluster's posts and users
    by calendar month, and its share of the month's posts.

    ``labelled`` has ``cluster``, ``created_at`` and ``username``.  Months are
    those of UTC in every session.  Each month has a row for every cluster,
    with zeros where it has no posts."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int"))
    counts = materialize(
        labelled.groupBy(F.trunc(day, "month").alias("month"), "cluster").agg(
            F.count(F.lit(1)).alias("posts"), F.countDistinct("username").alias("users")
        )
    )
    # One row per cluster comes to the driver.
    labels = sorted(r["cluster"] for r in counts.select("cluster").distinct().collect())
    sizes = counts.groupBy("month").agg(F.sum("posts").alias("size"))
    grid = sizes.withColumn("cluster", F.explode(F.array(*[F.lit(lab) for lab in labels]).cast("array<int>")))
    return grid.join(counts, ["month", "cluster"], "left").select(
        "month",
        "cluster",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        (F.coalesce("posts", F.lit(0)) / F.col("size")).alias("share"),
    )
