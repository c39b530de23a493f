"""The active-user cohort and the account tables.

The sample ("cohort") is the set of non-blank posts of users with at least
``min_posts`` non-null captions.  Two details are deliberate:

* The threshold counts non-null captions *before* blank captions are
  removed, so a user may qualify and still have fewer sample rows, or none.
* A null username forms its own group when counting but never joins back,
  so it never enters the sample.

Counting is a partial (map-side combined) aggregation, so an account that
holds a large share of all rows does not overload one task.  Joining the
qualified users back to their posts spreads hot accounts over several
partitions (see :mod:`postlens.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import is_nonblank
from postlens.operators.joins import join_split_hot_keys
from postlens.session import default_parallelism, materialize
from postlens.sources.posts import (
    POST_LEVEL_COLUMNS,
    REQUIRED_POST_COLUMNS,
    require_columns,
)

DEFAULT_MIN_POSTS = 25


def user_post_counts(posts: DataFrame) -> DataFrame:
    """One row per username value (null is a group): ``image_count`` is the
    number of the user's rows whose caption is not null."""
    return posts.groupBy("username").agg(F.count("desc_image").alias("image_count"))


def active_users(posts: DataFrame, min_posts: int = DEFAULT_MIN_POSTS) -> DataFrame:
    """Users whose non-null caption count reaches ``min_posts`` (inclusive)."""
    return user_post_counts(posts).filter(F.col("image_count") >= F.lit(min_posts))


def nonblank_posts(posts: DataFrame) -> DataFrame:
    """Rows whose caption is not null and not only U+0020 spaces."""
    return posts.filter(is_nonblank("desc_image"))


def active_user_posts(posts: DataFrame, min_posts: int = DEFAULT_MIN_POSTS) -> DataFrame:
    """The sample: ``image_count`` followed by every posts column, one row per
    qualifying posts row (repeats stay)."""
    require_columns(posts, REQUIRED_POST_COLUMNS)
    # One row per user, read three times below (total, split and all keys):
    # materialised once so the caption column is scanned once for counting.
    active = materialize(
        active_users(posts, min_posts).filter(F.col("username").isNotNull())
    )
    candidates = nonblank_posts(posts).filter(F.col("username").isNotNull())
    joined = join_split_hot_keys(
        candidates,
        active,
        key="username",
        weight_col="image_count",
        partitions=default_parallelism(posts.sparkSession),
        spread_by=["id"],
    )
    return joined.select("image_count", *posts.columns)


def accounts(posts: DataFrame, post_columns: tuple[str, ...] = POST_LEVEL_COLUMNS) -> DataFrame:
    """Distinct profile rows: drop the post-level columns, keep one row per
    distinct remaining row (nulls compare equal, null usernames kept)."""
    require_columns(posts, post_columns)
    return posts.drop(*post_columns).distinct()


def sample_accounts(
    sample: DataFrame, post_columns: tuple[str, ...] = POST_LEVEL_COLUMNS
) -> DataFrame:
    """Distinct ``(image_count, username, profile...)`` rows of the sample."""
    require_columns(sample, post_columns, what="sample")
    return sample.drop(*post_columns).distinct()


def sample_posts(sample: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample rows (without ``image_count``) with the label of their id;
    ``cluster`` is null for ids without a label.  Matched by id, never by
    position."""
    rows = sample.drop("image_count")
    return rows.join(labels.select("id", "cluster"), "id", "left").select(
        *rows.columns, "cluster"
    )


def user_cluster_mix(sample: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (username, cluster): how many of the user's sample rows carry the
    label.  Rows whose id has no label are left out."""
    return (
        sample.select("id", "username")
        .join(labels.select("id", "cluster"), "id", "inner")
        .groupBy("username", "cluster")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def with_sample_flag(posts: DataFrame, min_posts: int = DEFAULT_MIN_POSTS) -> DataFrame:
    """Every non-blank posts row, whoever wrote it, with ``in_sample``: whether
    :func:`active_user_posts` has it."""
    active = materialize(active_users(posts, min_posts).filter(F.col("username").isNotNull()))
    joined = join_split_hot_keys(
        nonblank_posts(posts),
        active,
        key="username",
        weight_col="image_count",
        partitions=default_parallelism(posts.sparkSession),
        how="left",
        spread_by=["id"],
    )
    return joined.select(*posts.columns, F.col("image_count").isNotNull().alias("in_sample"))
