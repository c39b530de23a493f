"""The newest scrape of each post and of each account.

Posts are scraped repeatedly: a later scrape of an id has a later
``updated_at``, newer follower counts and sometimes an edited caption, and
an account's profile changes between scrapes.  These views keep one row per
post id or per username: the row with the greatest ``updated_at`` (nulls
count as oldest).  Rows that tie on it are ordered by their other columns,
greatest first, so the choice is the same on every run.

Both are one partial aggregation (``max_by``): each partition keeps its
newest row per key before the shuffle, so an account holding a third of
all rows sends a handful of rows, not a third of the table.  Spark runs it
sort-based because the buffer holds a whole row; that sort replaces the
sort a ``row_number()`` window would need, and this plan shuffles less.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.sources.posts import POST_LEVEL_COLUMNS


def _newest_first(columns: Sequence[str]) -> Column:
    """A sort key: each column's presence, then its value."""
    parts = []
    for c in columns:
        parts.append(F.col(c).isNotNull().alias(f"has_{c}"))
        parts.append(F.col(c).alias(f"v_{c}"))
    return F.struct(*parts)


def latest_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the greatest by ``order``, then by the
    remaining columns."""
    rest = [c for c in df.columns if c != key and c not in order]
    ranking = _newest_first([*order, *rest])
    value_cols = [c for c in df.columns if c != key]
    newest = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), ranking).alias("_row"))
    )
    return newest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def latest_posts(posts: DataFrame) -> DataFrame:
    """The newest scrape of every post id, with all posts columns."""
    return latest_rows(posts, "id", ["updated_at"])


def latest_accounts(posts: DataFrame) -> DataFrame:
    """Every named account's profile as of its newest scrape, with
    ``seen_at``, the time of that scrape."""
    post_cols = [c for c in POST_LEVEL_COLUMNS if c != "updated_at"]
    profiles = posts.drop(*post_cols).withColumnRenamed("updated_at", "seen_at")
    newest = latest_rows(profiles, "username", ["seen_at"])
    cols = [c for c in newest.columns if c != "seen_at"] + ["seen_at"]
    return newest.select(*cols)


def follower_history(posts: DataFrame) -> DataFrame:
    """Per named account and follower count: when scrapes first and last
    showed that count, and how many rows did.

    Follower counts change between scrapes; this tracks an account's growth
    without keeping every row.  A partial aggregation, so a hot account is
    reduced map-side.
    """
    return (
        posts.filter(F.col("username").isNotNull())
        .groupBy("username", "followers")
        .agg(
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
