"""The posts input: loading, column checks and the ``posts`` SQL view.

A posts table holds one row per stored scrape.  Six columns are required by
name; every other column is a profile attribute of the poster and passes
through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.jdbc import read_jdbc

REQUIRED_POST_COLUMNS = (
    "id",
    "username",
    "desc_image",
    "source_image",
    "created_at",
    "updated_at",
)

# The post-level columns; whatever else a row holds describes the account.
POST_LEVEL_COLUMNS = ("id", "desc_image", "source_image", "created_at", "updated_at")


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs by name."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "posts") -> None:
    """Fail with an error naming every required column that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(
            f"{what} table is missing required column(s): {', '.join(missing)}"
        )


def as_posts(df: DataFrame, view_name: str | None = "posts") -> DataFrame:
    """Check that ``df`` is a posts table and register it for SQL.

    Rows and columns are unchanged; repeats stay.
    """
    require_columns(df, REQUIRED_POST_COLUMNS)
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def read_posts(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    view_name: str | None = "posts",
) -> DataFrame:
    """Read a posts table from files (Parquet by default) or a catalog table.

    ``fmt="table"`` reads ``path`` as a table name from the catalog.
    """
    if fmt == "table":
        df = spark.read.table(path)
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(path)
    return as_posts(df, view_name)


def read_posts_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
    view_name: str | None = "posts",
) -> DataFrame:
    """Read a posts table from a database, in parallel ranges of ``id``."""
    df = read_jdbc(
        spark,
        url,
        table,
        properties=properties,
        partition_column="id",
        num_partitions=num_partitions,
    )
    return as_posts(df, view_name)
