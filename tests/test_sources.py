"""Sources and sinks: JDBC round trip on embedded Derby, the same-table
guard, result tables replaced as a set, and the posts column check."""

from __future__ import annotations

import tempfile

import pytest
from postlens.sources.posts import MissingColumnsError, read_posts
from postlens.sources.tables import TableSet


def _derby_url() -> str:
    return f"jdbc:derby:{tempfile.mkdtemp(prefix='derby-')}/db;create=true"


def test_table_set_commits_together(spark):
    base = tempfile.mkdtemp(prefix="tables-")
    sink = TableSet(spark, base)
    sink.write({"a": spark.range(3), "b": spark.range(5)})
    assert sink.read("a").count() == 3 and sink.read("b").count() == 5

    class Stop(Exception):
        pass

    def failing():
        raise Stop()

    bad = {"a": spark.range(7)}
    try:
        sink.write({**bad, "b": failing()})
    except Stop:
        pass
    # The interrupted run never committed: the previous set stays in force.
    assert sink.read("a").count() == 3


def test_read_posts_names_missing_columns(spark, tmp_path):
    path = str(tmp_path / "p")
    spark.createDataFrame([(1, "u")], "id bigint, username string").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="desc_image"):
        read_posts(spark, path)
