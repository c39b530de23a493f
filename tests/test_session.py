"""Scratch paths of the session, and tables that are not there yet."""

from __future__ import annotations

import pytest

from postlens.session import remove_scratch, scratch_path
from postlens.sources.tables import TableSet, read_if_present


def test_only_own_scratch_is_removed(spark, tmp_path):
    path = scratch_path(spark, "numbers")
    spark.range(3).write.parquet(path)
    remove_scratch(spark, path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
    (tmp_path / "kept").write_text("x")
    for other in (str(tmp_path), path):
        with pytest.raises(ValueError):
            remove_scratch(spark, other)
    assert (tmp_path / "kept").exists()


def test_only_missing_tables_count_as_empty(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none" / "*")) is None
    assert TableSet(spark, str(tmp_path / "none")).latest_run() is None
    (tmp_path / "broken.parquet").write_text("made up, not Parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_present(spark, str(tmp_path / "broken.parquet"))
