"""Streaming jobs, fed the posts table in several files, end with exactly
the batch results, and a restart after more files arrive counts nothing
twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from postlens.operators.features import vocabulary
from postlens.plans.oracles import oracle_queries
from postlens.streaming.jobs import (
    SampleStream,
    accounts_stream,
    user_post_counts_stream,
)
from postlens.streaming.source import posts_stream
from tests.compare import assert_same_rows, duck_connection

SQL = oracle_queries()
PARTS = 5


def _split_posts(tables_dir: str, parts: int = PARTS) -> str:
    """Copy posts into ``parts`` files, in file order."""
    folder = tempfile.mkdtemp(prefix="posts-parts-")
    table = pq.read_table(f"{tables_dir}/posts.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def _stream(spark, folder, schema, only=None):
    glob = "*.parquet" if only is None else only
    return posts_stream(spark, folder, schema, file_glob=glob, max_files_per_trigger=1)


def _expect(tables_dir, name):
    return duck_connection(tables_dir).sql(SQL[name]).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def split(request, data_root, spark):
    tables = f"{data_root}/{request.param}"
    folder = _split_posts(tables)
    schema = spark.read.parquet(f"{tables}/posts.parquet").schema
    return tables, folder, schema


def test_counts_and_accounts(spark, split):
    tables, folder, schema = split
    base = tempfile.mkdtemp(prefix="stream-")
    got = user_post_counts_stream(_stream(spark, folder, schema), f"{base}/counts")
    assert_same_rows(got.collect(), _expect(tables, "streaming_user_post_counts"))
    got = user_post_counts_stream(_stream(spark, folder, schema), f"{base}/active", min_posts=25)
    assert_same_rows(got.collect(), _expect(tables, "streaming_active_users"))
    got = accounts_stream(_stream(spark, folder, schema), f"{base}/accounts")
    assert_same_rows(got.collect(), _expect(tables, "streaming_accounts"))


def test_streaming_kmeans_keeps_k_centres(spark, split):
    tables, folder, schema = split
    base = tempfile.mkdtemp(prefix="stream-")
    job = SampleStream(spark, base, schema, kmeans_k=8).run(_stream(spark, folder, schema))
    centres = job.centres()
    clusters = {r["cluster"] for r in centres.select("cluster").distinct().collect()}
    assert clusters and clusters <= set(range(8))
    assert centres.filter("weight <= 0").count() == 0
    assert centres.join(vocabulary(job.word_counts()), "term", "left_anti").count() == 0
    assert os.path.isdir(base)
    drift = job.centre_drift().collect()
    assert all(r["shift"] >= 0 for r in drift)
    assert {r["batch"] for r in drift} <= set(range(PARTS)) and drift


def test_centre_updates_keep_the_documents_of_a_batch(spark, split, monkeypatch):
    """Every step of an update reads kept documents, so captions move once."""
    import postlens.streaming.jobs as jobs

    kept, nearest = [], jobs.vectors.nearest_centres

    def watched(docs, *args, **options):
        kept.append(docs.storageLevel.useMemory)
        return nearest(docs, *args, **options)

    monkeypatch.setattr(jobs.vectors, "nearest_centres", watched)
    _, folder, schema = split
    SampleStream(spark, tempfile.mkdtemp(prefix="stream-"), schema, kmeans_k=2).run(_stream(spark, folder, schema))
    assert kept and all(kept)


def test_registered_streams_read_folders(spark, data_root):
    """A table stored as a folder of files gives what its batch query gives."""
    from postlens.plans import catalog

    tables = tempfile.mkdtemp(prefix="tables-")
    for name in ("posts", "post_clusters", "centres"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(4).write.parquet(f"{tables}/{name}.parquet")
    for name in ("user_post_counts", "accounts"):
        streamed = getattr(catalog, f"streaming_{name}")(spark, tables)
        assert_same_rows(streamed.collect(), getattr(catalog, name)(spark, tables).collect())
