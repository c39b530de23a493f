"""Ready-to-run queries over a folder of Parquet tables.

Each function takes a session and the folder holding ``posts.parquet``,
``post_clusters.parquet``, ``centres.parquet`` and ``feature_points.parquet``
and returns a DataFrame.  Jobs that write result tables put them below the
session's shared work folder (``spark.checkpoint.dir``).

Tables:

* ``posts`` - one row per stored scrape of a post, with the poster's
  profile as of that scrape.
* ``post_clusters`` - ``(id, cluster)`` labels supplied for post ids.
* ``centres`` - ``(cluster, term, weight)`` given cluster centres in long
  form; a term missing under a cluster has weight 0 there.
* ``feature_points`` - ``(id, features)`` numeric post vectors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import (
    cohort,
    features,
    history,
    kmeans,
    profiles,
    reports,
    sketches,
    vectors,
    words,
)
from postlens.plans import models, topics
from postlens.session import scratch_path, workspace_dir
from postlens.sources.jdbc import jdbc_roundtrip as _jdbc_roundtrip
from postlens.sources.posts import read_posts
from postlens.sources.tables import TableSet


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_posts(spark, f"{tables_dir}/posts.parquet")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _folder_key(tables_dir: str) -> str:
    """A short, stable name for an input folder."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def _tables(spark: SparkSession, tables_dir: str, job: str) -> TableSet:
    """The result-table folder of ``job`` for the input folder ``tables_dir``."""
    return TableSet(spark, f"{workspace_dir(spark)}/tables/{job}-{_folder_key(tables_dir)}")


def _write_one(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Replace table ``name`` and read back the rows just written."""
    sink = _tables(spark, tables_dir, name)
    return sink.read(name, sink.write({name: df}))


def _sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample for single-pass queries; multi-step vector work goes
    through :class:`topics.Corpus`, which caches it and its documents."""
    return cohort.active_user_posts(_posts(spark, tables_dir))


def _corpus(spark: SparkSession, tables_dir: str, cleaned: bool = False) -> topics.Corpus:
    return topics.Corpus(_posts(spark, tables_dir), cleaned=cleaned)


# --- input and cohort -------------------------------------------------------


def load_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts table, checked for its required columns and registered for
    SQL as ``posts``."""
    return _posts(spark, tables_dir)


def user_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per username (null included): rows with a non-null caption."""
    return cohort.user_post_counts(_posts(spark, tables_dir))


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 25 non-null captions."""
    return cohort.active_users(_posts(spark, tables_dir))


def nonblank_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose caption is not null and not only spaces."""
    return cohort.nonblank_posts(_posts(spark, tables_dir))


def active_user_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample: non-blank posts of active users, with their counts."""
    return _sample(spark, tables_dir)


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profile rows of all posts; also written as table
    ``accounts``."""
    out = cohort.accounts(_posts(spark, tables_dir))
    return _write_one(spark, tables_dir, "accounts", out)


def sample_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profile rows of the sample with caption counts; also
    written as table ``sample_accounts``."""
    out = cohort.sample_accounts(_sample(spark, tables_dir))
    return _write_one(spark, tables_dir, "sample_accounts", out)


def sample_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample rows with the given label of their id (null when none); also
    written as table ``sample_posts``."""
    sample = _sample(spark, tables_dir)
    out = cohort.sample_posts(sample, _table(spark, tables_dir, "post_clusters"))
    return _write_one(spark, tables_dir, "sample_posts", out)


def user_cluster_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active user and given label: the user's labelled sample rows."""
    sample = _sample(spark, tables_dir)
    return cohort.user_cluster_mix(sample, _table(spark, tables_dir, "post_clusters"))


def latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest scrape of every post id."""
    return history.latest_posts(_posts(spark, tables_dir))


def latest_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named account's profile as of its newest scrape."""
    return history.latest_accounts(_posts(spark, tables_dir))


def follower_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and follower count: first and last scrape showing it."""
    return history.follower_history(_posts(spark, tables_dir))


def jdbc_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the account table to a database table and read it back.

    The database is ``spark.postlens.jdbc.url`` when set; otherwise an
    embedded Derby database below the work folder, which only this Spark
    process can open.
    """
    url = spark.conf.get("spark.postlens.jdbc.url", None)
    if not url:
        url = f"jdbc:derby:{scratch_path(spark, 'derby')};create=true"
    table = "ACCOUNTS"
    return _jdbc_roundtrip(
        spark, cohort.accounts(_posts(spark, tables_dir)), url, table, source_table="POSTS"
    )


# --- text and features ------------------------------------------------------


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample caption cleaned to lower-case ASCII letters and spaces."""
    return words.clean_text(_sample(spark, tables_dir))


def post_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary words of each sample row."""
    return words.post_words(_sample(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word dictionary with dense ids; also written as table
    ``word_counts``."""
    out = words.word_counts(_sample(spark, tables_dir))
    return _write_one(spark, tables_dir, "word_counts", out)


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens of each sample caption."""
    return features.post_tokens(_sample(spark, tables_dir))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms learnt from the word dictionary, with corpus counts."""
    return _corpus(spark, tables_dir).vocabulary


def term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term counts of each sample row over the vocabulary."""
    return features.term_vectors(_corpus(spark, tables_dir).doc_terms)


def term_vectors_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts of each sample row from its cleaned dictionary words."""
    return features.term_vectors(_corpus(spark, tables_dir, cleaned=True).doc_terms)


def missed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens that miss the vocabulary, with occurrence counts."""
    c = _corpus(spark, tables_dir)
    return features.missed_tokens(c.docs, c.vocabulary)


def empty_vector_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample rows whose vector is all zeros."""
    c = _corpus(spark, tables_dir)
    return features.empty_vector_posts(c.docs, c.doc_terms)


def feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, words and tokens that survive each text stage."""
    c = _corpus(spark, tables_dir)
    return features.feature_coverage(
        c.sample, c.word_occurrences, c.docs, c.vocabulary, c.doc_terms
    )


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct dictionary words."""
    return sketches.approx_distinct_words(_sample(spark, tables_dir))


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary words with at least 0.1% of all occurrences."""
    return sketches.heavy_words(_sample(spark, tables_dir))


# --- given labels and centres -----------------------------------------------


def _labelled(spark: SparkSession, tables_dir: str) -> tuple[topics.Corpus, DataFrame]:
    c = _corpus(spark, tables_dir)
    return c, c.labelled_docs(_table(spark, tables_dir, "post_clusters"))


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample row's nearest given centre and squared distance."""
    c = _corpus(spark, tables_dir)
    near = vectors.nearest_centres(c.docs, c.doc_terms, _table(spark, tables_dir, "centres"))
    return features.repeat_by_copies(near, ["id", "cluster", "distance"])


def wssse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed squared distance of sample rows to their nearest given centre."""
    c = _corpus(spark, tables_dir)
    near = vectors.nearest_centres(c.docs, c.doc_terms, _table(spark, tables_dir, "centres"))
    return near.agg(
        F.coalesce(F.sum(F.col("distance") * F.col("copies")), F.lit(0.0)).alias("wssse"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
    )


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean term-count vector of each given label, in long form."""
    c, ld = _labelled(spark, tables_dir)
    return vectors.cluster_means(ld, c.docs, c.doc_terms)


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the sample vectors under the given labels."""
    c, ld = _labelled(spark, tables_dir)
    return vectors.mean_silhouette(vectors.point_silhouettes(ld, c.docs, c.doc_terms))


def point_silhouettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of every labelled sample row."""
    c, ld = _labelled(spark, tables_dir)
    scores = vectors.point_silhouettes(ld, c.docs, c.doc_terms)
    return features.repeat_by_copies(scores, ["id", "cluster", "silhouette"])


def within_cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and squared error about its mean of each given label."""
    c, ld = _labelled(spark, tables_dir)
    return vectors.within_cluster_cost(ld, c.docs, c.doc_terms)


def _labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = _sample(spark, tables_dir)
    return profiles.labelled_rows(sample, _table(spark, tables_dir, "post_clusters"))


def cluster_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per given label: word counts with empty and white-space words."""
    return profiles.cluster_word_counts(_labelled_rows(spark, tables_dir))


def cluster_word_counts_nonblank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per given label: word counts with the dictionary's stripping."""
    return profiles.cluster_word_counts(_labelled_rows(spark, tables_dir), nonblank=True)


def cluster_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per given label: words and counts packed most frequent first; also
    written as table ``cluster_words``."""
    out = profiles.pack_cluster_words(profiles.cluster_word_counts(_labelled_rows(spark, tables_dir)))
    return _write_one(spark, tables_dir, "cluster_words", out)


def approx_cluster_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per given label: words with at least 0.1% of its occurrences."""
    return sketches.cluster_heavy_words(_labelled_rows(spark, tables_dir))


def cluster_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per given label: the ten users with most posts."""
    return reports.top_users(user_cluster_mix(spark, tables_dir))


def cluster_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per given label: the twenty words that set it apart."""
    return reports.keywords(cluster_word_counts_nonblank(spark, tables_dir))


def hashtag_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: its posts, its users and its most common given label."""
    return reports.hashtag_clusters(_posts(spark, tables_dir), _table(spark, tables_dir, "post_clusters"))


def cluster_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and given label: posts, users and share of the month."""
    return reports.cluster_trends(_labelled_rows(spark, tables_dir))


# --- clustering -------------------------------------------------------------


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centres of k-means (k=8) on the sample's term vectors."""
    return topics.fit_centres(_corpus(spark, tables_dir), k=8).table


def clustering_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of centres, WSSSE and silhouette of the k=8 fit."""
    c = _corpus(spark, tables_dir)
    _fitted, scores = topics.fit_and_score(c, k=8)
    return scores


def kmeans_from_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means steps on the sample vectors from the given centres."""
    c = _corpus(spark, tables_dir)
    return kmeans.lloyd_from_centres(c.docs, c.doc_terms, _table(spark, tables_dir, "centres"))


def cluster_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end clustering (k=8); writes its five tables together."""
    sink = _tables(spark, tables_dir, "cluster_posts")
    return topics.cluster_posts(_posts(spark, tables_dir), k=8, output=sink)


def cluster_posts_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end clustering on vectors of cleaned dictionary words."""
    sink = _tables(spark, tables_dir, "cluster_posts_cleaned")
    return topics.cluster_posts(_posts(spark, tables_dir), k=8, output=sink, cleaned=True)


def cluster_posts_with_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant job keeping tokens; writes word counts, labelled posts and
    the fit's scores."""
    sink = _tables(spark, tables_dir, "cluster_posts_with_tokens")
    rows, _scores = topics.cluster_posts_with_tokens(_posts(spark, tables_dir), k=8, output=sink)
    return rows


def label_all_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save topics, then label every non-blank post from the saved
    model, whether or not its user is in the sample."""
    posts = _posts(spark, tables_dir)
    store = _tables(spark, tables_dir, "topic_model")
    model = models.load_model(store, models.fit_model(posts, store, k=8))
    return models.label_posts(cohort.with_sample_flag(posts), model).select("id", "in_sample", "cluster")


def recluster_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new clustering (k=8) that keeps the numbers of the given labels."""
    clustered = topics.cluster_posts(_posts(spark, tables_dir), k=8)
    return models.recluster_posts(clustered, _table(spark, tables_dir, "post_clusters"))


def cluster_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users in eight clusters by the words they write."""
    return models.cluster_users(_posts(spark, tables_dir), k=8)


def k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WSSSE and silhouette of k-means for k = 2..20; restartable."""
    base = workspace_dir(spark)
    sink = _tables(spark, tables_dir, "k_sweep")
    return topics.k_sweep(
        _posts(spark, tables_dir), 2, 20, progress_path=f"{base}/progress/k_sweep", output=sink
    )


def kmeans_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means (k=8) of the numeric post vectors: centres and sizes."""
    return kmeans.point_clusters(_table(spark, tables_dir, "feature_points"), k=8)


def k_sweep_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WSSSE and silhouette of k-means of the numeric vectors, k = 2..20."""
    return kmeans.point_sweep(_table(spark, tables_dir, "feature_points"), 2, 20)


# --- streaming --------------------------------------------------------------
#
# Each streaming query reads posts.parquet of the folder as a stream,
# processes everything available and returns its result once the whole
# table has arrived.  Progress is kept below the work folder, keyed by the
# input folder, so a rerun resumes instead of counting rows twice.


# Bumped whenever the layout of saved streaming state changes, so a run
# never resumes from state written in an older layout.
STATE_LAYOUT = 7

# Files of the posts table that one micro-batch reads at most.
STREAM_FILES = 1000


def _stream_base(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{workspace_dir(spark)}/streams/v{STATE_LAYOUT}/{name}-{_folder_key(tables_dir)}"


def _posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postlens.streaming.source import is_folder, posts_stream

    schema = _posts(spark, tables_dir).schema
    path = f"{tables_dir.rstrip('/')}/posts.parquet"
    if is_folder(spark, path):
        return posts_stream(spark, path, schema, max_files_per_trigger=STREAM_FILES)
    # A single file can only be streamed as a member of its folder.
    return posts_stream(spark, tables_dir, schema, file_glob="posts.parquet")


def _sample_stream(spark: SparkSession, tables_dir: str, kmeans_k: int | None = None):
    from postlens.streaming.jobs import SampleStream

    name = "sample-kmeans" if kmeans_k else "sample"
    job = SampleStream(
        spark,
        _stream_base(spark, tables_dir, name),
        _posts(spark, tables_dir).schema,
        labels=_table(spark, tables_dir, "post_clusters"),
        kmeans_k=kmeans_k,
    )
    return job.run(_posts_stream(spark, tables_dir))


def streaming_user_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running non-null caption counts per user, final state."""
    from postlens.streaming.jobs import user_post_counts_stream

    return user_post_counts_stream(
        _posts_stream(spark, tables_dir), _stream_base(spark, tables_dir, "user_post_counts")
    )


def streaming_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users reported once their count reaches 25, with final counts."""
    from postlens.streaming.jobs import user_post_counts_stream

    return user_post_counts_stream(
        _posts_stream(spark, tables_dir),
        _stream_base(spark, tables_dir, "active_users"),
        min_posts=cohort.DEFAULT_MIN_POSTS,
    )


def streaming_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct account rows, maintained as posts arrive."""
    from postlens.streaming.jobs import accounts_stream

    return accounts_stream(
        _posts_stream(spark, tables_dir), _stream_base(spark, tables_dir, "accounts")
    )


def streaming_active_user_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample rows, each emitted once when its user qualifies or later."""
    return _sample_stream(spark, tables_dir).sample_rows()


def streaming_sample_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct account rows of the sample with final caption counts."""
    return _sample_stream(spark, tables_dir).sample_accounts()


def streaming_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary word counts of the sample, kept up to date."""
    return _sample_stream(spark, tables_dir).word_counts()


def streaming_cluster_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-label profile word counts of the sample, kept up to date."""
    return _sample_stream(spark, tables_dir).cluster_word_counts()


def streaming_cluster_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest given centre of every arriving non-blank post."""
    from postlens.streaming.jobs import cluster_assignment_stream

    return cluster_assignment_stream(
        _posts_stream(spark, tables_dir),
        _table(spark, tables_dir, "centres"),
        _stream_base(spark, tables_dir, "cluster_assignment"),
    )


def streaming_centre_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each streaming k-means centre moved in each batch."""
    return _sample_stream(spark, tables_dir, kmeans_k=8).centre_drift()


def streaming_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k=8 centres of the sample's token vectors, updated per batch with
    older posts weighted down."""
    return _sample_stream(spark, tables_dir, kmeans_k=8).centres()
