"""Topic jobs: shared intermediate tables and the end-to-end clustering.

:class:`Corpus` builds, once per job, the tables every step reads: the
active-user sample, its distinct documents, the word dictionary, the
vocabulary and the long-form term vectors.  The reused ones are persisted
(their lineage is deterministic, so a lost partition is recomputed
exactly) and released by :meth:`Corpus.close`; jobs that write their
results release them once the tables are written.

Jobs:

* :func:`cluster_posts` - sample, dictionary, vectors, k-means, labels,
  then the five result tables written together.
* :func:`cluster_posts_with_tokens` - the variant that keeps each post's
  tokens, writes two tables and always reports the fit's scores.
* :func:`k_sweep` - scores of k-means for a range of k, restartable.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import raw_tokens
from postlens.operators import cohort, features, kmeans, profiles, sweep, vectors, words
from postlens.operators.features import DOC_KEY, DEFAULT_VOCAB_SIZE
from postlens.session import materialize
from postlens.sources.tables import TableSet, read_if_present


@dataclass
class Corpus:
    """The sample of a posts table and the text features derived from it."""

    posts: DataFrame
    min_posts: int = cohort.DEFAULT_MIN_POSTS
    cleaned: bool = False
    vocab_size: int = DEFAULT_VOCAB_SIZE
    _held: list = field(default_factory=list)
    _cache: dict = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.posts.sparkSession

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            df = build().persist(StorageLevel.MEMORY_AND_DISK)
            self._held.append(df)
            self._cache[name] = df
        return self._cache[name]

    @property
    def sample(self) -> DataFrame:
        return self._keep("sample", lambda: cohort.active_user_posts(self.posts, self.min_posts))

    @property
    def docs(self) -> DataFrame:
        return self._keep("docs", lambda: features.sample_documents(self.sample))

    @property
    def word_occurrences(self) -> DataFrame:
        """``(value, count)``: counted from the documents, which are already
        spread over the cluster by their key, each word weighted by its
        copies."""
        return self._keep(
            "word_occurrences", lambda: words.document_word_occurrences(self.docs)
        )

    @property
    def word_counts(self) -> DataFrame:
        """The dictionary with dense ids; ids are computed only when this
        table itself is wanted."""
        return self._keep("word_counts", lambda: words.with_word_ids(self.word_occurrences))

    @property
    def vocabulary(self) -> DataFrame:
        def build() -> DataFrame:
            if self.cleaned:
                return features.cleaned_vocabulary(self.word_occurrences, self.vocab_size)
            return features.vocabulary(self.word_occurrences, self.vocab_size)

        return self._keep("vocabulary", build)

    @property
    def doc_terms(self) -> DataFrame:
        return self._keep(
            "doc_terms",
            lambda: features.document_terms(
                self.docs, self.vocabulary, cleaned=self.cleaned, vocab_size=self.vocab_size
            ),
        )

    def labelled_docs(self, labels: DataFrame) -> DataFrame:
        """Documents whose id has a label in ``labels`` (id, cluster)."""
        return self.docs.join(labels.select("id", "cluster"), "id", "inner")

    def close(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held.clear()
        self._cache.clear()


def fit_centres(
    corpus: Corpus, k: int = kmeans.DEFAULT_K, seed: int = kmeans.DEFAULT_SEED
) -> kmeans.FittedCentres:
    """Final k-means centres of the corpus vectors."""
    terms = features.ordered_terms(corpus.vocabulary)
    docs = features.vector_column(corpus.docs, terms, cleaned=corpus.cleaned)
    return kmeans.fit_document_centres(docs, terms, k=k, seed=seed)


def fit_and_score(
    corpus: Corpus, k: int = kmeans.DEFAULT_K, seed: int = kmeans.DEFAULT_SEED
) -> tuple[kmeans.FittedCentres, DataFrame]:
    """Fit k-means and score the final centres: ``(k, clusters, wssse,
    silhouette)``.  The vectors are prepared once for both."""
    kmeans._check_k(k)
    terms = features.ordered_terms(corpus.vocabulary)
    fit_input = kmeans.prepare_fit_input(
        features.vector_column(corpus.docs, terms, cleaned=corpus.cleaned)
    )
    try:
        fitted = kmeans.fit_prepared_centres(fit_input, terms, k=k, seed=seed)
        scores = kmeans.score_centres(
            corpus.docs, corpus.doc_terms, fitted, k, fit_input=fit_input
        )
    finally:
        fit_input.unpersist()
    return fitted, scores


def _require_sample(corpus: Corpus) -> None:
    if corpus.sample.limit(1).count() == 0:
        raise kmeans.EmptySampleError("the sample is empty; no user reaches the threshold")


def _labelled_sample(corpus: Corpus, doc_labels: DataFrame) -> DataFrame:
    """Sample rows (without image_count) with their document's cluster."""
    rows = corpus.sample.drop("image_count").withColumn(
        "text_key", F.xxhash64("desc_image")
    )
    return rows.join(doc_labels.select(*DOC_KEY, "cluster"), DOC_KEY).select(
        *[c for c in corpus.posts.columns], "cluster"
    )


def cluster_posts(
    posts: DataFrame,
    k: int = kmeans.DEFAULT_K,
    min_posts: int = cohort.DEFAULT_MIN_POSTS,
    seed: int = kmeans.DEFAULT_SEED,
    output: TableSet | None = None,
    cleaned: bool = False,
) -> DataFrame:
    """Cluster the posts of active users into ``k`` topics.

    Returns one row per sample row: every posts column plus ``cluster``.
    When ``output`` is given, writes ``accounts``, ``sample_accounts``,
    ``word_counts``, ``sample_posts`` and ``cluster_words`` as one set, the
    cluster words computed from the returned labels.
    """
    kmeans._check_k(k)
    corpus = Corpus(posts, min_posts=min_posts, cleaned=cleaned)
    _require_sample(corpus)
    fitted = fit_centres(corpus, k, seed)
    doc_labels = vectors.nearest_centres(
        corpus.docs, corpus.doc_terms, fitted.table, labels=fitted.labels
    )
    # Both tables below use these labels; they are narrow and computed once.
    labelled = _labelled_sample(corpus, materialize(doc_labels))
    if output is None:
        return labelled
    try:
        run = output.write(
            {
                "accounts": cohort.accounts(posts),
                "sample_accounts": cohort.sample_accounts(corpus.sample),
                "word_counts": corpus.word_counts,
                "sample_posts": labelled,
                "cluster_words": profiles.pack_cluster_words(
                    profiles.cluster_word_counts(labelled)
                ),
            }
        )
    finally:
        corpus.close()
    return output.read("sample_posts", run)


def cluster_posts_with_tokens(
    posts: DataFrame,
    k: int = kmeans.DEFAULT_K,
    min_posts: int = cohort.DEFAULT_MIN_POSTS,
    seed: int = kmeans.DEFAULT_SEED,
    output: TableSet | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The variant job: rows carry ``tokens`` and ``cluster``; the fit's
    scores are always computed.  Returns (rows, scores).  When ``output``
    is given, writes ``word_counts`` as ``(value, word_count)``,
    ``sample_posts`` and ``scores`` together."""
    kmeans._check_k(k)
    corpus = Corpus(posts, min_posts=min_posts)
    _require_sample(corpus)
    fitted, scores = fit_and_score(corpus, k, seed)
    doc_labels = vectors.nearest_centres(
        corpus.docs, corpus.doc_terms, fitted.table, labels=fitted.labels
    )
    labelled = _labelled_sample(corpus, doc_labels)
    rows = labelled.select(
        *posts.columns, raw_tokens("desc_image").alias("tokens"), "cluster"
    )
    if output is not None:
        try:
            run = output.write(
                {
                    "word_counts": corpus.word_counts.select(
                        "value", F.col("count").alias("word_count")
                    ),
                    "sample_posts": rows,
                    "scores": scores,
                }
            )
        finally:
            corpus.close()
        return output.read("sample_posts", run), output.read("scores", run)
    return rows, scores


# Bumped whenever scoring changes, so progress from an older version is
# never reused.
SWEEP_LAYOUT = 5


def _sweep_id(posts: DataFrame, min_posts: int, seed: int, cleaned: bool) -> str:
    """A name for one sweep, so a restart finds its own progress.

    It depends on the query and on the paths, sizes and times of the files
    read, so changed data starts anew.  Input that isn't read from files gets
    a new name each time.
    """
    files = posts.inputFiles()
    state = uuid.uuid4().hex
    if files:
        listed = posts.sparkSession.read.format("binaryFile").load(files)
        stamp = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        state = str(tuple(listed.agg(F.count(F.lit(1)), F.sum(stamp)).first()))
    plan = posts._jdf.queryExecution().optimizedPlan().canonicalized().toString()
    key = f"{SWEEP_LAYOUT}|{plan}|{state}|{min_posts}|{seed}|{cleaned}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def k_sweep(
    posts: DataFrame,
    k_from: int = 2,
    k_to: int = 20,
    min_posts: int = cohort.DEFAULT_MIN_POSTS,
    seed: int = kmeans.DEFAULT_SEED,
    progress_path: str | None = None,
    output: TableSet | None = None,
    parallel_fits: int = 4,
) -> DataFrame:
    """``(k, wssse, silhouette)`` for every k in ``k_from..k_to``.

    The sample and vectors are built once.  Each k's scores are written to
    ``progress_path`` as soon as they exist, and a restart with the same
    input and parameters fits only the k not yet scored.  When ``output`` is
    given, writes ``wsse`` and ``evaluator`` (``cluster`` = k, ``value``)
    together with ``accounts``, ``sample_accounts`` and ``word_counts``.
    """
    spark = posts.sparkSession
    corpus = Corpus(posts, min_posts=min_posts)
    _require_sample(corpus)
    done: set[int] = set()
    if progress_path:
        progress_path = f"{progress_path.rstrip('/')}/{_sweep_id(posts, min_posts, seed, False)}"
        earlier = read_if_present(spark, f"{progress_path}/*")
        if earlier is not None:
            done = {r["k"] for r in earlier.select("k").distinct().collect()}
    terms = features.ordered_terms(corpus.vocabulary)
    remaining = [k for k in range(k_from, k_to + 1) if k not in done]
    for k in remaining:
        kmeans._check_k(k)
    fit_input = kmeans.prepare_fit_input(features.vector_column(corpus.docs, terms))

    results = []
    try:
        for row in sweep.sweep(fit_input, max(1, len(terms)), remaining, seed, parallel_fits):
            score = spark.createDataFrame([row], "k int, wssse double, silhouette double")
            if progress_path:
                score.write.mode("overwrite").parquet(f"{progress_path}/score-k{row[0]:04d}")
            results.append(score)
    finally:
        fit_input.unpersist()
    if progress_path:
        scores = spark.read.parquet(f"{progress_path}/*").select("k", "wssse", "silhouette")
        scores = scores.filter(F.col("k").between(k_from, k_to))
    elif results:
        scores = results[0]
        for s in results[1:]:
            scores = scores.unionByName(s)
    else:
        scores = spark.createDataFrame([], "k int, wssse double, silhouette double")
    if output is not None:
        output.write(
            {
                "accounts": cohort.accounts(posts),
                "sample_accounts": cohort.sample_accounts(corpus.sample),
                "word_counts": corpus.word_counts,
                "wsse": scores.select(F.col("k").alias("cluster"), F.col("wssse").alias("value")),
                "evaluator": scores.select(
                    F.col("k").alias("cluster"), F.col("silhouette").alias("value")
                ),
            }
        )
        corpus.close()
    return scores.orderBy("k")
