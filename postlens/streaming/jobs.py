"""Streaming versions of the cohort, dictionary and clustering jobs.

Every job reads posts as a stream in file order, late and repeated rows
included, and keeps its result up to date; once the whole table has
arrived, the result equals that of the batch job.

* Counts per user and distinct account rows use Spark's own stateful
  streaming aggregation and de-duplication (update and append modes).
* :class:`SampleStream` handles the sample, whose rows must wait until
  their user qualifies: a user's non-blank posts are held as pending rows
  until the user's count of non-null captions reaches the threshold, then
  released together with all later posts.  It is written with
  ``foreachBatch`` and state kept by batch id (see
  :class:`~postlens.streaming.source.BatchLog`): counts, dictionary,
  cluster words and account rows as per-batch deltas with a snapshot every
  few batches, so each batch writes in proportion to its own size.  Each
  batch is a few joins and partial aggregations keyed by user, word or
  cluster, with hot users split off exactly as in the batch join.  Pending rows are bounded:
  a user has fewer than ``min_posts`` non-null captions while waiting.
  Per batch it also maintains the dictionary word counts, the per-cluster
  word counts for a fixed label table, the account rows of the sample and,
  optionally, streaming k-means centres.
* :func:`cluster_assignment_stream` labels every non-blank post with its
  nearest given centre, batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import dictionary_words, profile_words, raw_tokens
from postlens.operators import cohort, features, vectors
from postlens.operators.features import DOC_KEY
from postlens.operators.joins import join_split_hot_keys
from postlens.session import default_parallelism
from postlens.sources.posts import POST_LEVEL_COLUMNS, REQUIRED_POST_COLUMNS, require_columns
from postlens.sources.tables import read_if_present
from postlens.streaming.source import BatchLog, latest_per_key, run_to_end

DEFAULT_DECAY = 0.9


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _merge_counts(prev: DataFrame, new: DataFrame, key: list[str], value: str) -> DataFrame:
    return _summed(key, value)(prev.unionByName(new))


def _summed(key: list[str], value: str):
    """Combine count rows by summing per key (a partial aggregation)."""
    return lambda df: df.groupBy(*key).agg(F.sum(value).cast("bigint").alias(value))


def _distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


# Additive and set-valued state: (name, schema, combine).
COUNTS_DDL = "username string, image_count bigint"
WORDS_DDL = "value string, count bigint"
CLUSTER_WORDS_DDL = "cluster int, word string, count bigint"
SNAPSHOT_EVERY = 8


def user_post_counts_stream(
    stream: DataFrame, base: str, min_posts: int | None = None
) -> DataFrame:
    """Running non-null caption counts per username (null included).

    With ``min_posts`` only users at or above it are emitted: a user appears
    when the count reaches the threshold and is updated afterwards.
    Returns the final counts once all available input is processed.
    """
    spark = stream.sparkSession
    counts = stream.groupBy("username").agg(F.count("desc_image").alias("image_count"))
    if min_posts is not None:
        counts = counts.filter(F.col("image_count") >= F.lit(min_posts))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{base}/updates/batch-{batch_id:012d}"
        )

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write), f"{base}/checkpoint")
    schema = "username string, image_count bigint, _batch long"
    updates = read_if_present(spark, f"{base}/updates/*", schema)
    if updates is None:
        updates = spark.createDataFrame([], schema)
    return latest_per_key(updates, ["username"], "_batch").select("username", "image_count")


def accounts_stream(stream: DataFrame, base: str) -> DataFrame:
    """Distinct account rows, each emitted the first time it arrives."""
    spark = stream.sparkSession
    require_columns(stream, POST_LEVEL_COLUMNS)
    rows = stream.drop(*POST_LEVEL_COLUMNS).dropDuplicates()
    schema = _ddl(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/rows/batch-{batch_id:012d}")

    run_to_end(rows.writeStream.outputMode("append").foreachBatch(write), f"{base}/checkpoint")
    seen = read_if_present(spark, f"{base}/rows/*", schema)
    return spark.createDataFrame([], schema) if seen is None else seen


def _token_terms(docs: DataFrame, tokens) -> DataFrame:
    """Long-form vectors counting every token, without a vocabulary."""
    return (
        docs.select(*DOC_KEY, "copies", F.explode(tokens).alias("term"))
        .groupBy(*DOC_KEY, "term")
        .agg(F.first("copies").alias("copies"), F.count(F.lit(1)).alias("n"))
    )


class SampleStream:
    """Maintains the sample and what is derived from it as posts arrive."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        posts_schema,
        labels: DataFrame | None = None,
        min_posts: int = cohort.DEFAULT_MIN_POSTS,
        kmeans_k: int | None = None,
        decay: float = DEFAULT_DECAY,
    ):
        self.spark = spark
        self.log = BatchLog(spark, base)
        self.base = base
        self.labels = labels
        self.min_posts = min_posts
        self.kmeans_k = kmeans_k
        self.decay = decay
        self.row_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in posts_schema.fields
        )
        profile = [f for f in posts_schema.fields if f.name not in POST_LEVEL_COLUMNS]
        self.account_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in profile)
        self.columns = [f.name for f in posts_schema.fields]

    # -- one micro-batch -------------------------------------------------

    def _states(self):
        """(name, schema, combine) of every delta-logged state."""
        states = [
            ("counts", COUNTS_DDL, _summed(["username"], "image_count")),
            ("words", WORDS_DDL, _summed(["value"], "count")),
            ("accounts", self.account_ddl, _distinct),
        ]
        if self.labels is not None:
            states.append(("cluster_words", CLUSTER_WORDS_DDL, _summed(["cluster", "word"], "count")))
        return states

    def process(self, batch: DataFrame, batch_id: int) -> None:
        log = self.log
        prev = log.previous(batch_id)
        pending_prev = log.state("pending", prev, self.row_ddl)
        batch_counts = cohort.user_post_counts(batch).filter(F.col("username").isNotNull())
        batch_counts = batch_counts.persist()
        # Only users posting in this batch can change status: waiting rows of
        # anyone else keep waiting.  Their stored counts are all that is
        # combined.
        batch_users = batch_counts.select("username")
        counts_prev = log.merged(
            "counts",
            prev,
            COUNTS_DDL,
            _summed(["username"], "image_count"),
            restrict=lambda rows: rows.join(batch_users, "username", "left_semi"),
        )
        counts = _merge_counts(counts_prev, batch_counts, ["username"], "image_count").persist()

        candidates = (
            cohort.nonblank_posts(batch)
            .filter(F.col("username").isNotNull())
            .select(*self.columns)
            .unionByName(pending_prev.select(*self.columns))
        )
        # One pass sorts every candidate: rows of qualified users are
        # released, the rest wait.  Hot users are always qualified.
        matched = join_split_hot_keys(
            candidates,
            counts.filter(F.col("image_count") >= F.lit(self.min_posts)),
            key="username",
            weight_col="image_count",
            partitions=default_parallelism(self.spark),
            how="left",
        ).persist()
        released = F.col("image_count").isNotNull()
        log.write_output("sample", batch_id, matched.filter(released).select(*self.columns))
        # Waiting rows are bounded: fewer than min_posts per waiting user.
        log.write_state("pending", batch_id, matched.filter(~released).select(*self.columns))
        matched.unpersist()
        counts.unpersist()
        emitted = log.spark.read.parquet(f"{self.base}/out/sample/batch-{batch_id:012d}")

        log.write_delta("counts", batch_id, batch_counts)
        batch_counts.unpersist()
        log.write_delta(
            "words",
            batch_id,
            emitted.select(F.explode(dictionary_words("desc_image")).alias("value"))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("count")),
        )
        log.write_delta("accounts", batch_id, emitted.drop(*POST_LEVEL_COLUMNS).distinct())
        if self.labels is not None:
            labelled = emitted.join(self.labels.select("id", "cluster"), "id")
            log.write_delta(
                "cluster_words",
                batch_id,
                labelled.select("cluster", F.explode(profile_words("desc_image")).alias("word"))
                .groupBy("cluster", "word")
                .agg(F.count(F.lit(1)).alias("count")),
            )

        if self.kmeans_k:
            new_words = log.spark.read.schema(WORDS_DDL).parquet(f"{self.base}/state/words/delta-{batch_id:012d}")
            words = _merge_counts(
                log.merged("words", prev, WORDS_DDL, _summed(["value"], "count")), new_words, ["value"], "count"
            )
            self._update_centres(emitted, features.vocabulary(words.persist()), prev, batch_id)
            words.unpersist()

        snapshot = batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1
        if snapshot:
            for name, ddl, combine in self._states():
                state = log.merged(name, prev, ddl, combine).unionByName(
                    log.spark.read.schema(ddl).parquet(
                        f"{self.base}/state/{name}/delta-{batch_id:012d}"
                    )
                )
                log.write_snapshot(name, batch_id, combine(state))
        log.commit(batch_id, snapshot=snapshot)

    def _update_centres(
        self, emitted: DataFrame, vocab: DataFrame, prev: int | None, batch_id: int
    ) -> None:
        """Mini-batch k-means step with exponential forgetting.

        A post's vector counts its tokens that are terms of ``vocab``, the
        vocabulary of the sample so far.  Each centre keeps a weight; before a batch is added the weight is
        multiplied by ``decay``.  A centre moves to the weighted mean of its
        old position and the batch rows nearest to it.  The first batch
        seeds the centres with k of its documents chosen by hash.
        """
        log = self.log
        # Read by every step below: kept, so the captions are shuffled once.
        docs = features.sample_documents(emitted).persist()
        terms = features.document_terms(docs, vocab).persist()
        centres = log.state("centres", prev, "cluster int, term string, weight double")
        weights = log.state("centre_weights", prev, "cluster int, mass double")
        if centres.limit(1).count() == 0:
            # k seed documents: a top-k by hash, so at most k rows move.
            seed_order = [F.xxhash64(*DOC_KEY), *DOC_KEY]
            seeds = (
                docs.select(*DOC_KEY)
                .orderBy(*seed_order)
                .limit(self.kmeans_k)
                .withColumn("cluster", F.row_number().over(Window.orderBy(*seed_order)) - 1)
            )
            centres = terms.join(F.broadcast(seeds), DOC_KEY).select(
                F.col("cluster").cast("int"), "term", F.col("n").cast("double").alias("weight")
            )
            weights = seeds.select(F.col("cluster").cast("int"), F.lit(0.0).alias("mass"))
            centres = centres.persist()
            if centres.limit(1).count() == 0:
                # Nothing to seed from yet; carry empty state forward.
                log.write_state("centres_before", batch_id, centres)
                log.write_state("centres", batch_id, centres)
                log.write_state("centre_weights", batch_id, weights)
                terms.unpersist()
                docs.unpersist()
                return
        log.write_state("centres_before", batch_id, centres)
        labels = sorted(int(r["cluster"]) for r in weights.select("cluster").collect())
        labelled = vectors.nearest_centres(docs, terms, centres, labels=labels).persist()
        sums = vectors.cluster_sums(labelled, terms)
        sizes = labelled.groupBy("cluster").agg(F.sum("copies").cast("double").alias("m"))
        mass = (
            weights.join(sizes, "cluster", "left")
            .fillna(0.0, subset=["m"])
            .select(
                "cluster",
                (F.col("mass") * self.decay).alias("old"),
                (F.col("mass") * self.decay + F.col("m")).alias("mass"),
            )
        )
        moved = (
            centres.join(sums, ["cluster", "term"], "full")
            .join(F.broadcast(mass), "cluster")  # k rows
            .select(
                "cluster",
                "term",
                # A centre without any rows so far stays where it is.
                F.when(
                    F.col("mass") > 0,
                    (F.coalesce("weight", F.lit(0.0)) * F.col("old") + F.coalesce("y", F.lit(0.0)))
                    / F.col("mass"),
                )
                .otherwise(F.coalesce("weight", F.lit(0.0)))
                .alias("weight"),
            )
            .filter(F.col("weight") != 0)
        )
        log.write_state("centres", batch_id, moved)
        log.write_state("centre_weights", batch_id, mass.select("cluster", "mass"))
        for kept in (labelled, terms, docs):
            kept.unpersist()

    # -- running and reading ---------------------------------------------

    def run(self, stream: DataFrame) -> "SampleStream":
        require_columns(stream, REQUIRED_POST_COLUMNS)
        run_to_end(stream.writeStream.foreachBatch(self.process), f"{self.base}/checkpoint")
        return self

    def sample_rows(self) -> DataFrame:
        return self.log.outputs("sample", self.row_ddl)

    def _final(self, name: str) -> DataFrame:
        for state, ddl, combine in self._states():
            if state == name:
                return self.log.merged(name, self.log.last(), ddl, combine)
        raise KeyError(name)

    def user_counts(self) -> DataFrame:
        return self._final("counts")

    def word_counts(self) -> DataFrame:
        return self._final("words")

    def cluster_word_counts(self) -> DataFrame:
        return self._final("cluster_words")

    def sample_accounts(self) -> DataFrame:
        accounts = self._final("accounts")
        counts = self.user_counts()
        return accounts.join(counts, "username").select(
            "image_count", *[c for c in accounts.columns]
        )

    def centres(self) -> DataFrame:
        return self.log.state("centres", self.log.last(), "cluster int, term string, weight double")

    def centre_drift(self) -> DataFrame:
        """``(batch, cluster, shift)``: how far each centre moved in each
        committed batch, by Euclidean distance; the first batch moves them
        from their seeds."""
        ddl = "cluster int, term string, weight double"
        parts = []
        for batch in self.log._committed():
            shift = vectors.centre_shift(
                self.log.state("centres_before", batch, ddl), self.log.state("centres", batch, ddl)
            )
            parts.append(shift.select(F.lit(batch).cast("bigint").alias("batch"), "cluster", "shift"))
        if not parts:
            return self.spark.createDataFrame([], "batch bigint, cluster int, shift double")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def cluster_assignment_stream(
    stream: DataFrame, centres: DataFrame, base: str
) -> DataFrame:
    """Nearest given centre of every non-blank post, as posts arrive.

    A post's vector counts all its raw tokens; there is no vocabulary.
    """
    spark = stream.sparkSession
    log = BatchLog(spark, base)
    fixed = centres.select("cluster", "term", "weight").persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = features.sample_documents(cohort.nonblank_posts(batch))
        terms = _token_terms(docs, raw_tokens("desc_image"))
        near = vectors.nearest_centres(docs, terms, fixed)
        log.write_output("assigned", batch_id, features.repeat_by_copies(near, ["id", "cluster", "distance"]))
        log.commit(batch_id)

    run_to_end(stream.writeStream.foreachBatch(process), f"{base}/checkpoint")
    return log.outputs("assigned", "id bigint, cluster int, distance double")

