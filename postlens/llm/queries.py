"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder and returns one row per
document, page, piece or neighbour, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.bpe import decode_ids, encode_texts
from postlens.llm.centroids import assign_clusters, fit_clusters
from postlens.llm.exact_dedup import mark_exact_copies
from postlens.llm.hnsw import nearest
from postlens.llm.language import fit_languages, identify_language
from postlens.llm.packing import pack_pieces, token_pieces
from postlens.llm.quality import fit_quality, score_quality
from postlens.llm.runs import collapse_runs
from postlens.llm.samples import held_out
from postlens.llm.secrets import find_secrets, listed
from postlens.llm.simhash import mark_near_copies
from postlens.llm.substrings import remove_repeats
from postlens.llm.suffixes import remove_repeated_bytes
from postlens.llm.warc_zip import archive_pages

#: Score from which a text counts as good.
GOOD_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document its exact copies are reduced to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return mark_exact_copies(docs)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt without the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    learnt = ~held_out(F.col("doc_id"))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = fit_quality(docs.where(learnt), labels.where(learnt))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.col("spans.kind")

    def count(kind: str) -> Column:
        return F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        _digest(listed(base)).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt without the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and their decoded text, as digests."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(ids).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pack_pieces(token_pieces(docs, _tokenizer("word_bpe_49k.json")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near copies."""
    return mark_near_copies(_table(spark, folder, "documents").select("doc_id", "text"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without its repeated passages."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the WARC packages it was written to."""
    return archive_pages(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight k-means centroids for every embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    start = F.concat(F.lit("3:"), F.col("vec_id").cast("string"))
    clusters = fit_clusters(vectors, "embedding", _digest(start))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return assign_clusters(vectors, "embedding", clusters).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", _digest(components).alias("centroid_sha256")
    )


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document of a table, and its longest one."""
    runs = F.col("runs")
    # The greatest of these is the longest run; ties go to the smallest start.
    longest = F.array_max(
        F.transform(
            runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
        )
    )
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        longest.alias("longest"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"),
        _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without its repeated byte strings."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _digest(F.col("kept")).alias("kept_sha256"),
    )
