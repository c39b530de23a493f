"""Exact duplicates by sorting the texts themselves.

Rows are dealt into ranges of the normalised text (Spark samples the
splitters), sorted within each range with spilling to disk, and compared in
full with their neighbours, so equal texts meet without a hash table.  The
ranges are cut by a text's first characters and then by a hash of all of it:
splitters stay short, and texts that share a long opening still spread.

A text with very many copies would fill one range.  Such texts are found by
an exact count first and their copies dealt into several pieces by id; each
piece is sorted and compared like any other text, and the pieces' smallest
ids and sizes are then combined.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.columns import WHITE_SPACE, with_results
from postlens.session import default_parallelism, materialize


#: Characters of a text that the range splitters hold.
OPENING_CHARS = 32


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _frequent_texts(rows: DataFrame, parts: int) -> DataFrame:
    """Hashes of texts that alone would fill half a range or more, with the
    number of pieces for each.

    At most ``4 * parts`` texts can hold ``1 / (2 * parts)`` of all rows or of
    all bytes, which bounds the table whatever the input.
    """
    size = F.octet_length("text")
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).first()
    share = F.greatest(
        F.col("n") / F.lit(max(1, total["n"])), F.col("bytes") / F.lit(max(1, total["bytes"] or 0))
    )
    counts = rows.groupBy(F.xxhash64("text").alias("text_hash")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")
    )
    return materialize(
        counts.where((F.col("n") > 1) & (share > 0.5 / parts)).select(
            "text_hash", F.ceil(share * 4 * parts).cast("int").alias("pieces")
        )
    )


def _compare(rows: DataFrame) -> DataFrame:
    """Group ``rows`` (row, id, normalised text) by text.

    Returns row, first (the group's smallest id), size, kept and digest.
    """
    parts = default_parallelism(rows.sparkSession)
    frequent = F.broadcast(_frequent_texts(rows.select("text"), parts))
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))

    dealt = (
        hashed.join(frequent, "text_hash", "left")
        .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("id"), "pieces"), F.lit(0)))
        .withColumn("opening", F.substring("text", 1, OPENING_CHARS))
        .repartitionByRange(parts, "opening", "text_hash", "piece")
    )
    equal = Window.partitionBy("opening", "text_hash", "piece", "text").orderBy(F.col("id").asc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = dealt.select(
        "row",
        "id",
        F.sha2(F.col("text").cast("binary"), 256).alias("digest"),
        F.row_number().over(equal).alias("place"),
        F.first("id").over(whole).alias("piece_first"),
        F.count(F.lit(1)).over(whole).alias("piece_size"),
    )

    pieces = (
        hashed.join(frequent, "text_hash", "left_semi")
        .groupBy(F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
        .agg(F.min("id").alias("all_first"), F.count(F.lit(1)).alias("all_size"))
    )
    first = F.when(F.col("all_size").isNull(), F.col("piece_first")).otherwise(F.col("all_first"))
    return compared.join(F.broadcast(pieces), "digest", "left").select(
        "row",
        "digest",
        first.alias("first"),
        F.coalesce("all_size", "piece_size").alias("size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(first)).alias("kept"),
    )


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark every row of ``docs`` with its group of equal texts.

    Returns the input's columns but the text, with ``keep_id`` (the group's
    smallest id), ``group_size``, ``kept`` (true on exactly one row of each
    group) and ``text_sha256`` (of the normalised text).  Null texts equal
    empty ones.  A null id counts as larger than any other; a row repeated
    with its id is kept once.
    """
    rest = docs.drop(text_col)
    marked = _compare(
        docs.select(
            F.struct(*[F.col(c) for c in rest.columns]).alias("row"),
            F.col(id_col).alias("id"),
            normalised(F.col(text_col)).alias("text"),
        )
    )
    results = {"keep_id": "first", "group_size": "size", "kept": "kept", "text_sha256": "digest"}
    return marked.select(*with_results("row", rest, {k: F.col(v) for k, v in results.items()}))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the smallest id."""
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text")
    )
    return _compare(rows).where("kept").select("row.*")
