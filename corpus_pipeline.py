"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns the documents it keeps; the last returns
their places in training sequences.  ``run`` writes every stage's result to
the session's checkpoint folder and reads it back for the next, so a lost
executor repeats one stage at most.  Whoever writes the sequences needs the
texts that were packed: ``run`` stores them where ``texts_path`` says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.exact_dedup import drop_exact_copies
from postlens.llm.packing import pack_pieces, token_pieces
from postlens.llm.quality import fit_quality, score_quality
from postlens.llm.queries import GOOD_FROM
from postlens.llm.samples import held_out
from postlens.llm.secrets import mask_secrets
from postlens.llm.simhash import drop_near_copies
from postlens.session import remove_scratch, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model doesn't reject.

    The model learns from the labelled documents outside the held-out fold.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    learnt = ~held_out(F.col("doc_id"))
    model = fit_quality(docs.where(learnt), labels.where(learnt))
    packed = docs.select(F.struct("*").alias("row"), "text")
    return score_quality(packed, model).where(F.col("score") >= GOOD_FROM).select("row.*")


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return pack_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str, texts_path: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents.

    With ``texts_path``, the documents that were packed stay there as Parquet,
    cleaned as they are.  A piece holds the tokens from ``start`` on of the
    document with its ``doc_id``.  What other stages wrote is removed once the
    next stage is done.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    before = None
    for number, (_, stage) in enumerate(STAGES):
        keep = texts_path if number == len(STAGES) - 2 else None
        path = keep or scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_scratch(spark, before)
        before = None if keep else path
    return docs
