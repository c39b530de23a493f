"""Caption cleaning, dictionary words and the word dictionary.

``word_counts`` counts occurrences (not posts) of every dictionary word in
the sample and numbers the distinct words 0..n-1 in code-point order.  The
counting is a partial aggregation, so frequent words are combined map-side
before the shuffle; the numbering uses :func:`dense_positions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import clean_caption, dictionary_words
from postlens.operators.ranking import dense_positions


def clean_text(sample: DataFrame) -> DataFrame:
    """``(id, clean)``: each sample row's caption, cleaned."""
    return sample.select("id", clean_caption("desc_image").alias("clean"))


def post_words(sample: DataFrame) -> DataFrame:
    """``(id, word)``: one row per dictionary word of each sample row."""
    return sample.select("id", F.explode(dictionary_words("desc_image")).alias("word"))


def word_occurrences(sample: DataFrame) -> DataFrame:
    """``(value, count)``: occurrences of each distinct dictionary word."""
    return (
        sample.select(F.explode(dictionary_words("desc_image")).alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_counts(sample: DataFrame) -> DataFrame:
    """``(value, count, id)``: the word dictionary with dense ids by value."""
    return with_word_ids(word_occurrences(sample))


def document_word_occurrences(docs: DataFrame) -> DataFrame:
    """``(value, count)`` from distinct documents: each word of a document
    counts ``copies`` times, exactly as over the sample rows."""
    return (
        docs.select(F.explode(dictionary_words("desc_image")).alias("value"), "copies")
        .groupBy("value")
        .agg(F.sum("copies").cast("bigint").alias("count"))
    )


def with_word_ids(occurrences: DataFrame) -> DataFrame:
    """Add dense 0-based ids in code-point order of ``value``."""
    return dense_positions(occurrences, ["value"], out_col="id").select("value", "count", "id")
