"""Bag-of-words features of the sample.

Vectors are kept in long form, one row per ``(document, term, n)`` with
``n > 0``, which never materialises a dense row and needs no fixed
dimension.  A *document* is a distinct ``(id, caption)`` pair of the sample;
``copies`` says how many sample rows share it.  Rows that repeat an id with
the same caption have the same vector, so every per-row result is computed
once per document and weighted or repeated by ``copies``.  The document key
is ``(id, text_key)`` with ``text_key = xxhash64(caption)``: two different
captions would have to share an id *and* a 64-bit hash to collide.

The vocabulary is learnt from the word dictionary, tokenizing each
dictionary word as raw captions are tokenized, and is capped (262,144 terms
by default) by corpus count.  Because of the cap it can be broadcast to the
token streams with a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import dictionary_words, raw_tokens
from postlens.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from postlens.operators.ranking import dense_positions
from postlens.session import default_parallelism

DEFAULT_VOCAB_SIZE = 262_144
DOC_KEY = ["id", "text_key"]


def sample_documents(sample: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(id, text_key, desc_image, copies)``: distinct captions per id.

    The rows are hash-partitioned on the document key ``(id, text_key)``
    once, here.  Everything derived per document afterwards - token
    counts, norms, dot products with centres, labels - keeps that
    partitioning, so joins between them need no further shuffle.  Grouping
    on the caption itself keeps the de-duplication exact and a hash
    aggregation (no sort of the text).
    """
    parts = partitions or default_parallelism(sample.sparkSession)
    keyed = sample.select("id", "desc_image").withColumn("text_key", F.xxhash64("desc_image"))
    return (
        keyed.repartition(parts, *DOC_KEY)
        .groupBy(*DOC_KEY, "desc_image")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(*DOC_KEY, "desc_image", "copies")
    )


def post_tokens(sample: DataFrame) -> DataFrame:
    """``(id, tokens)``: each sample row's raw caption, tokenized."""
    return sample.select("id", raw_tokens("desc_image").alias("tokens"))


def cap_terms(terms: DataFrame, cap: int, count_col: str, term_col: str) -> DataFrame:
    """Keep at most ``cap`` terms: highest ``count_col`` first, ties by term.

    Costs one count; only a vocabulary over the cap is ranked, and the
    ranking is a distributed range sort, not a single-task top-k.
    """
    if terms.count() <= cap:
        return terms
    ranked = dense_positions(
        terms, [F.col(count_col).desc(), F.col(term_col).asc()], out_col="_rank"
    )
    return ranked.filter(F.col("_rank") < cap).drop("_rank")


def vocabulary(word_counts: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(term, corpus_count)``: terms from tokenizing dictionary words.

    A word's count is added once per occurrence of the term among the
    word's tokens; a word with an interior newline gives several terms, and
    the empty token is a term.
    """
    terms = (
        word_counts.select(F.explode(raw_tokens("value")).alias("term"), "count")
        .groupBy("term")
        .agg(F.sum("count").alias("corpus_count"))
    )
    return cap_terms(terms, vocab_size, "corpus_count", "term")


def cleaned_vocabulary(word_counts: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(term, corpus_count)``: dictionary words themselves as terms."""
    terms = word_counts.select(F.col("value").alias("term"), F.col("count").alias("corpus_count"))
    return cap_terms(terms, vocab_size, "corpus_count", "term")


def _vocab_side(vocab: DataFrame, vocab_size: int) -> DataFrame:
    terms = vocab.select("term")
    if vocab_size <= DEFAULT_BROADCAST_ROWS:
        # The cap bounds the vocabulary's size.
        return F.broadcast(terms)
    return bounded_broadcast(terms)


def document_tokens(docs: DataFrame, cleaned: bool = False) -> DataFrame:
    """``(id, text_key, copies, token)``: one row per token occurrence."""
    tokens = dictionary_words("desc_image") if cleaned else raw_tokens("desc_image")
    return docs.select(*DOC_KEY, "copies", F.explode(tokens).alias("token"))


def document_terms(
    docs: DataFrame,
    vocab: DataFrame,
    cleaned: bool = False,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
) -> DataFrame:
    """Long-form vectors ``(id, text_key, copies, term, n)``, ``n > 0``."""
    hits = document_tokens(docs, cleaned).join(
        _vocab_side(vocab, vocab_size), F.col("token") == F.col("term"), "left_semi"
    )
    return hits.groupBy(*DOC_KEY, "token").agg(
        F.first("copies").alias("copies"), F.count(F.lit(1)).alias("n")
    ).select(*DOC_KEY, "copies", F.col("token").alias("term"), "n")


def repeat_by_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """One output row per sample row: each document row repeated ``copies``
    times."""
    return df.select(
        *columns, F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_c")
    ).drop("_c")


def term_vectors(doc_terms: DataFrame) -> DataFrame:
    """``(id, term, n)``: one row per sample row and term with ``n > 0``."""
    return repeat_by_copies(doc_terms, ["id", "term", "n"])


def missed_tokens(docs: DataFrame, vocab: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """``(token, occurrences)``: raw tokens that are not vocabulary terms."""
    misses = document_tokens(docs).join(
        _vocab_side(vocab, vocab_size), F.col("token") == F.col("term"), "left_anti"
    )
    return misses.groupBy("token").agg(F.sum("copies").alias("occurrences"))


def empty_documents(docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Documents with an all-zero vector (no token is a vocabulary term)."""
    return docs.join(doc_terms.select(*DOC_KEY).distinct(), DOC_KEY, "left_anti")


def empty_vector_posts(docs: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``(id, desc_image)`` of every sample row whose vector is all zeros."""
    return repeat_by_copies(empty_documents(docs, doc_terms), ["id", "desc_image"])


def feature_coverage(
    sample: DataFrame,
    word_counts: DataFrame,
    docs: DataFrame,
    vocab: DataFrame,
    doc_terms: DataFrame,
) -> DataFrame:
    """One row of totals showing how much of the sample each stage keeps."""
    parts = [
        sample.agg(F.count(F.lit(1)).alias("v")).select(F.lit("sample_rows").alias("m"), "v"),
        word_counts.agg(F.sum("count").alias("v")).select(F.lit("word_occurrences"), "v"),
        word_counts.agg(F.count(F.lit(1)).alias("v")).select(F.lit("distinct_words"), "v"),
        docs.agg(F.sum(F.size(raw_tokens("desc_image")) * F.col("copies")).alias("v")).select(
            F.lit("raw_tokens"), "v"
        ),
        doc_terms.agg(F.sum(F.col("n") * F.col("copies")).alias("v")).select(
            F.lit("vocab_tokens"), "v"
        ),
        vocab.agg(F.count(F.lit(1)).alias("v")).select(F.lit("vocabulary_terms"), "v"),
        empty_documents(docs, doc_terms)
        .agg(F.sum("copies").alias("v"))
        .select(F.lit("zero_vector_rows"), "v"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.union(p)
    names = [
        "sample_rows",
        "word_occurrences",
        "distinct_words",
        "raw_tokens",
        "vocab_tokens",
        "vocabulary_terms",
        "zero_vector_rows",
    ]
    return stacked.agg(
        *[
            F.coalesce(F.max(F.when(F.col("m") == n, F.col("v"))), F.lit(0))
            .cast("bigint")
            .alias(n)
            for n in names
        ]
    )


def ordered_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary as a list, highest corpus count first, ties by term.

    The cap bounds its length; MLlib's count vectorizer needs it as a list.
    """
    rows = vocab.orderBy(F.col("corpus_count").desc(), F.col("term")).select("term").collect()
    return [r["term"] for r in rows]


def vector_column(docs: DataFrame, terms: list[str], cleaned: bool = False) -> DataFrame:
    """Add a sparse ``features`` vector (term counts over ``terms``) to every
    document, for MLlib estimators."""
    from pyspark.ml.feature import CountVectorizerModel

    tokens = dictionary_words("desc_image") if cleaned else raw_tokens("desc_image")
    # A sample without letters has no terms; its vectors are zero.  No token
    # equals the stand-in, since tokens hold no white space.
    model = CountVectorizerModel.from_vocabulary(
        terms or [" "], inputCol="_tokens", outputCol="features"
    )
    return model.transform(docs.withColumn("_tokens", tokens)).drop("_tokens")
