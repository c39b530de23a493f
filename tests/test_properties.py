"""Property tests: text rules against plain-Python models, and results that
must not depend on how Spark partitions the work."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.functions.text import clean_caption, dictionary_words, profile_words, raw_tokens
from postlens.plans import topics
from postlens.operators import profiles, words
from postlens.sources.posts import read_posts
from tests.compare import normalised

WS = " \t\n\x0b\x0c\r"


def model_clean(text: str) -> str:
    kept = "".join(ch for ch in text if ("a" <= ch <= "z") or ("A" <= ch <= "Z") or ch in WS)
    return kept.lower().strip(WS)


def model_profile_words(text: str) -> list[str]:
    return model_clean(text).split(" ")


def model_dictionary_words(text: str) -> list[str]:
    return [w.strip(WS) for w in model_profile_words(text) if w.strip(WS)]


def model_tokens(text: str) -> list[str]:
    lowered = text.lower()
    if lowered == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\x0c\r]", lowered)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Letters, accents, digits, punctuation, emoji and every kind of white space.
ALPHABET = st.sampled_from(list("aZq É é ñ 7 , . ! # ' @ \t \n \r \x0b \x0c 　   😀 ß"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=12), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_text_rules_match_python_models(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, desc_image string")
    rows = df.select(
        "i",
        clean_caption("desc_image").alias("c"),
        profile_words("desc_image").alias("p"),
        dictionary_words("desc_image").alias("d"),
        raw_tokens("desc_image").alias("t"),
    ).collect()
    for r in rows:
        text = texts[r["i"]]
        assert r["c"] == model_clean(text), repr(text)
        assert r["p"] == model_profile_words(text), repr(text)
        assert r["d"] == model_dictionary_words(text), repr(text)
        assert r["t"] == model_tokens(text), repr(text)


def _results(spark, tables: str, partitions: int):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        corpus = topics.Corpus(read_posts(spark, f"{tables}/posts.parquet"))
        labels = spark.read.parquet(f"{tables}/post_clusters.parquet")
        labelled = profiles.labelled_rows(corpus.sample, labels)
        return {
            "word_counts": normalised(words.word_counts(corpus.sample).collect()),
            "cluster_words": normalised(
                profiles.pack_cluster_words(profiles.cluster_word_counts(labelled)).collect()
            ),
            "vocabulary": normalised(corpus.vocabulary.collect()),
            "sample": normalised(corpus.sample.collect()),
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/odd"
    assert _results(spark, tables, 3) == _results(spark, tables, 13)
