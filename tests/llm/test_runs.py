"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm.runs import collapse_runs, find_runs


def expected(words, shortest):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                # The same stretch with a smaller period came before.
                runs.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([2, 5, 12]))
def test_few_words(words, shortest):
    assert find_runs(words, shortest) == expected(words, shortest)


@pytest.mark.parametrize("seed", range(20))
def test_planted_runs(seed):
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randint(1, 6)):
        words += draw.choices(range(40), k=draw.randint(0, 30))
        words += (draw.choices(range(40), k=draw.randint(1, 12)) * 40)[: draw.randint(1, 90)]
    assert find_runs(words) == expected(words, 12)


def test_long_texts_with_one_word_or_frequent_lines():
    assert find_runs([0] * 100_000) == [(0, 100_000, 1)]
    draw = random.Random(1)
    words = [w for n in range(10_000) for w in (*range(8), 10 + draw.randrange(10**9))]
    assert find_runs(words) == []


def test_documents(spark):
    line = " ".join(f"w{n}" for n in range(7))
    rows = [
        (1, f"start {line} {line}\n{line}  w0 end", 0),
        (2, None, 0),
        (3, " \t", 0),
        (4, "no run here", 0),
        (None, "la " * 12, 0),
        (None, "la " * 12, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs int")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()), key=str)
    assert found == sorted(
        [
            (1, [(1, 22, 7)], f"start {line} end"),
            (2, [], ""),
            (3, [], ""),
            (4, [], "no run here"),
            (None, [(0, 12, 1)], "la"),
            (None, [(0, 12, 1)], "la"),
        ],
        key=str,
    )
    assert got.select("runs").schema[0].dataType.simpleString() == "array<struct<start:bigint,length:bigint,period:bigint>>"


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
