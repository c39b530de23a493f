"""Removal of repeated byte strings against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from postlens.llm import suffixes
from postlens.llm.suffixes import remove_repeated_bytes


def expected(rows, size):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for (doc_id, *_), t in zip(rows, texts, strict=True):
        gone = {i + j for i in range(len(t) - size + 1) if seen[t[i : i + size]] > 1 for j in range(size)}
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        out.append((doc_id, bytes(b for i, b in enumerate(t) if i not in gone), list(zip(starts, ends, strict=True))))
    return sorted(out, key=str)


def rows_with_passages(size, seed):
    draw = random.Random(seed)
    letters = "abcdefghij é" if seed % 2 else "ab"

    def text(n):
        return "".join(draw.choices(letters, k=n))

    passages = [text(draw.randint(size - 2, 4 * size)) for _ in range(12)]
    rows = [(1, None, 0), (2, "", 0), (3, "x" * 5 * size, 0), (4, "ab " * size, 0), (5, text(size - 1), 0), (None, "x" * size, 0)]
    for n in range(10, 110):
        parts = []
        for _ in range(draw.randint(1, 4)):
            part = draw.choice(passages)
            if draw.random() < 0.5:
                at = draw.randrange(len(part))
                part = part[:at] + "Z" + part[at + 1 :]
            parts += [text(draw.randint(0, size)), part[draw.randint(0, size // 4) :]]
        rows.append((n, "".join(parts), 0))
    return rows + [rows[-1]] * 2 + [(999, rows[-2][1], 0)]


@pytest.mark.parametrize(("size", "seed"), [(40, 1), (40, 2), (400, 3), (9, 5)])
def test_documents(spark, size, seed, monkeypatch):
    monkeypatch.setattr(suffixes, "_PART", 97)
    rows = rows_with_passages(size, seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, Spans int").repartition(4)
    got = remove_repeated_bytes(docs, size=size)
    assert got.columns == ["doc_id", "text", "kept", "spans"]
    found = [(r.doc_id, bytes(r.kept), [tuple(s) for s in r.spans]) for r in got.collect()]
    assert sorted(found, key=str) == expected(rows, size)


def test_long_text_in_parts():
    text = bytes(random.Random(4).choices(range(256), k=2 * suffixes._PART + 700))
    found = list(suffixes._paths(text, 400))
    assert len(found) == 3
    assert sum(int(places.sum()) for _, places, *_ in found) == len(text) - 399


def test_frequent_buckets(spark):
    """Buckets above the limit take the other way and give the same rows."""
    docs = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4), ("c", 5)], "k string, v int")
    counted = docs.groupBy("k").count().withColumnRenamed("count", "n").where("k != 'c'")
    for limit in (1, 2, 5):
        got = suffixes._join_counted(docs, counted, ["k"], limit)
        assert sorted((r.k, r.v, r.n) for r in got.collect()) == [("a", 1, 3), ("a", 2, 3), ("a", 3, 3), ("b", 4, 1)]


def test_no_documents(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
