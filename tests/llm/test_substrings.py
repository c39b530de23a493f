"""Removal of repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from postlens.llm.substrings import Paths, _cut, remove_repeats


def expected(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for (doc_id, *_), w in zip(rows, words, strict=True):
        gone = {i + j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(size)}
        out.append((doc_id, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", [10, 35])
def test_documents(spark, size):
    draw = random.Random(size)
    passages = [draw.choices([f"w{n}" for n in range(300)], k=draw.randint(size - 2, 4 * size)) for _ in range(12)]
    rows = [(1, None, 0), (2, "", 0), (3, "same " * 200, 0), (4, "a b " * size, 0), (5, "a b c  " * 60, 0), (None, "same " * size, 0)]
    for n in range(10, 150):
        words = []
        for _ in range(draw.randint(1, 5)):
            part = list(draw.choice(passages))
            if draw.random() < 0.5:
                part[draw.randrange(len(part))] = f"new{n}"
            words += draw.choices([f"u{x}" for x in range(5000)], k=draw.randint(0, 2 * size)) + part[draw.randint(0, 5) :]
        rows.append((n, draw.choice([" ", "\n", "  "]).join(words), 0))
    rows += [rows[-1]] * 2 + [(999, rows[-2][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_Words int").repartition(4)
    got = remove_repeats(docs, window=size)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, size)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_windows_alike_in_half_their_hash(spark):
    phrase = " ".join(f"p{n}" for n in range(89909, 89917))
    texts = [f"a{n} b{n} {phrase}" for n in (70780, 237792)]
    one, other = (int(Paths(t, 10).windows[0]) for t in texts)
    assert one != other and one >> 32 == other >> 32
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r) for r in remove_repeats(docs, window=10).collect()) == [(n, t, 10, 0) for n, t in enumerate(texts)]


def test_marks_of_another_path_cut_nothing():
    phrase = " ".join(f"p{n}" for n in range(89909, 89917))
    text, other = f"a1 b1 {phrase}", f"a2 b2 {phrase}"
    own, foreign = Paths(text, 10), Paths(other, 10)
    assert own.least[0] == foreign.least[0]

    def mark(paths):
        return {"path": 0, "whole": paths.whole(0), "mask": -1}

    assert _cut(text, [mark(foreign)], 10) == (text, 10, 0)
    assert _cut(text, [mark(own)], 10) == ("", 10, 10)
