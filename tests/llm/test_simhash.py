"""Fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from postlens.llm.components import components
from postlens.llm.simhash import close_pairs, drop_near_copies, fingerprint, mark_near_copies


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_close_pairs_are_all_found(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for value in list(prints):
        for _ in range(12):
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << bit
            prints.add(value)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {tuple(r) for r in close_pairs(frame).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}


@pytest.mark.parametrize("links", [[(n, n + 1) for n in range(60)], [(0, n) for n in range(1, 99)] + [(200, 201), (7, 7)]])
def test_components(spark, links):
    found = components(spark.createDataFrame([(b, a) for a, b in links], "a long, b long"))
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert sorted(map(tuple, found.collect())) == sorted(groups(links, nodes).items())


def test_documents(spark):
    draw = random.Random(1)
    words = [f"w{n}É" for n in range(500)]
    rows = [(0, None, "x"), (1, " \n", "x"), (2, "One two", "x"), (3, "one\ttwo", "x"), (None, "one two", "x"), (4, "no more", "x")]
    for n in range(10, 200, 10):
        text = draw.choices(words, k=400)
        for copy in range(5):
            rows.append((n + copy, " ".join(text), "x"))
            text[draw.randrange(400)] = "changed"
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, Fingerprint string").repartition(4)
    marked = mark_near_copies(docs)
    assert marked.columns == ["doc_id", "fingerprint", "component_id"]
    prints = {slow_fingerprint(t) for _, t, _ in rows}
    root = groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3], prints)
    least = {}
    for i, t, _ in rows:
        if i is not None:
            r = root[slow_fingerprint(t)]
            least[r] = min(i, least.get(r, i))
    expected = [(i, f"{slow_fingerprint(t):016x}", least[root[slow_fingerprint(t)]]) for i, t, _ in rows]
    assert sorted(map(tuple, marked.collect()), key=str) == sorted(expected, key=str)
    assert {r["doc_id"] for r in drop_near_copies(docs).collect()} == set(least.values())


def test_no_documents(spark):
    assert mark_near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_text():
    text = "Some words and more " * 40_000
    assert fingerprint(text) == fingerprint(text.upper())


def test_column_names_of_any_kind(spark):
    rows = [(1, "one two three four", 5, 6), (2, "one two three four", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _other int, other int")
    assert [tuple(r) for r in drop_near_copies(docs).collect()] == rows[:1]
