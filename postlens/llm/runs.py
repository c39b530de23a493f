"""Periodic runs of words: stretches that repeat the same words at once.

The suffixes of a text that begin with the same words form classes.  Going from
long common beginnings to short ones, neighbouring classes of the suffix array
are united as in Kruskal's algorithm, and each class keeps its positions in
order.  When two positions become neighbours at a distance no longer than their
common beginning, the words between them repeat at once: they seed a run with
that distance as its smallest period.  A run is taken from its first position
only, where the words before both positions differ.

A run of ``shortest`` words has a common beginning of at least half of them, so
texts in which no half that long repeats are done without sorting.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import with_results
from postlens.llm.windows import rolling


def _ranks(symbols: np.ndarray) -> np.ndarray:
    """Equal symbols get equal ranks, in order and without gaps."""
    return np.unique(symbols, return_inverse=True)[1].astype(np.int64)


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling what is compared."""
    ranks, length = _ranks(words), 1
    while ranks.max() < len(words) - 1:
        later = np.zeros(len(words), np.int64)
        later[:-length] = ranks[length:] + 1
        ranks = _ranks(ranks * (len(words) + 1) + later)
        length *= 2
    return np.argsort(ranks)


def common_beginnings(words: list[int], order: list[int]) -> list[int]:
    """For each place but the first in the suffix array, how many words its
    suffix shares with the one before it."""
    place = [0] * len(words)
    for at, position in enumerate(order):
        place[position] = at
    shared, length, end = [0] * len(words), 0, len(words)
    for position, at in enumerate(place):
        if at == 0:
            length = 0
            continue
        other = order[at - 1]
        longest = end - max(position, other)
        while length < longest and words[position + length] == words[other + length]:
            length += 1
        shared[at] = length
        length = max(0, length - 1)
    return shared


def _unite(large: list[int], small: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Both ordered sets as one, and the pairs that are neighbours only now."""
    places = [bisect_left(large, position) for position in small]
    pairs = []
    for n, (position, at) in enumerate(zip(small, places, strict=True)):
        if at and (n == 0 or places[n - 1] != at):
            pairs.append((large[at - 1], position))
        if at < len(large) and (n + 1 == len(small) or places[n + 1] != at):
            pairs.append((position, large[at]))
    if len(small) * 16 > len(large):
        return sorted(large + small), pairs
    for position in small:
        insort(large, position)
    return large, pairs


def find_runs(words: list[int], shortest: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words.

    Words are given as numbers.  A run is as long as its period allows, and at
    least twice the period.
    """
    half = max(1, shortest // 2)
    if len(words) < max(2, shortest):
        return []
    numbers = np.array(words)
    grams = np.sort(rolling((numbers + 1).astype(np.uint64), half))
    if not (grams[1:] == grams[:-1]).any():
        return []
    order = suffix_array(numbers).tolist()
    shared = common_beginnings(words, order)
    parent = list(range(len(order)))

    def root(at: int) -> int:
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    positions: dict[int, list[int]] = {}
    runs = []
    joints = [at for at in range(1, len(order)) if shared[at] >= half]
    joints.sort(key=shared.__getitem__, reverse=True)
    for at in joints:
        length = shared[at]
        one, other = root(at - 1), root(at)
        large, small = (positions.pop(r, None) or [order[r]] for r in (one, other))
        if len(large) < len(small):
            large, small, one, other = small, large, other, one
        parent[other] = one
        positions[one], pairs = _unite(large, small)
        for left, right in pairs:
            period = right - left
            if period <= length and length + period >= shortest and (left == 0 or words[left - 1] != words[right - 1]):
                runs.append((left, length + period, period))
    return sorted(runs)


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return b" ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return b" ".join([w for w, n in zip(words, np.cumsum(steps).tolist(), strict=False) if not n])


def collapse_runs(docs: DataFrame, text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Find the periodic runs of every text and keep each period once.

    Words are separated by ASCII white space.  The input's columns stay, and
    these are added:

    * ``runs``: ``start`` (word number from 0), ``length`` and ``period`` of
      every run, by start and then period.
    * ``collapsed``: the text, its words joined by one blank, without what runs
      repeat.

    Null and empty texts have no runs and collapse to an empty text.
    """
    lists = pa.list_(pa.int64())

    @F.arrow_udf("struct<starts: array<long>, lengths: array<long>, periods: array<long>, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for text in texts.to_pylist():
            words = (text or b"").split()
            known: dict[bytes, int] = {}
            runs = find_runs([known.setdefault(w, len(known)) for w in words], shortest)
            found.append(tuple(zip(*runs, strict=True)) or ((), (), ()))
            collapsed.append(_collapse(words, runs).decode())
        columns = [pa.array([f[n] for f in found], lists) for n in range(3)]
        return pa.StructArray.from_arrays([*columns, pa.array(collapsed, pa.string())], ["starts", "lengths", "periods", "collapsed"])

    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("binary").alias("text"))
    done = packed.select("row", find("text").alias("found"))
    runs = F.arrays_zip(
        F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period")
    )
    return done.select(*with_results("row", docs, {"runs": runs, "collapsed": F.col("found.collapsed")}))
