"""Removal of long passages that occur more than once.

Every window of 35 words is an edge of a de Bruijn graph over the corpus.
Neighbouring edges that share their least 8-word hash form a path, which is
kept compact as one row, about one for every 14 words.  Only paths whose least
hash occurs again can hold a repeated window:

* a path that occurs again as a whole is repeated without looking inside;
* paths with the same least hash but other words branch somewhere, so each
  distinct one is opened once and its single windows are counted.

The repeated windows then go back to their places in the documents, where the
path is computed again from the words and must match in all its windows before
any word is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import with_results
from postlens.session import scratch_path

_GRAM = 8
#: Most windows in one path; their marks fit in a 64-bit number.
_PATH = 32
_BASE = 0x9E3779B97F4A7C15
_REMEMBERED = 500_000


@lru_cache(maxsize=1)
def _word_hashes() -> dict[str, int]:
    return {}


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` values, by their place in the run."""
    up, down = _powers(_BASE, len(values)), _powers(pow(_BASE, -1, 1 << 64), len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)])
    mixed = (sums[size:] - sums[:-size]) * down[: len(values) - size + 1]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` values, by doubling."""
    done = 1
    while 2 * done <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = size - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Paths:
    """The paths of one text: least hash, first window, and all windows."""

    def __init__(self, text: str, window: int) -> None:
        # The ASCII white space of bytes.split; other blanks belong to words.
        self.words = text.encode("utf-8", "replace").split()
        known = _word_hashes()
        if len(known) > _REMEMBERED:
            known.clear()
        for word in set(self.words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        if len(self.words) < window:
            self.starts = np.zeros(0, np.int64)
            self.least = self.windows = np.zeros(0, np.uint64)
            return
        values = np.array([known[w] for w in self.words], np.uint64)
        self.windows = _rolling(values, window)
        least = _sliding_min(_rolling(values, _GRAM), window - _GRAM + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        within = np.arange(len(least)) - np.repeat(first, np.diff(np.append(first, len(least))))
        self.starts = np.flatnonzero(within % _PATH == 0)
        self.least = least[self.starts]

    def ends(self) -> np.ndarray:
        return np.append(self.starts[1:], len(self.windows))

    def repeating(self) -> np.ndarray:
        """For each path, whether one of its windows occurs again in this text."""
        ordered = np.sort(self.windows)
        if not (ordered[1:] == ordered[:-1]).any():
            return np.zeros(len(self.starts), bool)
        _, place, counts = np.unique(self.windows, return_inverse=True, return_counts=True)
        again = np.append(0, np.cumsum(counts[place] > 1))
        return again[self.ends()] > again[self.starts]

    def part(self, path: int) -> np.ndarray:
        return self.windows[self.starts[path] : self.ends()[path]]

    def whole(self, path: int) -> int:
        """One hash of all windows of a path, as a signed number."""
        return int(np.uint64(xxhash.xxh64_intdigest(self.part(path).tobytes())).view(np.int64))


def _find_paths(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [Paths(t, window) for t in part.column("text").to_pylist()]
                keys = np.repeat(part.column("key").to_numpy(zero_copy_only=False), [len(p.starts) for p in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(np.concatenate([p.least for p in found]).view(np.int64)),
                        pa.array(np.concatenate([np.arange(len(p.starts)) for p in found]), pa.int32()),
                        pa.array(np.concatenate([p.repeating() if len(p.starts) else np.zeros(0, bool) for p in found])),
                    ],
                    ["key", "least", "path", "own"],
                )

    return find


def _open_paths(window: int):
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                part = batch.slice(at, 200)
                for key, text, chosen in zip(*(part.column(c).to_pylist() for c in ("key", "text", "paths")), strict=True):
                    paths = Paths(text, window)
                    for path in chosen:
                        # A key that two texts share may name a path too many.
                        if path < len(paths.starts):
                            rows.append((key, path, paths.least[path], paths.whole(path), paths.part(path)))
                if rows:
                    keys, numbers, least, whole, inside = zip(*rows, strict=True)
                    offsets = np.append(0, np.cumsum([len(i) for i in inside])).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys, pa.int64()),
                            pa.array(numbers, pa.int32()),
                            pa.array(np.array(least, np.uint64).view(np.int64)),
                            pa.array(whole, pa.int64()),
                            pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(inside).view(np.int64))),
                        ],
                        ["key", "path", "least", "whole", "windows"],
                    )

    return opened


def _cut(text: str | None, marks: list | None, window: int) -> tuple[str, int, int]:
    """The words left, the number of words, and how many were removed."""
    if not marks:
        words = (text or "").encode("utf-8", "replace").split()
        return b" ".join(words).decode(), len(words), 0
    paths = Paths(text or "", window)
    steps = np.zeros(len(paths.words) + 1, np.int32)
    for mark in marks:
        path = mark["path"]
        if path < len(paths.starts) and paths.whole(path) == mark["whole"]:
            first = int(paths.starts[path])
            for n in range(len(paths.part(path))):
                if mark["mask"] >> n & 1:
                    steps[first + n] += 1
                    steps[first + n + window] -= 1
    gone = np.cumsum(steps[:-1]) > 0
    left = [w for w, g in zip(paths.words, gone.tolist(), strict=True) if not g]
    return b" ".join(left).decode(), len(paths.words), int(gone.sum())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Remove every word covered by a window that occurs more than once.

    The text of every row becomes its remaining words joined by one blank;
    ``n_words`` and ``n_removed`` are added.  All occurrences go, the first
    too.  Null texts have no words.  A repeated row repeats its windows.
    """
    rest = docs.drop(text_col)
    texts = docs.select(
        F.struct(*[F.col(c) for c in rest.columns]).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("key", F.xxhash64("row", "text"))

    # Finding the paths costs more than storing them.
    spark = docs.sparkSession
    stored = scratch_path(spark, "paths")
    texts.select("key", "text").mapInArrow(
        _find_paths(window), "key long, least long, path int, own boolean"
    ).write.parquet(stored)
    paths = spark.read.parquet(stored)
    again = paths.groupBy("least").agg(F.count(F.lit(1)).alias("n"), F.bool_or("own").alias("own")).where("n > 1 or own")
    chosen = paths.join(again.select("least"), "least").groupBy("key").agg(F.collect_set("path").alias("paths"))
    # Rows that repeat as a whole share a key; each of them opens its paths.
    stored = scratch_path(spark, "opened-paths")
    texts.join(chosen, "key").mapInArrow(
        _open_paths(window), "key long, path int, least long, whole long, windows array<long>"
    ).write.parquet(stored)
    opened = spark.read.parquet(stored)

    # The condition always holds.  Stated here, it is not added to some of the
    # uses below only, which would keep them from sharing a shuffle.
    opened = opened.where("least is not null and whole is not null")
    distinct = opened.groupBy("least", "whole", "windows").agg(F.count(F.lit(1)).alias("copies"))
    whole = distinct.where("copies > 1").select("least", "whole", F.lit(-1).cast("long").alias("mask"))
    # All three uses of the distinct paths need the copies, so that they read
    # one shuffle and open the paths once.
    inside = distinct.select("least", "whole", "copies", F.posexplode_outer("windows").alias("n", "window"))
    common = inside.groupBy("least", "window").agg(F.sum("copies").alias("times")).where("times > 1")
    single = inside.where("copies = 1").join(common, ["least", "window"]).select("least", "whole", F.expr("shiftleft(1L, n)").alias("mask"))
    masks = whole.unionByName(single).groupBy("least", "whole").agg(F.bit_or("mask").alias("mask"))
    marks = (
        opened.select("key", "path", "least", "whole")
        .join(masks, ["least", "whole"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("path", "whole", "mask")).alias("marks"))
    )

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(whole_texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = [_cut(t, None if m is None else list(m), window) for t, m in zip(whole_texts, found, strict=True)]
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    done = texts.join(marks, "key", "left").select("row", cut("text", "marks").alias("cut"))
    results = {text_col: F.col("cut.text"), "n_words": F.col("cut.n_words"), "n_removed": F.col("cut.n_removed")}
    return done.select(*with_results("row", rest, results))
