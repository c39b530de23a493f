"""Removal of byte strings that start at more than one place.

The places where a string of ``size`` bytes starts are sorted into ever finer
buckets, as when a suffix array is built by refining buckets.  A place can only
be repeated if its bucket holds another place at every step:

1. The first bucket is a gram of a quarter of the size, taken at the place's
   *anchor*: of all grams in the string, the one with the least hash.  Equal
   strings have their anchor at the same distance.  Neighbouring places with one
   anchor form a *path*, which stays one row, about one for every 170 bytes.
2. Paths are told apart by all their bytes.  A path that occurs again is
   repeated as a whole.  Buckets with one path only are done.
3. In the other buckets, one path of each kind is cut into blocks of places at
   fixed distances from the anchor.  The bytes that all places of a block share
   refine its bucket.
4. Blocks still in company are refined by the bytes at their ends, which tells
   single places apart.

Each step sorts by the bucket of the step before and by the bytes at further
offsets, and Spark counts the buckets, so no bucket has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import with_results
from postlens.llm.windows import rolling, sliding_min
from postlens.session import default_parallelism, remove_scratch, scratch_path

#: Long texts are searched in parts of so many places.
_PART = 1 << 17
#: Bits that hold a gram's place within a part.
_PLACE = np.uint64((1 << 18) - 1)


@cache
def _byte_values() -> np.ndarray:
    """A random-looking number for each byte."""
    return np.array([xxhash.xxh64_intdigest(bytes([n])) for n in range(256)], np.uint64)


def _paths(text: bytes, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, number of places, anchor after start, gram) of a text's paths."""
    gram = max(1, size // 4)
    for at in range(0, len(text) - size + 1, _PART):
        part = np.frombuffer(text, np.uint8, min(_PART + size - 1, len(text) - at), at)
        grams = rolling(_byte_values()[part], gram)
        # The place in the low bits makes the first of equal grams the least.
        placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        anchors = (sliding_min(placed, size - gram + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        yield first + at, np.diff(np.append(first, len(anchors))), anchors[first] - first, grams[anchors[first]]


def _find_paths(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                yield from _path_rows(rows, size)

    return find


def _path_rows(rows: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    keys, found, whole = [], [], []
    for key, text in zip(rows.column("key").to_pylist(), rows.column("text").to_pylist(), strict=True):
        for path in _paths(text, size):
            keys.append(np.full(len(path[0]), key, np.int64))
            found.append(path)
            ends = path[0] + path[1] + size - 1
            whole += [xxhash.xxh3_64_intdigest(text[i:j]) for i, j in zip(path[0].tolist(), ends.tolist(), strict=True)]
    if found:
        start, places, anchor, gram = (np.concatenate(column) for column in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(keys)),
                pa.array(start),
                pa.array(places.astype(np.int32)),
                pa.array(anchor.astype(np.int32)),
                pa.array(gram.view(np.int64)),
                pa.array(np.array(whole, np.uint64).view(np.int64)),
            ],
            ["key", "start", "places", "anchor", "gram", "whole"],
        )


#: A path has fewer places than a string has bytes.
_PLACES = "array<smallint>"
_PATH_COLUMNS = "key long, start long, places int, anchor int, gram long, whole long"
_BLOCK_COLUMNS = "gram long, whole long, first int, block int, core long, before binary, after binary"


def _open_paths(size: int, width: int):
    """Blocks of places at distances ``block * width`` and on from the anchor."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for row in batch.slice(at, 200).to_pylist():
                    text = row["text"]
                    for path in row["paths"]:
                        anchor = path["start"] + path["anchor"]
                        nearest = path["anchor"] - path["places"] + 1
                        for block in range(nearest // width, path["anchor"] // width + 1):
                            near, far = block * width, block * width + width - 1
                            start, end = anchor - near, anchor - far + size
                            rows.append(
                                (
                                    path["gram"],
                                    path["whole"],
                                    path["anchor"] - near,
                                    block,
                                    np.uint64(xxhash.xxh3_64_intdigest(text[start:end])).astype(np.int64),
                                    text[anchor - min(far, path["anchor"]) : start],
                                    text[end : anchor - max(near, nearest) + size],
                                )
                            )
                if rows:
                    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    names = [c.split()[0] for c in _BLOCK_COLUMNS.split(", ")]
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return opened


def _join_counted(rows: DataFrame, counted: DataFrame, key: list[str], limit: int) -> DataFrame:
    """Join ``rows`` with ``counted``, which says as ``n`` how many of them have
    a key.

    Keys with more than ``limit`` rows are sent to all tasks; there are no more
    of them than the rows divided by the limit.
    """
    frequent = F.broadcast(counted.where(F.col("n") > limit))
    rest = rows.join(frequent.select(*key), key, "left_anti")
    return rows.join(frequent, key).unionByName(rest.join(counted.where(F.col("n") <= limit), key))


def _repeated_places(blocks: DataFrame, width: int, limit: int) -> DataFrame:
    """(gram, whole, only): repeated places of paths, counted from their start."""
    core = ["gram", "block", "core"]
    ends = F.struct("before", "after")
    shared = blocks.groupBy(*core).agg(F.count(F.lit(1)).alias("n"), (F.min(ends) == F.max(ends)).alias("alike"))
    blocks = _join_counted(blocks, shared.where("n > 1"), core, limit).drop("n")
    # A place that lies ``back`` bytes before the block's nearest one has as
    # many bytes before the shared ones, and the rest of the width after them.
    back = F.sequence(F.lit(width - 1) - F.length("after"), F.length("before"))
    whole_blocks = blocks.where("alike").select("gram", "whole", F.transform(back, lambda b: F.col("first") - b).alias("only"))
    places = blocks.where("not alike").withColumn("back", F.explode(back)).select(
        "gram",
        F.xxhash64(
            "block",
            "core",
            "back",
            F.expr("substring(before, length(before) - back + 1, back)"),
            F.expr(f"substring(after, 1, {width - 1} - back)"),
        ).alias("bytes"),
        "whole",
        (F.col("first") - F.col("back")).alias("place"),
    )
    # Each kind of path is opened once, so two rows are places in two texts.
    again = places.groupBy("gram", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    single = _join_counted(places, again, ["gram", "bytes"], limit).select("gram", "whole", F.array("place").alias("only"))
    return whole_blocks.unionByName(single).groupBy("gram", "whole").agg(
        F.flatten(F.collect_list(F.col("only").cast(_PLACES))).alias("only")
    )


def _cut(text: bytes, marks: list | None, size: int) -> tuple[bytes, list[int], list[int]]:
    """The bytes left, and where the removed spans start and end."""
    if not marks:
        return text, [], []
    steps = np.zeros(len(text) + 1, np.int32)
    for mark in marks:
        start, end = mark["start"], mark["start"] + mark["places"] + size - 1
        # A key that two texts share may bring marks of the other one.
        if np.uint64(xxhash.xxh3_64_intdigest(text[start:end])).astype(np.int64) != mark["whole"]:
            continue
        if mark["only"] is None:
            steps[start] += 1
            steps[end] -= 1
        else:
            places = start + np.unique(mark["only"]).astype(np.int64)
            steps[places] += 1
            steps[places + size] -= 1
    gone = np.cumsum(steps) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False))
    return np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes(), edges[::2].tolist(), edges[1::2].tolist()


def remove_repeated_bytes(docs: DataFrame, text_col: str = "text", size: int = 400) -> DataFrame:
    """Remove every byte covered by ``size`` bytes that also start elsewhere.

    Texts count as UTF-8 and null texts as empty.  Strings don't cross rows, and
    all their occurrences go, overlapping ones and the first too; a repeated row
    repeats its text.  The input's columns stay, and these are added:

    * ``kept``: the remaining bytes.  A cut may fall inside a character.
    * ``spans``: ``start`` and ``end`` of every removed stretch, in bytes.

    ``size`` may be up to 32,767.
    """
    spark = docs.sparkSession
    width = max(1, size // 12)
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row"))
    text = F.coalesce(F.col("row")[text_col].cast("binary"), F.lit(b"")).alias("text")
    texts = rows.select("key", text)

    # Steps that run Python, or that several others read, are stored.
    def store(found: DataFrame, path: str) -> DataFrame:
        found.write.parquet(path)
        return spark.read.parquet(path)

    all_paths = scratch_path(spark, "paths")
    paths = store(texts.mapInArrow(_find_paths(size), _PATH_COLUMNS), all_paths)
    limit = max(10_000, paths.count() // (2 * default_parallelism(spark)))
    shared = paths.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    paths = store(_join_counted(paths, shared, ["gram"], limit).drop("n"), scratch_path(spark, "shared-paths"))
    remove_scratch(spark, all_paths)

    place = F.struct("start", "places", "anchor", "gram", "whole").alias("path")
    kinds = paths.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", place)).alias("one"))
    mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chosen = _join_counted(kinds.select("gram", "one"), mixed, ["gram"], limit)
    chosen = chosen.groupBy("one.key").agg(F.collect_list("one.path").alias("paths"))
    # Rows that repeat as a whole share a key and open the same paths.  These
    # count twice below, rightly so: all strings of such rows are repeated.
    blocks = texts.join(chosen, "key").mapInArrow(_open_paths(size, width), _BLOCK_COLUMNS)
    blocks = store(blocks, scratch_path(spark, "blocks"))

    repeated = kinds.where("copies > 1")
    repeated = repeated.select("gram", "whole", F.col("copies").alias("n"), F.lit(None).cast(_PLACES).alias("only"))
    partly = _repeated_places(blocks, width, limit).select("gram", "whole", F.lit(1).cast("long").alias("n"), "only")
    marks = (
        _join_counted(paths, repeated.unionByName(partly), ["gram", "whole"], limit)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "places", "whole", "only")).alias("marks"))
    )

    @F.arrow_udf("struct<kept: binary, starts: array<long>, ends: array<long>>")
    def cut(whole_texts: pa.Array, found: pa.Array) -> pa.Array:
        done = [_cut(t, m, size) for t, m in zip(whole_texts.to_pylist(), found.to_pylist(), strict=True)]
        kept, starts, ends = zip(*done, strict=True) if done else ([], [], [])
        spans = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(starts, spans), pa.array(ends, spans)], ["kept", "starts", "ends"]
        )

    done = rows.join(marks, "key", "left").select("row", cut(text, "marks").alias("cut"))
    spans = F.zip_with("cut.starts", "cut.ends", lambda a, b: F.struct(a.alias("start"), b.alias("end")))
    return done.select(*with_results("row", docs, {"kept": F.col("cut.kept"), "spans": spans}))
