"""Packing of tokenized documents into sequences of fixed length.

Only the number of pieces of each length decides how to pack, and there are
no more lengths than tokens in a sequence, so the plan is made from that
short table whatever the size of the corpus:

1. Large lengths, sorted, form groups of equal size and are rounded up to the
   longest of their group, which leaves a few distinct sizes.
2. Combinations of those sizes that fill a sequence best are chosen.
3. The real lengths take the places of the rounded ones, which frees room.
4. Small pieces go, longest first, where they fit most tightly.

Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm.bpe import byte_letters
from postlens.llm.columns import with_results
from postlens.session import arrow_transfers, default_parallelism, materialize

#: Bytes of text that are split at once, beyond a single long text.
_AT_ONCE = 8 << 20
#: Signs that end a word and a part of a text while they are encoded.
_END, _BETWEEN = "\0", "\x01"

#: A kind of sequence: how many there are, and their lengths with counts.
Kind = tuple[int, dict[int, int]]


# --- the plan, from counts of lengths -------------------------------------


def _fill(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The combination with the largest remaining size that fills most of
    ``capacity``: index of the size to how often it occurs."""
    first = next(g for g, n in enumerate(left) if n)
    reach = 1 << sizes[first]
    steps = []
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), capacity // sizes[g])):
            steps.append((g, reach))
            reach |= (reach << sizes[g]) & ((1 << (capacity + 1)) - 1)
    total = reach.bit_length() - 1
    chosen: dict[int, int] = defaultdict(int, {first: 1})
    for g, before in reversed(steps):
        if not before >> total & 1:
            chosen[g] += 1
            total -= sizes[g]
    return dict(chosen)


def _pack_large(counts: list[tuple[int, int]], capacity: int, groups: int) -> Iterator[Kind]:
    """Sequences for the large lengths (longest first, with their counts)."""
    share = max(1, -(-sum(n for _, n in counts) // groups))
    members: list[list[list[int]]] = [[]]
    room = share
    for length, n in counts:
        while n:
            if not room:
                members.append([])
                room = share
            take = min(n, room)
            members[-1].append([length, take])
            n, room = n - take, room - take
    sizes = [m[0][0] if m else capacity for m in members]
    left = [sum(n for _, n in m) for m in members]
    while any(left):
        chosen = _fill(sizes, left, capacity)
        times = min(left[g] // n for g, n in chosen.items())
        slots = [g for g, n in chosen.items() for _ in range(n)]
        for g, n in chosen.items():
            left[g] -= times * n
        taken = []
        for g in slots:
            runs, need = [], times
            while need:
                run = members[g][0]
                take = min(need, run[1])
                runs.append([run[0], take])
                run[1] -= take
                need -= take
                if not run[1]:
                    members[g].pop(0)
            taken.append(runs)
        while taken and taken[0]:
            same = min(runs[0][1] for runs in taken)
            lengths: dict[int, int] = defaultdict(int)
            for runs in taken:
                lengths[runs[0][0]] += 1
                runs[0][1] -= same
                if not runs[0][1]:
                    runs.pop(0)
            yield same, dict(lengths)


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 256, small_from: int = 3) -> list[Kind]:
    """Kinds of sequences that hold ``counts[length]`` pieces of each length.

    Lengths are from 1 to ``capacity``; those over ``capacity // small_from``
    are large.
    """
    large = sorted(((x, n) for x, n in counts.items() if x > capacity // small_from and n), reverse=True)
    small = sorted(((x, n) for x, n in counts.items() if x <= capacity // small_from and n), reverse=True)
    by_room: dict[int, list[Kind]] = defaultdict(list)
    rooms: list[int] = []

    def put(times: int, lengths: dict[int, int]) -> None:
        room = capacity - sum(x * n for x, n in lengths.items())
        if room not in by_room or not by_room[room]:
            insort(rooms, room)
        by_room[room].append((times, lengths))

    for kind in _pack_large(large, capacity, groups):
        put(*kind)
    for length, n in small:
        while n:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            times, lengths = by_room[room].pop() if at < len(rooms) else (-(-n // (capacity // length)), {})
            if at < len(rooms) and not by_room[room]:
                rooms.pop(at)
            each = min(room // length, n)
            filled = min(times, n // each)
            if filled:
                put(filled, lengths | {length: each})
                n -= filled * each
            times -= filled
            if times and n and n < each:
                put(1, lengths | {length: n})
                times, n = times - 1, 0
            if times and lengths:
                put(times, lengths)
    return [kind for room in sorted(by_room) for kind in by_room[room]]


def _places(kinds: list[Kind]) -> pd.DataFrame:
    """For each length, which of its pieces (by number) go where."""
    rows, used, sequence = [], defaultdict(int), 0
    for times, lengths in kinds:
        offset = 0
        for length, each in lengths.items():
            rows.append((length, used[length], used[length] + times * each, each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    names = ["length", "from_number", "to_number", "each", "first_sequence", "first_offset"]
    return pd.DataFrame(rows, columns=names, dtype="int64")


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Pieces in one sequence follow each other without gaps.  Columns with
    these two names are replaced.  ``pieces`` is written to the checkpoint folder, since it is read more than once; keep it
    narrow.  Lengths must be from 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    parts = default_parallelism(spark)
    # Pieces of one length are numbered in many lots, so that a frequent
    # length is no single task's work.
    lot = F.pmod(F.xxhash64(*pieces.columns), F.lit(parts))
    dealt = materialize(pieces.select(F.struct("*").alias("row"), "length", lot.alias("lot")))
    lots = materialize(dealt.groupBy("length", "lot").agg(F.count(F.lit(1)).alias("n")))
    counts = {int(r[0]): int(r[1]) for r in lots.groupBy("length").agg(F.sum("n")).collect()}
    if not counts:
        nowhere = F.lit(0).cast("long")
        return dealt.select(*with_results("row", pieces, {"sequence_id": nowhere, "offset": nowhere}))
    with arrow_transfers(spark):
        places = spark.createDataFrame(_places(plan_sequences(counts, capacity)))

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = (
        dealt.withColumn("in_lot", F.row_number().over(Window.partitionBy("length", "lot").orderBy(F.lit(0))) - 1)
        .join(lots.select("length", "lot", before.alias("before")), ["length", "lot"])
        .withColumn("number", F.col("before") + F.col("in_lot"))
    )
    # The table of places has a bounded number of rows: it depends on the
    # capacity, not on the corpus.
    found = numbered.join(
        F.broadcast(places.withColumnRenamed("length", "size")),
        (F.col("length") == F.col("size")) & (F.col("number") >= F.col("from_number")) & (F.col("number") < F.col("to_number")),
    )
    nth = F.col("number") - F.col("from_number")
    sequence = F.col("first_sequence") + F.floor(nth / F.col("each"))
    offset = F.col("first_offset") + (nth % F.col("each")) * F.col("length")
    return found.select(*with_results("row", pieces, {"sequence_id": sequence, "offset": offset}))


# --- tokens ---------------------------------------------------------------


class WordTokenizer:
    """A ``tokenizers`` file applied to the parts of texts between blanks.

    The ids of a part don't depend on its neighbours.  Arrow splits a batch of
    texts and finds its distinct parts, and only these are encoded, all in one
    call.  Parts with characters outside the Latin blocks, before or after they
    are lower-cased, and those with special tokens go through the library.
    """

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        letters, numbers = (self._latin(kind) for kind in "LN")
        pattern = pattern.replace(r"[\p{L}]", f"[{letters}]").replace(r"[\p{N}]", f"[{numbers}]")
        # The sign between parts is a word of its own.
        pattern = pattern.replace(r"[^\s", rf"[^\s{_BETWEEN}")
        pattern = pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers)
        self.words = re.compile(f"{_BETWEEN}|{pattern}")
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.unusual = re.compile("|".join([r"[^\x09-\x0d\x20-\x7e\xa0-ɏ]", *special]))
        self.merged, self.ids = self._merges(spec["model"])
        self.between = self.merged.encode_single_token((_BETWEEN + _END).encode())

    @staticmethod
    def _merges(model: dict) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The same merges on bytes, and the vocabulary's id of each rank.

        The end of a word is a byte that occurs in no usual text.  It joins the
        last letter before anything else merges, so those pairs rank first.
        """
        byte_of = {c: b for b, c in byte_letters().items()}
        end, tokens = model["end_of_word_suffix"], []
        for token, number in model["vocab"].items():
            ends = token.endswith(end) and token != end
            word = token.removesuffix(end) if ends else token
            if all(c in byte_of for c in word):
                data = bytes(byte_of[c] for c in word)
                first = 0 if ends and len(data) == 1 else 1
                tokens.append((first, number, data + _END.encode() * ends))
        tokens.sort()
        ranks = {data: n for n, (_, _, data) in enumerate(tokens)}
        ids = np.array([number for _, number, _ in tokens], "<u4")
        return tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={}), ids

    @staticmethod
    def _latin(kind: str) -> str:
        return "".join(re.escape(c) for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts after each other, and how many each has."""
        unusual = []
        if any(map(self.unusual.search, (text := "\n".join(parts), text.lower()))):
            unusual = [n for n, p in enumerate(parts) if self.unusual.search(p) or self.unusual.search(p.lower())]
        usual = list(parts)
        for n in unusual:
            usual[n] = ""
        joined = _BETWEEN.join(usual).lower()
        ranks = np.array(self.merged.encode_ordinary(_END.join([*self.words.findall(joined + _BETWEEN), ""])))
        ends = np.flatnonzero(ranks == self.between)
        sizes = np.diff(ends, prepend=-1) - 1
        ids = np.delete(self.ids[ranks], ends)
        if not unusual:
            return ids, sizes
        found = np.split(ids, np.cumsum(sizes)[:-1])
        for n in unusual:
            found[n] = np.array(self.whole.encode(parts[n], add_special_tokens=False).ids, "<u4")
        return np.concatenate(found), np.array([len(f) for f in found])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; null texts have none."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        parts = split.flatten().dictionary_encode()
        if not len(parts):
            return [np.zeros(0, "<u4") for _ in texts]
        ids, sizes = self._encode_parts(parts.dictionary.to_pylist())
        starts = np.cumsum(sizes) - sizes
        used = parts.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[used]))
        # Where each token of the texts stands among those of distinct parts.
        places = np.repeat(starts[used] - ends[:-1], sizes[used])
        places += np.arange(ends[-1])
        return np.split(ids[places], ends[split.offsets.to_numpy()[1:-1]])


@lru_cache(maxsize=1)
def load_words(path: str) -> WordTokenizer:
    """The tokenizer of a worker, with the words it remembers."""
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of at most ``capacity`` tokens of every document.

    Each document ends with ``end_id``, so an empty or null text has one
    token.  Returns the id column, ``piece`` (from 0), ``start`` (tokens before
    it), ``length`` and ``ids_crc32``, the checksum of its ids, by which a
    writer of the sequences can check what it encodes.
    """

    @F.arrow_udf("array<struct<length:bigint,crc:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        words, end = load_words(tokenizer), np.array([end_id], "<u4")
        counts, lengths, checks = [0], [], []
        lot = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // _AT_ONCE
        bounds = [*np.flatnonzero(np.diff(lot, prepend=-1)).tolist(), len(texts)]
        for first, last in pairwise(bounds):
            for ids in words.encode(texts.slice(first, last - first)):
                whole = np.append(ids, end)
                parts = [whole[n : n + capacity] for n in range(0, len(whole), capacity)]
                counts.append(len(parts))
                lengths += map(len, parts)
                checks += map(zlib.crc32, parts)
        pieces = pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), pa.array(checks, pa.int64())], ["length", "crc"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pieces)

    found = docs.select(F.col(id_col), cut(F.col(text_col)).alias("found"))
    return found.select(id_col, F.posexplode("found").alias("piece", "part")).select(
        id_col,
        "piece",
        (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
        F.col("part.length").alias("length"),
        F.col("part.crc").alias("ids_crc32"),
    )
