"""Near duplicates by 64-bit fingerprints that differ in few bits.

Equal fingerprints are reduced to one first.  To find close pairs without
comparing all, a fingerprint is seen as a ring of 16 segments of 4 bits.  If
two differ in at most 3 bits, the ring has a starting point from which the
differences never run ahead of their share: none in the first 5 segments, at
most one in 10, two in 15.  Those first 20 bits are the join key, and the
later budgets drop most candidates before all 64 bits are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from postlens.llm.columns import with_results
from postlens.llm.components import components
from postlens.session import materialize

_SEGMENTS, _WIDTH = 16, 4


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    Words are split at ASCII white space, with A to Z in lower case.  A bit is
    set if more than half of the shingles' hashes have it.  No words give 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    data, n = b" ".join(words), min(shingle, len(words))
    starts = [0, *ends[:-n].tolist()] if len(words) > n else [0]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a : b - 1], seed) for a, b in zip(starts, ends[n - 1 :].tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a < b) of the distinct ``fingerprint`` values that differ in at
    most ``max_bits`` bits, up to once for each starting point."""

    def budget(segments: int) -> int:
        return segments * max_bits // _SEGMENTS

    exact = max(s for s in range(_SEGMENTS) if budget(s) == 0)
    turns = F.explode(F.sequence(F.lit(0), F.lit(_SEGMENTS - 1)))
    value, turn = "fingerprint", F.col("turn") * _WIDTH
    # Shifts by a column go through SQL, since the functions take a number.
    turned = prints.select(value, turns.alias("turn")).withColumn("by", turn).withColumn(
        "ring", F.expr("shiftleft(fingerprint, by) | if(by = 0, 0L, shiftrightunsigned(fingerprint, 64 - by))")
    )
    keyed = turned.select(
        value, "ring", (F.shiftrightunsigned("ring", 64 - exact * _WIDTH) * _SEGMENTS + F.col("turn")).alias("key")
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.col("a.ring").bitwiseXOR(F.col("b.ring"))

    def within(segments: int) -> Column:
        return F.bit_count(F.shiftrightunsigned(differ, 64 - segments * _WIDTH)) <= budget(segments)

    steps = [s for s in range(exact + 1, _SEGMENTS) if budget(s + 1) > budget(s)]
    condition = (F.col("a.key") == F.col("b.key")) & (F.col(f"a.{value}") < F.col(f"b.{value}"))
    for segments in steps:
        condition &= within(segments)
    condition &= F.bit_count(differ) <= max_bits
    return a.join(b, condition).select(F.col(f"a.{value}").alias("a"), F.col(f"b.{value}").alias("b"))


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one row of each group of near copies: the smallest id.

    Ids must be unique; of rows that share an id, all or none stay.
    """
    marked = mark_near_copies(docs.select(id_col, text_col), id_col, text_col, shingle, max_bits)
    others = marked.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("other"))
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return packed.join(others, F.col("id").eqNullSafe(F.col("other")), "left_anti").select("row.*")


def mark_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Replace the text of every row by ``fingerprint`` and ``component_id``.

    The fingerprint is 16 hexadecimal digits; the component is the smallest id
    that can be reached over fingerprints at most ``max_bits`` bits apart.
    Null texts count as empty.  Null ids are never the smallest, unless a
    component has no other.
    """

    @F.pandas_udf(LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle) for t in texts], dtype="int64")

    rest = docs.drop(text_col)
    marked = materialize(
        docs.select(
            F.struct(*[F.col(c) for c in rest.columns]).alias("row"),
            F.col(id_col).alias("id"),
            prints(F.col(text_col)).alias("fingerprint"),
        )
    )
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(close_pairs(firsts.select("fingerprint"), max_bits))
    # Components of one fingerprint are their own root.
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(least, "root").select(F.col("fingerprint").alias("of"), "component")
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, F.col("fingerprint") == F.col("of"), "left").select(
        *with_results("row", rest, {"fingerprint": hexadecimal, "component_id": F.col("component")})
    )
