"""Byte-pair encoding of whole texts, and decoding.

Merging one unbroken stretch of text takes time that grows with the square
of its length, and one long text keeps one task busy.  Long texts are
therefore cut in halves again and again, the parts encoded in parallel as
rows of their own, and put together like a tree.  At each join a window
around the cut is encoded anew and grows until its first and last tokens
are those of the two sides; the result is the encoding of the whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import with_results
from postlens.session import default_parallelism

#: The split rule of byte-level tokenizers: contractions, letters, numbers,
#: other signs (each with a leading blank), and white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters from which a text is cut into parts.
LONG_TEXT = 32_768
#: Texts whose tokens a worker holds before it hands them on.
_AT_ONCE = 256

Encode = Callable[[str], np.ndarray]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file:
    itself if it prints, else the next free one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level ``tokenizers`` file.

    Files with a normaliser, a prefix blank or other rules are refused, since
    their ids would differ.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    before = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in byte_letters().items()}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _encoder(path: str) -> Encode:
    bpe = load_byte_bpe(path)
    return lambda text: bpe.encode_to_numpy(text, allowed_special="all").astype(np.int32)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for at in range(0, len(batch), _AT_ONCE):
            yield batch.slice(at, _AT_ONCE)


def join_encodings(
    left: tuple[bytes, np.ndarray],
    right: tuple[bytes, np.ndarray],
    encode: Encode,
    size: Callable[[np.ndarray], np.ndarray],
    window: int = 32,
) -> tuple[bytes, np.ndarray]:
    """The encoding of two neighbouring parts, each given as (bytes, ids).

    ``size`` gives the bytes of each id.  The window starts and ends between
    characters and between tokens; both its ends must agree with the sides on
    half of their tokens, or it doubles, up to the whole of both parts.
    """
    (a, a_ids), (b, b_ids) = left, right
    a_at, b_at = np.append(0, np.cumsum(size(a_ids))), np.append(0, np.cumsum(size(b_ids)))

    def between(data: bytes, at: int) -> bool:
        return at in (0, len(data)) or data[at] & 0xC0 != 0x80

    while True:
        i, j = max(0, len(a_ids) - window), min(len(b_ids), window)
        while not between(a, a_at[i]):
            i -= 1
        while not between(b, b_at[j]):
            j += 1
        ids = encode((a[a_at[i] :] + b[: b_at[j]]).decode())
        agree = window // 2
        starts = i == 0 or np.array_equal(ids[:agree], a_ids[i : i + agree])
        ends = j == len(b_ids) or np.array_equal(ids[-agree:], b_ids[max(0, j - agree) : j])
        if starts and ends:
            return a + b, np.concatenate([a_ids[:i], ids, b_ids[j:]])
        window *= 2


def join_all(parts: list[tuple[bytes, np.ndarray]], encode: Encode, size: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Join neighbours pair by pair until one encoding is left."""
    while len(parts) > 1:
        pairs = zip(parts[::2], parts[1::2], strict=False)
        rest = parts[-1:] if len(parts) % 2 else []
        parts = [join_encodings(a, b, encode, size) for a, b in pairs] + rest
    return parts[0][1]


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", long_text: int = LONG_TEXT) -> DataFrame:
    """Replace the text of every row by ``ids``, its tokens (array of int).

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file that every
    executor can open.  A null text counts as empty; strings of special
    tokens become those tokens.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoder(tokenizer)
        for texts in _slices(batches):
            ids = [encode(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    rest = docs.drop(text_col)
    # A row without other columns still needs a value.
    others = [F.col(c) for c in rest.columns] or [F.lit(0).alias("none")]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > long_text, F.lit(False))
    short = packed.where(~is_long).select("row", encoded("text").alias("ids"))

    # A number of parts that is a power of two: halves of halves.
    halvings = F.ceil(F.log2(F.length("text") / F.lit(long_text)))
    part_chars = F.ceil(F.length("text") / F.pow(F.lit(2.0), halvings)).cast("int")
    parts = (
        packed.where(is_long)
        .withColumn("key", F.monotonically_increasing_id())
        .withColumn("chars", part_chars)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / F.col("chars")).cast("int"))))
        .select(
            "key",
            "part",
            F.when(F.col("part") == 0, F.col("row")).alias("row"),
            F.substring("text", F.col("part") * F.col("chars") + 1, F.col("chars")).alias("text"),
        )
        .repartition(default_parallelism(docs.sparkSession), "key", "part")
        .withColumn("ids", encoded("text"))
    )

    @F.pandas_udf("array<int>")
    def joined(texts: pd.Series, ids: pd.Series) -> pd.Series:
        encode, bpe = _encoder(tokenizer), load_byte_bpe(tokenizer)

        def size(tokens: np.ndarray) -> np.ndarray:
            return np.array([len(b) for b in bpe.decode_tokens_bytes(tokens.tolist())], np.int64)

        return pd.Series(
            [join_all([(t.encode(), np.asarray(i)) for t, i in zip(ts, ns, strict=True)], encode, size) for ts, ns in zip(texts, ids, strict=True)],
            dtype=object,
        )

    whole = (
        parts.groupBy("key")
        .agg(F.first("row", ignorenulls=True).alias("row"), F.sort_array(F.collect_list(F.struct("part", "text", "ids"))).alias("parts"))
        .select("row", joined("parts.text", "parts.ids").alias("ids"))
    )
    return short.unionByName(whole).select(*with_results("row", rest, {"ids": F.col("ids")}))


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that each row's ids stand for, special tokens included.

    Bytes that form no character become U+FFFD; null ids give null.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_byte_bpe(tokenizer)
        for ids in _slices(batches):
            yield pa.array([None if i is None else bpe.decode(i) for i in ids.to_pylist()], pa.string())

    return encoded.withColumn(text_col, decoded(ids_col))
