"""Packing: every piece placed once, without gaps or overflow, tightly."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postlens.llm.packing import WordTokenizer, pack_pieces, plan_sequences, token_pieces


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("capacity", [7, 100, 4096])
def test_plan_holds_all_pieces(seed, capacity):
    draw = random.Random(seed)
    counts = {draw.randint(1, capacity): draw.randint(1, 400) for _ in range(draw.choice([1, 5, 300]))}
    kinds = plan_sequences(counts, capacity)
    placed = {}
    for times, lengths in kinds:
        assert times > 0 and sum(x * n for x, n in lengths.items()) <= capacity
        for x, n in lengths.items():
            placed[x] = placed.get(x, 0) + times * n
    assert placed == counts


def test_plan_is_close_to_the_least_number():
    draw = random.Random(5)
    counts = {}
    for _ in range(30_000):
        length = min(4096, int(draw.expovariate(1 / 700)) + 1)
        counts[length] = counts.get(length, 0) + 1
    least = -(-sum(x * n for x, n in counts.items()) // 4096)
    assert sum(times for times, _ in plan_sequences(counts, 4096)) <= 1.005 * least


def check_sequences(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


TEXTS = [None, "", " ", "one", "One two, three's 42!", "é è ñ ß Ω 漢字 ́a", "a <|endoftext|> b", "word " * 9000, "x" * 3000]


def test_documents_in_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(n, t, 9) for n, t in enumerate(TEXTS * 3)] + [(None, "no id", 9), (3, "one", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    packed = pack_pieces(token_pieces(docs, path, capacity=100), capacity=100).collect()
    check_sequences(packed, 100)
    library, expected = Tokenizer.from_file(path), []
    for doc_id, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 100):
            part = ids[start : start + 100]
            expected.append((doc_id, start // 100, start, len(part), zlib.crc32(part.tobytes())))
    got = [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_ids_of_all_latin_letters_and_odd_signs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), WordTokenizer(path)
    letters = [chr(n) for n in range(0x250)] + list("ΣςİẞǅΩ漢🙂\u0301\u0307\u200b\u200d\u2003\u2028\u3000\ufeff")
    texts = [f"{c} a{c} {c}b A{c}B c{c}{c}'s 1{c}2" for c in letters]
    texts += ["The ƏLİYEV family", "ΟΔΟΣ ΟΔΟΣ. e\u0301 E \u0301", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "x\x1cy z"]
    for text, ids in zip(texts, words.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_column_names_of_any_kind(spark):
    names = ["each", "length", "offset", "lot", "_lot", "n", "number", "size", "row"]
    pieces = spark.createDataFrame([tuple([n, 3 + n % 5, *[n] * 7]) for n in range(50)], ", ".join(f"{c} long" for c in names))
    packed = pack_pieces(pieces, capacity=20)
    assert packed.columns == [c for c in names if c != "offset"] + ["sequence_id", "offset"]
    rows = packed.collect()
    check_sequences(rows, 20)
    assert sorted((r["each"], r["length"], r["row"]) for r in rows) == [(n, 3 + n % 5, n) for n in range(50)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, length long")
    assert pack_pieces(empty).collect() == []
