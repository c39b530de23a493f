"""Encoding in parts against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from postlens.llm.bpe import decode_ids, encode_texts, join_all, load_byte_bpe

ALPHABETS = ["ab", "a b", "the and ing'st re ", " \n\t a", "'rs lve!?", "12 3a", "é漢🙂 x", "aaaaaaaaab ", "<|endoftext|> "]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_joined_parts_equal_the_whole(path):
    bpe, draw = load_byte_bpe(path), random.Random(1)

    def encode(text):
        return np.array(bpe.encode(text, allowed_special="all"), np.int32)

    def size(ids):
        return np.array([len(b) for b in bpe.decode_tokens_bytes(ids.tolist())], np.int64)

    for n in range(3000):
        text = "".join(draw.choice(ALPHABETS[n % len(ALPHABETS)]) for _ in range(draw.randint(2, 600)))
        if n % 5 == 0:
            text = text.replace("a", "<|endoftext|>", 3)
        step = draw.randint(1, len(text))
        parts = [text[i : i + step] for i in range(0, len(text), step)]
        joined = join_all([(p.encode(), encode(p)) for p in parts], encode, size)
        assert joined.tolist() == encode(text).tolist(), repr(text)


def test_documents(spark, path):
    texts = [None, "", " ", "a  b\n\n c", "it's <|endoftext|> here", "漢字🙂é" * 50, "word and more, " * 400, "x" * 5000]
    rows = [(n, t, "x") for n, t in enumerate(texts * 2)] + [(None, "no id " * 300, None), (6, texts[6], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS string").repartition(3)
    decoded = decode_ids(encode_texts(docs, path, long_text=300), path)
    assert decoded.columns == ["doc_id", "ids", "decoded"]
    got = sorted(((r[0], list(r[1]), r[2]) for r in decoded.collect()), key=str)
    library = Tokenizer.from_file(path)
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows]
    assert got == sorted(expected, key=str)


def test_column_names_of_any_kind(spark, path):
    docs = spark.createDataFrame([(1, "a b", 2, 3), (2, "c " * 400, 4, 5)], "_ long, text string, none int, key int")
    got = encode_texts(docs, path, long_text=300)
    assert got.columns == ["_", "none", "key", "ids"]
    assert sorted(r[:3] for r in got.collect()) == [(1, 2, 3), (2, 4, 5)]
    assert encode_texts(docs.select("text"), path, long_text=300).count() == 2


def test_no_documents(spark, path):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
