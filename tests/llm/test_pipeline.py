"""The stages one after the other on the smallest tables."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder).cache()
        assert after.columns == docs.columns
        assert 0.5 * kept.count() <= after.count() <= kept.count()
        kept = after
    places = corpus_pipeline.run(spark, folder)
    assert places.select("doc_id").distinct().count() == kept.count()


def test_no_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_what_each_stage_does_with_made_up_documents(spark, tmp_path):
    """Texts, labels and passwords are made up for this test."""
    draw = random.Random(4)
    texts = {n: " ".join(draw.choices([f"{'good' if n < 200 else 'bad'}{w}" for w in range(150)], k=60)) for n in range(400)}
    for n in range(0, 200, 10):
        texts[n] += f" password: k7Vq9xTz2Lm{n}"
    texts[1000] = texts[0].replace(" ", "  ", 1)
    texts[1001] = texts[1].capitalize()
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n < 200)) for n in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, dropped = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, str(tmp_path)).cache()
        dropped[name] = {r["doc_id"] for r in kept.collect()} - {r["doc_id"] for r in after.collect()}
        kept = after
    assert dropped == {"quality": set(range(200, 400)), "exact copies": {1000}, "near copies": {1001}, "secrets": set()}

    places = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/packed").collect()
    packed = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tmp_path}/packed").collect()}
    assert set(packed) == set(range(200))
    assert {n for n, text in packed.items() if text != texts[n]} == set(range(0, 200, 10))
    assert not any("k7Vq9xTz2Lm" in text for text in packed.values())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences = {}
    for r in sorted(places, key=lambda r: (r["sequence_id"], r["offset"])):
        ids = [*library.encode(packed[r["doc_id"]], add_special_tokens=False).ids, 1][r["start"] :][: r["length"]]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
        sequence = sequences.setdefault(r["sequence_id"], [])
        assert len(sequence) == r["offset"]
        sequence += ids
    assert max(map(len, sequences.values())) <= 4096
