"""Exact copies against a plain Python grouping."""

from __future__ import annotations

import hashlib
import re

import pytest

from postlens.llm.exact_dedup import drop_exact_copies, mark_exact_copies

SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        first = min(known) if known else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        ordered = sorted(ids, key=lambda i: (i is None, i or 0))
        out += [(i, first, len(ids), n == 0, digest) for n, i in enumerate(ordered)]
    return sorted(out, key=str)


ROWS = (
    [(i, "a text that very many rows share", "x") for i in range(500, 100, -1)]
    + [(i, f"text {i // 3}", None) for i in range(100)]
    + [(1000, None, None), (1001, "", None), (1002, " ", None), (1003, "\t\r\n ", None)]
    + [(1004, "one two", None), (1005, "one two", None), (1006, "one\x0btwo", None)]
    + [(None, "no id", None), (None, "no id", None), (None, "text 3", None)]
    + [(2000, "same row", None)] * 3
    + [(2001, "long " * 20000, None), (2002, "long  " * 20000, None)]
)


@pytest.mark.parametrize("rows", [ROWS, []])
def test_groups_match(spark, rows):
    marked = mark_exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert len(marked.columns) == len({c.lower() for c in marked.columns})
    got = [tuple(r) for r in marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()]
    assert sorted(got, key=str) == expected(rows)


def test_kept_rows_have_the_input_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r[3] for r in expected(ROWS))


def test_main_path_has_no_python(spark):
    plan = mark_exact_copies(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
