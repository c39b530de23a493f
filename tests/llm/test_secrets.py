"""Guess costs against a plain search, and values in a credential's place.

All credentials below are made up for these tests.
"""

from __future__ import annotations

import math
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import secrets
from postlens.llm.secrets import find_secrets, guess_cost, secret_spans

RANKS = {"abc": 5, "aaaa": 1, "pass": 3, "bbb": 2}


def plain_cost(value, ranks):
    """Every segment between every two places."""
    cut, best = math.log10(2), [0.0]
    plain, unmasked = value.lower(), value.lower().translate(secrets._LEET)
    walks = [keys for row in secrets._WALKS for keys in (row, row[::-1])]
    for end in range(1, len(value) + 1):
        options = [best[end - 1] + 1]
        for start in range(end):
            here, part = best[start] + (cut if start else 0), value[start:end]
            for length, more in ((end - start, 0), (end - start - 1, cut)):
                word = unmasked[start : start + length]
                if word in ranks and 3 <= length <= 24 and (not more or value[end - 1] in "-/.,;:!?)"):
                    changed = (value[start : start + length] != plain[start : start + length]) + (plain[start : start + length] != word)
                    options.append(here + math.log10(ranks[word] + 1) + changed + more)
            if (date := secrets._DATE.match(value, start)) and date.end() == end:
                options.append(here + math.log10(365 * 120))
            if len(part) >= 3 and len(set(part)) == 1:
                options.append(here + 1 + math.log10(len(part)))
            if len(part) >= 3:
                options += [here + math.log10(len(keys) * 2 * len(part)) for keys in walks if part.lower() in keys]
        best.append(min(options))
    return best[-1]


PARTS = st.sampled_from(["a", "b", "A", "4", "c", "pass", "P@ss", "abc", "-", "2024", "2024-12-31", "qwe", "543", "x"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(PARTS, st.sampled_from([1, 1, 1, 2, 5, 30, 130])), max_size=5))
def test_costs(parts):
    value = "".join(p * n for p, n in parts)[:400]
    want = plain_cost(value, RANKS)
    assert guess_cost(value, RANKS) == pytest.approx(want)
    for enough in (2, 8):
        assert (guess_cost(value, RANKS, enough) >= enough) == (want >= enough or want == pytest.approx(enough))


@pytest.mark.parametrize("value", ["-" * 1_000_000, "Zq7$" * 250_000, "ab" * 500_000])
def test_very_long_values(value):
    start = time.process_time()
    secret_spans(f"password is {value} end", 8)
    assert time.process_time() - start < 1


@pytest.mark.parametrize(
    "text",
    [
        "password = settings(SECRET)",
        "token = get_token(user, 3)",
        "see https://a.test/x?token=abcdef12&page=2&lang=en#top",
        "https://a.test/x?a=1&token=abc&page=20240101&lang=kqzvxwplmrtb",
    ],
)
def test_code_and_addresses_around_values(text):
    assert [kind for kind, *_ in secret_spans(text, 8)] in ([], ["assign"])


def test_copied_passwords_are_no_words(spark):
    texts = ["the passphrase is kqzvxwplmrtb"] * 12 + ["the secret is communication"] + ["good communication"] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.spans] for r in find_secrets(docs).collect()}
    assert all(found[n] == ["kqzvxwplmrtb"] for n in range(12))
    assert all(found[n] == [] for n in range(12, 25))
