"""Credentials left in texts: fixed patterns and hard-to-guess values.

Three patterns find assignments, access keys and long hexadecimal strings.
On top of them, values that stand where a credential would (``passphrase is
...``, ``pwd: ...``) are priced by the cheapest way to guess them: a dynamic
programme cuts the value into common words, dates, repeats, keyboard walks
and spans that need brute force, and the sum of their costs decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import with_results

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Words that announce a credential, then a separator, then its value.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key)"""
    r"""["']?[ \t]{0,8}(?::=|=>|[:=]|\bis\b)[ \t]{0,8}["'`]?([^\s"'`]{6,})""",
    re.I | re.A,
)

#: Frequent parts of passwords, most frequent first; the rank is the number of guesses.
#: ``frequent_words`` adds the words of the texts themselves.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "login", "master", "dragon", "monkey", "sunshine",
    "princess", "football", "baseball", "shadow", "secret", "superman", "batman", "trustno", "hello",
    "freedom", "whatever", "starwars", "changeme", "default", "guest", "test", "user", "root", "example",
    "summer", "winter", "spring", "autumn", "love", "money", "flower", "the", "and", "for", "with",
)
_RANKS = {w: n for n, w in enumerate(COMMON_WORDS, 1)}
#: Most words that are counted as frequent, their letters at most, and the
#: texts that each must occur in.  At most 5 MB reach every worker.
WORDS, _LETTERS, _TEXTS = 50_000, 24, 10
_WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|\d{1,2}[-/.]\d{1,2}[-/.]\d{2,4}")
_LEET = str.maketrans("@4310$57", "aaelosst")
_JOINTS = frozenset("-/.,;:!?)")
_REPEAT = re.compile(r"(.)\1\1+", re.S)
_PARAMETER_END = re.compile("[&#]")
#: Signs at which code goes on after a value.
_CODE = re.compile(r"[(),;<>\[\]{}&#]")


def frequent_words(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """Ranks of the words that occur in most texts, and of ``COMMON_WORDS``.

    What stands in a credential's place doesn't count, so that a password isn't
    taken for a word because many texts repeat it.
    """
    rest = F.regexp_replace(F.col(text_col), f"(?i){_CONTEXT.pattern}", " ")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(rest), r"[^\p{L}]+"))).alias("word"))
    counts = words.where(F.length("word").between(3, _LETTERS)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    most = counts.where(F.col("n") >= _TEXTS).orderBy(F.desc("n"), "word").limit(WORDS)
    # Gathered in one row, the words are cut to the limit before they are sent.
    ranked = most.agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "word"))).alias("words")).first()
    return {w["word"]: n for n, w in enumerate(ranked["words"], 1)} | _RANKS


def guess_cost(value: str, ranks: Mapping[str, int] = _RANKS, enough: float = math.inf) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation needs.

    A brute-force character costs a factor of ten, and each further segment
    another factor of two for the choice of where to cut.  A sign that joins
    or ends words in prose costs only that factor after a word.  Once the cost
    is sure to reach ``enough``, some number from there up is returned.
    """
    plain = value.lower()
    unmasked = plain.translate(_LEET)
    cut = math.log10(2)
    size = len(value)
    best = [0.0] + [math.inf] * size
    repeats = (m.span() for m in _REPEAT.finditer(value))
    first, last = next(repeats, (size, size))
    i = 0
    while True:
        if i > last:
            first, last = next(repeats, (size, size))
        # Repeats that end here.  Those from elsewhere in the run cost more,
        # since two repeats are never cheaper than one.
        if i - first >= 3:
            starts = {*range(first, min(first + _LETTERS, i - 3) + 1), *range(max(first, i - 8), i - 2)}
            best[i] = min(best[i], *(best[k] + (cut if k else 0) + 1 + math.log10(i - k) for k in starts))
        if i == size:
            return best[i]
        # For the same reason, the middle of a long run is left out.
        if i == first + 2 * _LETTERS and last - i > 2 * _LETTERS:
            i = last - 2 * _LETTERS
            continue
        if i % 32 == 0 and i <= first and min(best[max(0, i - 32) : i + 1]) >= enough:
            return enough
        here = best[i] + (cut if i else 0)
        best[i + 1] = min(best[i + 1], best[i] + 1)
        for n in range(3, min(_LETTERS, size - i) + 1):
            if rank := ranks.get(unmasked[i : i + n]):
                changed = (value[i : i + n] != plain[i : i + n]) + (plain[i : i + n] != unmasked[i : i + n])
                price = here + math.log10(rank + 1) + changed
                best[i + n] = min(best[i + n], price)
                if value[i + n : i + n + 1] in _JOINTS:
                    best[i + n + 1] = min(best[i + n + 1], price + cut)
        if date := _DATE.match(value, i):
            best[date.end()] = min(best[date.end()], here + math.log10(365 * 120))
        for row in _WALKS:
            for keys in (row, row[::-1]):
                at, n = keys.find(plain[i]), 0
                while at >= 0 and i + n < size and at + n < len(keys) and plain[i + n] == keys[at + n]:
                    n += 1
                    if n >= 3:
                        best[i + n] = min(best[i + n], here + math.log10(len(row) * 2 * n))
        i += 1


def secret_spans(text: str, min_cost: float, ranks: Mapping[str, int] = _RANKS) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), by start, then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = list(found)
    for m in _CONTEXT.finditer(text):
        start, end = m.span(1)
        if text[m.start() - 1 : m.start()] in ("?", "&"):
            # The value of a web address ends where the next one begins.
            end = start + len(_PARAMETER_END.split(text[start:end], maxsplit=1)[0])
        if any(s <= start and end <= e for _, s, e in known):
            continue
        # A pattern may end at the first unusual sign; the value goes on, at
        # most up to a sign that belongs to code.  What follows is priced.
        begun = max((e for _, s, e in known if s <= start < e), default=start)
        goes_on = begun > start and any(map(str.isalnum, _CODE.split(text[begun:end], maxsplit=1)[0]))
        if goes_on or guess_cost(text[begun:end], ranks, min_cost) >= min_cost:
            found.append(("guess", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(docs: DataFrame, text_col: str = "text", min_cost: float = 8.0) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end) for every row of ``docs``.

    Offsets count code points and the end is exclusive.  ``min_cost`` is the
    decimal logarithm of the guesses from which a value in a credential's
    place counts as one.  Words are priced by how many texts they occur in.
    Null and empty texts have no spans.
    """
    ranks = frequent_words(docs, text_col)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t or "", min_cost, ranks)] for t in texts],
            dtype=object,
        )

    packed = docs.select(F.struct("*").alias("row"), spans(F.col(text_col)).alias("found"))
    return packed.select(*with_results("row", docs, {"spans": F.col("found")}))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]", min_cost: float = 8.0) -> DataFrame:
    """``docs`` with every span found replaced by ``mask``; rows all stay.

    Overlapping spans are replaced as one.  Null texts stay null.
    """
    ranks = frequent_words(docs, text_col)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if not text:
                return text
            parts, at = [], 0
            for _, start, end in secret_spans(text, min_cost, ranks):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return "".join([*parts, text[at:]])

        return pd.Series([one(t) for t in texts], dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col)))
