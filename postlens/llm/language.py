"""Language identification in two steps: family first, then language.

A text becomes the relative frequencies of its hashed letter sequences.  A
linear model picks the language family; within the family, one linear
support vector machine for each pair of languages votes.  Close languages
are thus told apart by weights learnt from those languages alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import with_results
from postlens.llm.samples import sample_by_label

#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg"),
}
UNKNOWN = "und"
_WIDTH = 2048


def letter_profile(text: str) -> np.ndarray:
    """Square roots of the shares of all three-byte sequences, hashed.

    The whole text counts; its length doesn't, because the shares are scaled
    to unit length.
    """
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    grams = (data[:-2] * 40503 + data[1:-1] * 9973 + data[2:] * 277) * np.uint32(2654435761)
    counts = np.bincount(grams >> np.uint32(21), minlength=_WIDTH)
    return np.sqrt(counts / max(1, len(grams))).astype(np.float32)


@dataclass
class LanguageModel:
    families: dict[str, list[str]]
    family_names: list[str]
    family_weights: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, profile: np.ndarray) -> tuple[str, float]:
        """The language and a confidence from 0 to 1."""
        scores = self.family_weights @ np.append(profile, np.float32(1))
        family = int(scores.argmax())
        rest = np.delete(scores, family)
        sure = _squash(scores[family] - rest.max()) if len(rest) else 1.0
        languages = self.families[self.family_names[family]]
        votes = dict.fromkeys(languages, 0.0)
        margins = dict.fromkeys(languages, np.inf)
        for (a, b), weights in self.pairs.items():
            if a in votes and b in votes:
                margin = float(weights[:-1] @ profile + weights[-1])
                winner = a if margin > 0 else b
                votes[winner] += 1 + 1e-3 * min(abs(margin), 100)
                margins[winner] = min(margins[winner], abs(margin))
        best = max(languages, key=lambda x: (votes[x], x))
        return best, float(sure * _squash(margins[best]))


def _squash(margin: float) -> float:
    return float(1 / (1 + np.exp(-min(4 * margin, 50.0))))


def _linear_svm(x: np.ndarray, y: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear SVM (squared hinge loss, both classes
    weighing the same) by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * float((x * x).sum(1).max()) + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * slack * y))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def fit_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1000,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel | None:
    """Learn from the labelled rows of ``docs``: about ``per_language`` rows of
    each language, which bounds what reaches the driver.  None without any."""

    @F.pandas_udf("binary")
    def profiles(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_profile(t).tobytes() for t in texts], dtype=object)

    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    sample = sample_by_label(labelled, "id", "lang", per_language)
    rows = sample.select("id", "lang", profiles("text").alias("profile")).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["id"] is None, r["id"]))
    x = np.array([np.frombuffer(r["profile"], np.float32) for r in rows])
    lang = np.array([r["lang"] for r in rows])
    family_of = {code: name for name, codes in families.items() for code in codes}
    family = np.array([family_of.get(code, code) for code in lang])
    names = sorted(set(family))
    members = {name: sorted(set(lang[family == name])) for name in names}
    weights = np.array([_linear_svm(x, np.where(family == n, 1, -1).astype(np.float32)) for n in names])
    model = LanguageModel(members, names, weights)
    for codes in members.values():
        for a, b in combinations(codes, 2):
            both = (lang == a) | (lang == b)
            model.pairs[a, b] = _linear_svm(x[both], np.where(lang[both] == a, 1, -1).astype(np.float32))
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    Texts that are null or hold no letter, and all texts if there is no
    model, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        fitted = shared.value
        out = [
            fitted.predict(letter_profile(t)) if fitted and t and any(map(str.isalpha, t)) else (UNKNOWN, 0.0) for t in texts
        ]
        return pd.DataFrame(out, columns=["lang", "score"])

    packed = docs.select(F.struct("*").alias("row"), predict(F.col(text_col)).alias("found"))
    return packed.select(*with_results("row", docs, {"lang_pred": F.col("found.lang"), "score": F.col("found.score")}))
