"""Text quality learnt from good examples and unlabelled web text.

Only texts known to be good are trusted as labels; everything else is
unlabelled.  The risk of calling an unlabelled text bad is corrected by the
good texts hidden among them, whose share (the class prior) is estimated, and
is never let below zero, so that the model can't profit from calling the
trusted examples bad (non-negative unbiased risk).
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from postlens.llm.columns import with_results
from postlens.llm.samples import sample_by_label

#: ASCII characters counted together; each class is one feature.
_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\r\n", b".,;:'\"-()",
    b"!?", b"|<>[]{}\\/_=+`~^", b"#$%&*@",
)


def text_shape(text: str) -> list[float]:
    """Features of a whole text: shares of kinds of characters, words made of
    signs, repeated words, and the lengths of words and of the text."""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words = text.split()
    n = len(words)
    shares = [counts[list(c)].sum() / size for c in _CLASSES]
    repeats = sum(map(eq, words, words[1:])) / max(1, n - 1)
    fresh = len(set(words)) / n**0.9 if n else 0.0
    signs = sum(not any(map(str.isalnum, w)) for w in words) / max(1, n)
    return [*shares, counts[128:].sum() / size, signs, repeats, min(fresh, 1.5), min(size / max(1, n), 40) / 10, np.log1p(n) / 5]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, shapes: np.ndarray) -> np.ndarray:
        """Probability that each row of features belongs to a good text."""
        x = np.clip((shapes - self.mean) / self.scale, -8, 8)
        return _sigmoid(x @ self.weights[:-1] + self.weights[-1])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_positive_unlabelled(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03, penalty: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative risk of a logistic model by Adam steps.

    The loss is the probability given to the wrong side.  It is bounded, so
    the estimated risk on bad texts, a difference of two means, stays steady.
    Where that estimate falls below zero, the step goes the other way for
    that part, which undoes the overfit.
    """
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))]) for x in (good, unlabelled))
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sp, su = _sigmoid(p @ w), _sigmoid(u @ w)
        toward_p, toward_u = (x.T @ (s * (1 - s)) / len(x) for x, s in ((p, sp), (u, su)))
        as_bad = su.mean() - prior * sp.mean()
        bad_slope = toward_u - prior * toward_p
        slope = bad_slope - prior * toward_p if as_bad >= 0 else -bad_slope
        slope = slope + penalty * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w, prior)


@F.pandas_udf(ArrayType(DoubleType()))
def _shapes(texts: pd.Series) -> pd.Series:
    return pd.Series([text_shape(t or "") for t in texts])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    prior: float | None = None,
    sample: int = 8000,
) -> QualityModel | None:
    """Fit on about ``sample`` good texts and as many unlabelled ones.

    ``labels`` marks good texts with 1.  Without a given ``prior``, the share
    of ones among the labels estimates it.  None if no text is marked good.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("mark")).where("mark is not null")
    marks = marks.groupBy("id").agg(F.min("mark").alias("mark"))
    if prior is None:
        prior = marks.agg(F.avg((F.col("mark") == 1).cast("double"))).first()[0] or 0.0
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = sample_by_label(marks.where("mark = 1"), "id", "mark", sample)
    good = texts.join(F.broadcast(chosen), "id").select(_shapes("text").alias("shape")).collect()
    web = sample_by_label(texts.withColumn("any", F.lit(1)), "id", "any", sample)
    unlabelled = web.select(_shapes("text").alias("shape")).collect()
    if not good or not unlabelled:
        return None
    return fit_positive_unlabelled(*(np.array(sorted(r[0] for r in x)) for x in (good, unlabelled)), min(prior, 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely each text is good.

    Null texts count as empty; without a model every score is 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts) or shared.value is None:
            return pd.Series(np.ones(len(texts)))
        return pd.Series(shared.value.score(np.array([text_shape(t or "") for t in texts])))

    packed = docs.select(F.struct("*").alias("row"), score(F.col(text_col)).alias("found"))
    return packed.select(*with_results("row", docs, {"score": F.col("found")}))
