"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Folds of a table by key; fold 0 is kept for measuring.
FOLDS = 5


def held_out(key: Column) -> Column:
    """Whether a row is kept for measuring: CRC-32 of the key as text, modulo
    ``FOLDS``, is 0.  A null key is never held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample_by_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    A row is taken by a hash of its key, so the choice doesn't depend on how
    the table is partitioned, and no text is shuffled to make it.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return rows.where(draw < share[F.col(label)])
