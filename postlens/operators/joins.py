"""Join helpers that keep broadcasts bounded and hot keys spread out.

* :func:`bounded_broadcast` broadcasts a side only after counting its rows
  against a limit; above the limit it leaves the choice to Catalyst and AQE.
* :func:`join_split_hot_keys` joins a large table to a per-key table when a
  few keys may hold a large share of the large table's rows (one account can
  hold a third of all posts).  Keys whose known row count exceeds a
  threshold are split into parts, so that no partition can receive more than
  about the threshold from one key.  The large table is read and shuffled once.
  The list of split keys has at most ``total / threshold`` rows, so its
  broadcast has a proven size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast without further checks.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    Costs one count of ``df``; meant for sides whose size is bounded by a
    parameter (a vocabulary cap, k centres) but which are still checked.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_split_hot_keys(
    big: DataFrame,
    keyed: DataFrame,
    key: str,
    weight_col: str,
    partitions: int,
    min_hot_rows: int = 10_000,
    how: str = "inner",
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Join ``big`` to ``keyed`` on ``key``, splitting hot keys.

    ``keyed`` has one row per key and ``weight_col`` bounds how many rows of
    ``big`` carry that key.  ``how`` is ``"inner"`` or ``"left"``; a left
    join keeps rows of ``big`` without a match, with nulls for the columns
    of ``keyed``.  Rows of a split key are spread by the columns ``spread_by``,
    by default all others of ``big``.  The result has the columns of ``keyed`` (key first)
    followed by those of ``big`` without the key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    total = keyed.agg(F.sum(weight_col).alias("t")).first()["t"] or 0
    threshold = max(min_hot_rows, int(total // max(1, 2 * partitions)))
    big_cols = [c for c in big.columns if c != key]
    out_cols = [key] + [c for c in keyed.columns if c != key] + big_cols

    parts = F.ceil(F.col(weight_col) / threshold).cast("int")
    # At most total / threshold <= 2 * partitions rows: a proven bound.
    hot = keyed.filter(F.col(weight_col) > threshold).select(key, parts.alias("_parts"))
    # Rows without a key match nothing; a left join keeps them, so they spread too.
    without_key = F.when(F.col(key).isNull(), F.lit(partitions))
    part = F.pmod(F.xxhash64(*(spread_by or big_cols)), F.coalesce("_parts", without_key, F.lit(1)))
    spread = big.join(F.broadcast(hot), key, "left").withColumn("_part", part.cast("int"))
    repeated = keyed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return spread.join(repeated, [key, "_part"], how).select(out_cols)
