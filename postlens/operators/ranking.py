"""Dense 0-based positions in a global sort order, without one-task windows.

A window ``row_number() OVER (ORDER BY ...)`` with no partitioning moves the
whole table into one task.  Instead the table is range-partitioned on the
sort key and sorted within partitions; each row's position inside its
partition comes from ``monotonically_increasing_id`` (which encodes the
partition index in its upper bits and the row's position in the lower 33),
and a tiny table of per-partition row counts supplies each partition's
offset.  The offsets table has one row per partition, so broadcasting it is
always safe.

The order columns must identify rows uniquely.  Range bounds are sampled
from the input, whose order after a shuffle is not fixed, so the tagged
table is written to the shared work folder once: the per-partition
counts and the final positions then read the same partitions, and lost
executors cannot change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import default_parallelism, materialize

_LOW_BITS = (1 << 33) - 1


def dense_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    out_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the row's 0-based position in ascending ``order``."""
    parts = partitions or default_parallelism(df.sparkSession)
    tagged = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(
            out_col,
            F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)),
        )
        .drop("_mid", "_part", "_offset")
    )
