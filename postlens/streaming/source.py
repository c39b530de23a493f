"""Posts as a stream, and the plumbing shared by the streaming jobs.

Posts files are read with Structured Streaming's file source in arrival
order.  Jobs run with ``availableNow`` triggers: they process everything
present, in bounded micro-batches, and stop; run again, they resume from
their checkpoint and process only what arrived since.

:class:`BatchLog` gives ``foreachBatch`` jobs exactly-once tables: each
micro-batch writes its outputs and its new state under its own batch id,
overwriting any partial attempt, and then records a commit marker.  A
replayed batch reads the state of the last committed batch before it, so it
produces the same rows again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.sources.tables import read_if_present


def posts_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system Spark reads."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return target.getFileSystem(conf).getFileStatus(target).isDirectory()


def run_to_end(writer, checkpoint: str) -> None:
    """Start a configured ``DataStreamWriter``, process all available input
    and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


class BatchLog:
    """Per-batch outputs and state for ``foreachBatch`` jobs."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _marks(self) -> dict[int, bool]:
        """Committed batch ids, each with whether it wrote snapshots."""
        marks = read_if_present(self.spark, f"{self.base}/_committed/*")
        if marks is None:
            return {}
        return {int(r["batch"]): bool(r["snapshot"]) for r in marks.collect()}

    def _committed(self) -> list[int]:
        return sorted(self._marks())

    def previous(self, batch_id: int) -> int | None:
        """The last committed batch before ``batch_id``."""
        done = [b for b in self._committed() if b < batch_id]
        return done[-1] if done else None

    def last(self) -> int | None:
        done = self._committed()
        return done[-1] if done else None

    def state(self, name: str, batch_id: int | None, schema: str) -> DataFrame:
        """State table ``name`` as of committed batch ``batch_id``."""
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.base}/state/{name}/batch-{batch_id:012d}")

    def write_state(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.base}/state/{name}/batch-{batch_id:012d}")

    def write_output(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.base}/out/{name}/batch-{batch_id:012d}")

    def commit(self, batch_id: int, snapshot: bool = False) -> None:
        self.spark.createDataFrame(
            [(batch_id, snapshot)], "batch long, snapshot boolean"
        ).write.mode("overwrite").parquet(f"{self.base}/_committed/batch-{batch_id:012d}")

    # -- state kept as deltas plus periodic snapshots ---------------------

    def write_delta(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Record only this batch's change to state ``name``."""
        df.write.mode("overwrite").parquet(f"{self.base}/state/{name}/delta-{batch_id:012d}")

    def write_snapshot(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Record the whole state ``name`` as of ``batch_id`` (compaction)."""
        df.write.mode("overwrite").parquet(f"{self.base}/state/{name}/snapshot-{batch_id:012d}")

    def merged(
        self, name: str, as_of: int | None, schema: str, combine, restrict=None
    ) -> DataFrame:
        """State ``name`` as of committed batch ``as_of``: the newest
        snapshot at or before it plus the deltas after that snapshot,
        combined by ``combine`` (a sum per key, or a distinct).  ``restrict``
        filters the stored rows before they are combined, for a caller
        that needs only some keys.

        Each batch writes only its delta, so per-batch writes grow with the
        batch, not with the state; a snapshot every few batches bounds how
        many deltas a read touches.
        """
        if as_of is None:
            return self.spark.createDataFrame([], schema)
        marks = {b: snap for b, snap in self._marks().items() if b <= as_of}
        snaps = [b for b, snap in marks.items() if snap]
        base = max(snaps) if snaps else None
        paths = [] if base is None else [f"{self.base}/state/{name}/snapshot-{base:012d}"]
        paths += [
            f"{self.base}/state/{name}/delta-{b:012d}"
            for b in sorted(marks)
            if base is None or b > base
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths)
        return combine(restrict(rows) if restrict is not None else rows)

    def outputs(self, name: str, schema: str) -> DataFrame:
        """All committed rows of output ``name``."""
        done = self._committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.base}/out/{name}/batch-{b:012d}" for b in done]
        return self.spark.read.schema(schema).parquet(*paths)


def latest_per_key(updates: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Keep the newest row of every key from an append-only update log.

    A partial aggregation (``max_by``), so a hot key is combined map-side.
    """
    values = [c for c in updates.columns if c not in key and c != order_col]
    latest = updates.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col(order_col)).alias("_v")
    )
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])
