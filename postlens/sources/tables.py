"""Result tables: write a set of tables so that they are replaced together.

A job's tables are written into a new run folder, one Parquet folder per
table.  Only after every table is complete is a commit marker for the run
written.  Readers resolve a table through the newest committed run, so a
job stopped half-way leaves the previous set in force and never a mix of
old and new tables.  Old run folders are left in place for the operator's
retention policy; nothing here deletes data.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_RUNS = "runs"


def _new_run_id() -> str:
    # Sortable by time; the random tail keeps concurrent runs apart.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet files at ``path``, or None if there are none yet.

    Any other failure to read is an error.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class TableSet:
    """A folder of result tables that are replaced together."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.base = base_path.rstrip("/")

    def write(self, tables: Mapping[str, DataFrame]) -> str:
        """Write every table of ``tables`` and commit them as one run."""
        run_id = _new_run_id()
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.base}/{_RUNS}/{run_id}/{name}")
        marker = self.spark.createDataFrame(
            [(run_id, sorted(tables))], "run_id string, tables array<string>"
        )
        marker.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.base}/{_COMMITS}/{run_id}"
        )
        return run_id

    def latest_run(self) -> str | None:
        commits = read_if_present(self.spark, f"{self.base}/{_COMMITS}/*")
        if commits is None:
            return None
        row = commits.agg(F.max("run_id").alias("run_id")).first()
        return row["run_id"] if row else None

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        """Read ``name`` from run ``run_id``, by default the newest committed
        run.  A job reads back its own run, so a concurrent writer of the
        same folder cannot swap its results."""
        run_id = run_id or self.latest_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed tables under {self.base}")
        return self.spark.read.parquet(f"{self.base}/{_RUNS}/{run_id}/{name}")

