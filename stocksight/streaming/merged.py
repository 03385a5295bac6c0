"""Tables that a stream keeps up to date by adding parts, merged when they are read.

Each micro-batch writes what it adds under its own number, so a batch that is
replayed after a failure replaces its part. Now and then all parts are merged
into a snapshot, and readers take the newest snapshot and the parts after it.
``merge`` must give the same result whether parts are merged at once or in steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Merge = Callable[[DataFrame], DataFrame]

#: Batches after which parts are merged into a snapshot.
SNAPSHOT_BATCHES = 100


def _parts(spark: SparkSession, folder: str, kind: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{folder.rstrip('/')}/{kind}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_merged(spark: SparkSession, folder: str, merge: Merge) -> DataFrame:
    """The table under ``folder`` as the last complete batch left it."""
    parts, snapshots = _parts(spark, folder, "parts"), _parts(spark, folder, "snapshots")
    if parts is None:
        raise FileNotFoundError(f"no batch was written under {folder} yet")
    if snapshots is not None:
        last = snapshots.agg(F.max("batch")).first()[0]
        if last is not None:
            parts = parts.filter(F.col("batch") > last).unionByName(snapshots.filter(F.col("batch") == last))
    return merge(parts.drop("batch"))


def write_part(part: DataFrame, folder: str, batch_id: int, merge: Merge, every: int = SNAPSHOT_BATCHES) -> None:
    """Add the ``part`` of one micro-batch, and a snapshot after each ``every`` batches."""
    folder = folder.rstrip("/")
    part.write.mode("overwrite").parquet(f"{folder}/parts/batch={batch_id}")
    if (batch_id + 1) % every == 0:
        read_merged(part.sparkSession, folder, merge).write.mode("overwrite").parquet(f"{folder}/snapshots/batch={batch_id}")
