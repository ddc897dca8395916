"""Session helpers: the shared folder for checkpoints, run outputs and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set, since executors on other machines read what
    is written there.  Only in local mode, where driver and executors share
    one file system, is a fresh folder chosen when the setting is absent.
    """
    sc = spark.sparkContext
    found = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="cohortscope-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Writes a table once to the shared folder and reads it from there.

    Later steps then neither repeat its work nor depend on the executors that
    did it, and read only the columns they need.  A join with a stored table also
    shuffles both sides, which lets Spark split a side with a very frequent key.
    """
    path = scratch_path(table.sparkSession, purpose)
    table.write.parquet(path, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(path)
