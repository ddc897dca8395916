"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope import schemas

BATCH = "batch_id"


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A source table read as a stream with its fixed schema: ``{name}.parquet``
    in ``folder``, whether one file or a folder of part files, or with ``glob``
    the files in ``folder`` whose names match it.  New files are picked up as
    they arrive, in any order."""
    reader = spark.readStream.schema(schemas.SOURCES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # written as a pattern, since a stream takes a plain path for a folder only
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols=()) -> None:
    """Write one micro-batch as partition ``batch_id=N`` (and any further
    partition columns) with dynamic overwrite: a batch replayed after a
    failure replaces its own earlier output, so every batch lands once."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *partition_cols)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All landed micro-batches of a sink (with their ``batch_id``)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    return spark.read.schema(full).parquet(path)


def ensure_folder(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty sink folder so it can be read before any batch lands."""
    spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("long")).write.mode("ignore").partitionBy(
        BATCH
    ).parquet(path)
