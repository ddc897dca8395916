"""Reading the five source tables with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope import schemas


class SchemaMismatch(ValueError):
    """A source table lacks a column or holds it with another type."""


# Types a stored column may have and still be read losslessly as the fixed type.
_WIDENING = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
}


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the schema's columns in order, checking presence and type.

    Integer columns stored narrower than the fixed type are widened; any other
    difference stops the run, since a silently re-typed column would change
    the log's text values.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        actual = have[field.name]
        if actual != field.dataType and actual not in _WIDENING.get(field.dataType, ()):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {actual.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        cols.append(col if actual == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class Sources:
    """The five source tables of one run."""

    classes: DataFrame
    orders: DataFrame
    leaves: DataFrame
    entries: DataFrame
    documents: DataFrame


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table stored as ``{root}/{name}.parquet``, conformed."""
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), schemas.SOURCES[name], name)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-redistribute a scan that arrives in fewer splits than the session
    has cores (a table stored as one large row group is read by one task).

    Tables stored as many files or row groups already arrive in at least as
    many splits and are returned unchanged, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_sources(spark: SparkSession, root: str, spread_scans: bool = False) -> Sources:
    """All five source tables under one folder.  With ``spread_scans`` the two
    large ones (readings and documents) are spread over all cores if they
    arrive in too few splits, at the price of a shuffle."""
    entries, documents = read_table(spark, root, "body_entries"), read_table(spark, root, "device_documents")
    if spread_scans:
        entries, documents = spread(entries, ["client_id", "date", "key"]), spread(documents, ["id"])
    return Sources(
        classes=read_table(spark, root, "cohort_classes"),
        orders=read_table(spark, root, "class_orders"),
        leaves=read_table(spark, root, "service_leaves"),
        entries=entries,
        documents=documents,
    )
