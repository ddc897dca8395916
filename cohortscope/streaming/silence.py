"""Stretches without readings while classes run, kept correct as readings stream in.

Each micro-batch lands the days on which clients measured, a small part of the
readings, under its batch id.  Alerts are worked out from all landed days when
they are read.  So an alert shows while its stretch still lasts, and late
readings shorten, split or withdraw it, in whatever order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortscope.operators.attendance import silent_stretches
from cohortscope.operators.readings import clean_readings
from cohortscope.streaming.sinks import ensure_folder, read_batches, write_batch

# Rows without a client hold the latest day of any reading in their batch.
DAYS_SCHEMA = T.StructType([T.StructField("client_id", T.LongType()), T.StructField("date", T.DateType())])


def _land_days(batch: DataFrame, out: str, batch_id: int) -> None:
    measured = clean_readings(batch).select("client_id", "date").distinct()
    latest = batch.agg(F.max("date").alias("date")).select(F.lit(None).cast("long").alias("client_id"), "date")
    write_batch(measured.unionByName(latest), out, batch_id)


def start_measured_days(
    entries_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; a stopped one goes on from its checkpoint."""
    ensure_folder(entries_stream.sparkSession, out, DAYS_SCHEMA)
    writer = entries_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: _land_days(df, out, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def silence_alerts(spark: SparkSession, out: str, classes: DataFrame, orders: DataFrame, min_days: int = 7) -> DataFrame:
    """The alerts after the readings that have arrived so far."""
    landed = read_batches(spark, out, DAYS_SCHEMA)
    last_day = landed.where("client_id is null").agg(F.max("date")).first()[0]
    return silent_stretches(classes, orders, landed.where("client_id is not null"), last_day, min_days)
