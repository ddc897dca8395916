"""Latest reading per client, key and day, maintained as readings stream in.

The ranking of the batch job (latest ``created_at``, then ``updated_at`` with
null as latest, then larger document, device and value) is a total order, so
"latest so far" is a running maximum.  A streaming aggregation keeps, per
(client, key, date), the maximum of that order packed into one struct in the
checkpointed state store; each micro-batch emits only the groups it changed
(update mode) and the sink lands them under their batch id.  A group's
current row is its row from the highest batch, so a newer reading replaces
the day's row and an older late one changes nothing.

Late rows of any age must still count, so the state keeps one small struct
per (client, key, day) ever seen; for large histories run it with the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``), which keeps
state on local disk and checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortscope.operators.readings import clean_readings
from cohortscope.streaming.sinks import BATCH, ensure_folder, read_batches, write_batch

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("source", T.IntegerType()),
        T.StructField("by_measurements", T.LongType()),
    ]
)


def _ranked_struct():
    return F.struct(
        F.col("created_at").isNull().alias("c_null"),
        F.col("created_at").alias("c"),
        F.col("updated_at").isNull().alias("u_null"),
        F.col("updated_at").alias("u"),
        F.col("by_measurements").alias("by_measurements"),
        F.col("source").alias("source"),
        F.col("value").alias("value"),
    )


def start_client_daily_latest(
    entries_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; ``out`` receives the changed groups of each batch."""
    spark = entries_stream.sparkSession
    ensure_folder(spark, out, LATEST_SCHEMA)
    best = (
        clean_readings(entries_stream)
        .groupBy("client_id", "key", "date")
        .agg(F.max(_ranked_struct()).alias("best"))
        .select(
            "client_id",
            "date",
            "key",
            F.col("best.value").alias("value"),
            F.col("best.source").alias("source"),
            F.col("best.by_measurements").alias("by_measurements"),
        )
    )
    writer = (
        best.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def client_daily_latest_view(spark: SparkSession, out: str) -> DataFrame:
    """Current latest reading per client, key and day."""
    landed = read_batches(spark, out, LATEST_SCHEMA)
    w = Window.partitionBy("client_id", "key", "date").orderBy(F.col(BATCH).desc())
    return (
        landed.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*[f.name for f in LATEST_SCHEMA.fields])
    )
