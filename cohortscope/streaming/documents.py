"""Device document fields as documents stream in, unreadable ones set aside.

Flattening is per document, so each micro-batch is flattened on its own:
fields of JSON objects land in ``{out}/fields``, documents that are not a
JSON object in ``{out}/quarantine`` (with their raw text, for inspection).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortscope.operators.documents import explode_fields
from cohortscope.streaming.sinks import ensure_folder, read_batches, write_batch

FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("document_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("document_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)


def _flatten_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    docs = batch.select(F.col("id").alias("document_id"), "provider", "data", F.col("data").alias("_raw")).persist()
    try:
        flat = explode_fields(docs)
        write_batch(flat.filter(~F.col("bad_json")).select("document_id", "key", "value"), f"{out}/fields", batch_id)
        write_batch(
            flat.filter(F.col("bad_json")).select("document_id", "provider", F.col("_raw").alias("data")),
            f"{out}/quarantine",
            batch_id,
        )
    finally:
        docs.unpersist()


def start_document_flatten(
    documents_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    spark = documents_stream.sparkSession
    ensure_folder(spark, f"{out}/fields", FIELDS_SCHEMA)
    ensure_folder(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    writer = documents_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: _flatten_batch(df, out, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flattened_view(spark: SparkSession, out: str) -> DataFrame:
    """Fields of every document so far, plus one flagged row per quarantined
    document (null key and value)."""
    fields = read_batches(spark, f"{out}/fields", FIELDS_SCHEMA).select(
        "document_id", "key", "value", F.lit(False).alias("bad_json")
    )
    bad = read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).select(
        "document_id",
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"),
        F.lit(True).alias("bad_json"),
    )
    return fields.unionByName(bad)
