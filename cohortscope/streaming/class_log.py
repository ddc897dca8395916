"""The class log (and the recovered rows) kept current while readings and
documents stream in; classes, orders and leave are fixed tables.

Both streams are read by one query (a union of the two file sources under a
common envelope), so their micro-batches are processed in one order.  Each
micro-batch

1. lands its readings and documents by month (partitions ``batch_id=N/month=M``,
   replaced on replay, so every row lands once);
2. finds the due classes it touches: an enrolled client with a new row dated
   inside the class's reading window (from seven days before the start to the
   end of the leave extension);
3. recomputes those classes with the batch job over what has landed for the
   months of their windows, and replaces their partitions (``class_id=...``) of
   the log, reject and recovered tables, each with one write.

A better baseline or day reading, a changed score, or a document that a new
reading now links (withdrawing its recovered rows) are therefore all
reflected after the batch that brings them; late rows for long-finished
classes are handled the same way.  The final tables equal the batch job over
the whole inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortscope import schemas
from cohortscope.operators import cohorts
from cohortscope.plans.pipeline import ClassLogRun
from cohortscope.schemas import LOG_COLUMNS, LOG_SCHEMA, REJECT_SCHEMA
from cohortscope.sources.tables import Sources
from cohortscope.streaming.sinks import BATCH, ensure_folder, read_batches, write_batch

MONTH = "month"

RECOVERED_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True, f.metadata) for f in LOG_SCHEMA.fields]
    + [T.StructField("bad_json", T.BooleanType())]
)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def envelope(entries_stream: DataFrame, documents_stream: DataFrame) -> DataFrame:
    """One stream of both sources: ``kind`` and a struct of each."""
    entry_t = _nullable(schemas.ENTRIES)
    doc_t = _nullable(schemas.DOCUMENTS)
    e = entries_stream.select(
        F.lit("entry").alias("kind"),
        F.struct(*[F.col(c) for c in entry_t.fieldNames()]).cast(entry_t).alias("entry"),
        F.lit(None).cast(doc_t).alias("doc"),
    )
    d = documents_stream.select(
        F.lit("doc").alias("kind"),
        F.lit(None).cast(entry_t).alias("entry"),
        F.struct(*[F.col(c) for c in doc_t.fieldNames()]).cast(doc_t).alias("doc"),
    )
    return e.unionByName(d)


class IncrementalClassLog:
    """Maintains ``{out}/log``, ``{out}/rejects`` and ``{out}/recovered``
    (each partitioned by ``class_id``) for classes ending from ``from_date``
    to ``until_date``."""

    def __init__(self, spark: SparkSession, classes, orders, leaves, out: str, from_date, until_date=None,
                 products=("log", "rejects", "recovered")):
        self.spark = spark
        self.classes, self.orders, self.leaves = classes, orders, leaves
        self.out = out.rstrip("/")
        self.lo, self.hi = cohorts.date_range(from_date, until_date)
        self.products = products
        self.entries_path = f"{self.out}/landed/entries"
        self.documents_path = f"{self.out}/landed/documents"

    # -- landed inputs ----------------------------------------------------
    def land(self, rows: DataFrame, path: str, batch_id: int) -> None:
        write_batch(rows.withColumn(MONTH, F.trunc("date", "month")), path, batch_id, (MONTH,))

    def landed(self, first_day: dt.date, end_day: dt.date) -> Sources:
        """Everything landed so far that is dated in [first_day, end_day), read
        from the folders of these months only."""

        def within(path: str, schema: T.StructType) -> DataFrame:
            rows = read_batches(self.spark, path, T.StructType([*schema, T.StructField(MONTH, T.DateType())]))
            months = (F.col(MONTH) >= F.lit(first_day.replace(day=1))) & (F.col(MONTH) < F.lit(end_day))
            dates = (F.col("date") >= F.lit(first_day)) & (F.col("date") < F.lit(end_day))
            return rows.filter(months & dates).drop(BATCH, MONTH)

        entries, documents = within(self.entries_path, schemas.ENTRIES), within(self.documents_path, schemas.DOCUMENTS)
        return Sources(self.classes, self.orders, self.leaves, entries, documents)

    def _windows(self) -> DataFrame:
        due = cohorts.finished_cohorts(self.classes, self.lo, self.hi)
        enr = cohorts.with_extension(cohorts.class_enrolments(due, self.orders), cohorts.leave_extension(self.leaves))
        return enr.select(
            "class_id",
            "client_id",
            F.date_sub("started_at", cohorts.BASELINE_BEFORE).alias("_lo"),
            F.greatest(
                F.date_add("started_at", cohorts.BASELINE_AFTER),
                F.date_add("finished_at", F.greatest("extension_days", F.lit(0))),
            ).alias("_hi"),
        )

    # -- one micro-batch --------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Not cached: a cached batch takes many times the memory of its files, and
        # what is needed after landing can be read from the landed columns.
        self.land(batch.filter(F.col("kind") == "entry").select("entry.*"), self.entries_path, batch_id)
        self.land(batch.filter(F.col("kind") == "doc").select("doc.*"), self.documents_path, batch_id)

        def landed_now(path: str, schema: T.StructType, client: str) -> DataFrame:
            rows = read_batches(self.spark, path, schema).filter(F.col(BATCH) == batch_id)
            return rows.select(F.col(client).alias("client_id"), "date")

        touched = (
            landed_now(self.entries_path, schemas.ENTRIES, "client_id")
            .unionByName(landed_now(self.documents_path, schemas.DOCUMENTS, "member_id"))
            .distinct()
        )
        d = F.col("date")
        windows = self._windows()
        affected = (
            windows.join(touched, "client_id")
            .filter((d >= F.col("_lo")) & (d < F.col("_hi")))
            .select("class_id")
            .distinct()
            .checkpoint(eager=True)
        )
        span = windows.join(affected, "class_id", "left_semi").agg(F.min("_lo"), F.max("_hi")).first()
        if span[0] is not None:
            self.recompute(affected, *span)

    def recompute(self, affected: DataFrame, first_day: dt.date, end_day: dt.date) -> None:
        """Replace the output partitions of the given classes, whose windows lie
        in [first_day, end_day)."""
        landed = self.landed(first_day, end_day)
        classes = self.classes.join(affected.withColumnRenamed("class_id", "id"), "id", "left_semi")
        run = ClassLogRun(Sources(classes, landed.orders, landed.leaves, landed.entries, landed.documents), self.lo, self.hi)
        if "log" in self.products or "rejects" in self.products:
            run.checkpoint_candidates()
        outputs = {"log": run.log_rows, "rejects": run.rejected, "recovered": run.recovered}
        for name in self.products:
            self._replace_classes(outputs[name].checkpoint(eager=True), f"{self.out}/{name}", affected)

    def _replace_classes(self, rows: DataFrame, path: str, affected: DataFrame) -> None:
        # A partition is only overwritten by rows: one without values, which no
        # reader sees, stands in for the result of a class that has none.
        emptied = affected.join(rows.select("class_id").distinct(), "class_id", "left_anti")
        (
            rows.unionByName(emptied, allowMissingColumns=True)
            .repartition("class_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("class_id")
            .parquet(path)
        )

    # -- running and reading ------------------------------------------------
    def start(self, entries_stream: DataFrame, documents_stream: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        ensure_folder(self.spark, self.entries_path, schemas.ENTRIES)
        ensure_folder(self.spark, self.documents_path, schemas.DOCUMENTS)
        for name, schema in (("log", LOG_SCHEMA), ("rejects", REJECT_SCHEMA), ("recovered", RECOVERED_SCHEMA)):
            self.spark.createDataFrame([], _nullable(schema)).write.mode("ignore").partitionBy("class_id").parquet(
                f"{self.out}/{name}"
            )
        writer = envelope(entries_stream, documents_stream).writeStream.option(
            "checkpointLocation", checkpoint
        ).foreachBatch(self.process)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def view(self, name: str) -> DataFrame:
        schema = {"log": LOG_SCHEMA, "rejects": REJECT_SCHEMA, "recovered": RECOVERED_SCHEMA}[name]
        df = self.spark.read.schema(_nullable(schema)).parquet(f"{self.out}/{name}")
        return df.filter(F.col("finished_at").isNotNull()).select(*schema.fieldNames())

    def log(self) -> DataFrame:
        return self.view("log").select(*LOG_COLUMNS)
