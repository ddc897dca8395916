"""Device documents: device codes, orphans, JSON fields and recovered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.json_fields import parse_document
from cohortscope.functions.values import class_day, is_decimal_text, iso_week, source_code
from cohortscope.operators.readings import seen_by_default_run
from cohortscope.plans.sizing import EnrolmentPlan

SKIPPED_PROVIDER = "FileUpload"


def provider_source_codes(documents: DataFrame) -> DataFrame:
    """Device code of each document from its provider name."""
    return documents.select(F.col("id").alias("document_id"), "provider", source_code("provider").alias("source"))


def document_plan(enrolments: DataFrame, **sizing) -> EnrolmentPlan:
    """Measure enrolments for document windows: [started_at, finished_at)."""
    return EnrolmentPlan.measure(enrolments, F.col("started_at"), F.col("finished_at"), **sizing)


def orphan_documents(plan: EnrolmentPlan, documents: DataFrame, entries: DataFrame, as_of_run: bool = False) -> DataFrame:
    """Documents inside an enrolment's class window (no leave extension) that
    no raw reading links by client, date and document id.

    Both sides go through the enrolment join (broadcast or salted, see
    ``EnrolmentPlan``): candidate documents, and raw readings that carry a
    document id and fall in the same window.  Only those two per-enrolment
    sets meet in the anti-join, so readings of clients without a due class
    never reach a shuffle.  A reading links a document only on its own date,
    and that date lies in the class window whenever the document's does.
    With ``as_of_run`` a document counts as linked only by a reading written
    before the class's default run.
    """
    d = F.col("date")
    in_window = (d >= F.col("started_at")) & (d < F.col("finished_at"))
    docs = plan.prune(documents.filter(F.col("provider") != SKIPPED_PROVIDER))
    candidates = (
        plan.join(docs.select("id", "member_id", "date", "provider"), "member_id", ["id"])
        .filter(in_window)
        .select("class_id", "client_id", F.col("id").alias("document_id"), "date", "provider")
    )
    pointing = plan.prune(entries).filter(F.col("measurement_id").isNotNull())
    linked = plan.join(
        pointing.select("client_id", "date", F.col("measurement_id").alias("document_id"), "created_at"),
        "client_id",
        ["document_id", "date"],
    ).filter(in_window)
    if as_of_run:
        linked = linked.filter(seen_by_default_run())
    link = ["class_id", "client_id", "date", "document_id"]
    return candidates.join(linked.select(*link).distinct(), link, "left_anti").select(
        "class_id", "client_id", "document_id", "date", "provider"
    )


def explode_fields(df: DataFrame, data_col: str = "data") -> DataFrame:
    """One row per field of each document's JSON text (``key``, ``value``,
    ``bad_json``); a document that is not a JSON object gives one row with null
    key and value and ``bad_json`` true; an empty object gives no rows.

    Only the text column travels to Python; the explode runs in the JVM.
    """
    parsed = df.withColumn("_p", parse_document(data_col))
    bad = F.col("_p.kind") != F.lit("object")
    pairs = F.when(
        bad, F.array(F.struct(F.lit(None).cast("string").alias("keys"), F.lit(None).cast("string").alias("vals")))
    ).otherwise(F.arrays_zip(F.col("_p.keys"), F.col("_p.vals")))
    return (
        parsed.withColumn("bad_json", bad)
        .withColumn("_f", F.explode(pairs))
        .withColumn("key", F.col("_f.keys"))
        .withColumn("value", F.col("_f.vals"))
        .drop("_p", "_f", data_col)
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Every field of every document as a name and text value."""
    return explode_fields(documents.select(F.col("id").alias("document_id"), "data")).select(
        "document_id", "key", "value", "bad_json"
    )


def recovered_rows(orphans: DataFrame, enrolments: DataFrame, documents: DataFrame) -> DataFrame:
    """Log rows from the fields of orphan documents, one per field, before
    validation.  Each orphan document is parsed once even when it belongs to
    several overlapping classes."""
    docs = orphans.select("document_id").distinct().join(
        documents.select(F.col("id").alias("document_id"), "data", "provider"), "document_id"
    )
    fields = explode_fields(docs.withColumn("source", source_code("provider")).drop("provider"))
    rows = orphans.select("class_id", "client_id", "document_id", "date").join(
        enrolments.select("class_id", "client_id", "program_id", "user_id", "started_at", "finished_at"),
        ["class_id", "client_id"],
    )
    return rows.join(fields, "document_id").select(
        "program_id",
        "class_id",
        "started_at",
        "finished_at",
        "key",
        "client_id",
        iso_week("date").alias("week"),
        class_day("date", "started_at").alias("which_day"),
        "date",
        "value",
        "source",
        F.col("document_id").alias("by_measurements"),
        "user_id",
        "bad_json",
    )


def recover_one_document(classes: DataFrame, orders: DataFrame, documents: DataFrame, class_id, document_id) -> DataFrame:
    """The single-document entry point: one class and one document id give the
    document's fields as log rows for its member, if the member holds any order
    of that class.  No window, provider or link test applies."""
    cls = classes.filter(F.col("id") == F.lit(class_id)).select(
        F.col("id").alias("class_id"), "program_id", "user_id", "started_at", "finished_at"
    )
    doc = documents.filter(F.col("id") == F.lit(document_id))
    member = (
        orders.filter(F.col("group_class_id") == F.lit(class_id))
        .select(F.col("client_id").alias("member_id"))
        .distinct()
    )
    head = (
        doc.join(member, "member_id", "left_semi")
        .withColumn("class_id", F.lit(class_id).cast("long"))
        .join(cls, "class_id")
    )
    fields = explode_fields(head.withColumn("source", source_code("provider")))
    return fields.select(
        "program_id",
        "class_id",
        "started_at",
        "finished_at",
        "key",
        F.col("member_id").alias("client_id"),
        iso_week("date").alias("week"),
        class_day("date", "started_at").alias("which_day"),
        "date",
        "value",
        "source",
        F.col("id").alias("by_measurements"),
        "user_id",
        "bad_json",
    )


def document_parse_failures(documents: DataFrame) -> DataFrame:
    """Documents whose data is not a JSON object, classed as array, scalar or
    invalid."""
    parsed = documents.withColumn("_p", parse_document("data"))
    return parsed.filter(F.col("_p.kind") != "object").select(
        F.col("id").alias("document_id"),
        "member_id",
        "date",
        "provider",
        F.length("data").cast("int").alias("data_length"),
        F.col("_p.kind").alias("kind"),
    )


def partly_synced_documents(documents: DataFrame, entries: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """Fields of linked documents that no reading holds (``missing``) or that
    readings hold with another number (``different``).

    Only fields whose name is in use as a metric count.  Readings keep one
    decimal, hence the ``tolerance``.
    """
    of_document = [F.col("measurement_id").alias("document_id"), "client_id"]
    pointing = entries.where(F.col("measurement_id").isNotNull())
    synced = documents.where(F.col("provider") != SKIPPED_PROVIDER).select(
        F.col("id").alias("document_id"), F.col("member_id").alias("client_id"), "date", "data"
    )
    synced = synced.join(pointing.select(*of_document).distinct(), ["document_id", "client_id"], "left_semi")
    fields = explode_fields(synced).where(~F.col("bad_json") & F.col("value").isNotNull())
    fields = fields.join(entries.select("key").distinct(), "key", "left_semi")
    filled = pointing.where(F.col("number_value").isNotNull() | F.col("string_value").isNotNull())
    filled = filled.select(*of_document, "key", "number_value", F.lit(1).alias("filled"))
    # digits after the sixth only matter as "a little more", which one digit says
    short = F.regexp_replace("value", r"^([+-]?[0-9]+\.[0-9]{6})[0-9]*[1-9][0-9]*\z", "$11").try_cast("decimal(30,7)")
    near = F.abs(short - F.col("number_value")) <= F.lit(tolerance).cast("decimal(9,7)")
    issue = F.when(F.col("readings") == 0, "missing").when(
        is_decimal_text("document_value") & ~F.coalesce("near", F.lit(False)), "different"
    )
    return (
        fields.join(filled, ["document_id", "client_id", "key"], "left")
        .groupBy("document_id", "key", "client_id", "date", F.col("value").alias("document_value"))
        .agg(F.count("filled").alias("readings"), F.max(near).alias("near"))
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .drop("readings", "near")
    )
