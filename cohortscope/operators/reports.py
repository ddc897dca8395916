"""Data-quality and monitoring reports over the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.values import DECIMAL_TEXT, UNKNOWN_SOURCE, ends_with_any, source_code
from cohortscope.operators.readings import EXCLUDED_SUFFIXES
from cohortscope.schemas import ENTRIES

ENTRY_COLUMNS = [f.name for f in ENTRIES.fields]


def duplicate_entries_report(entries: DataFrame) -> DataFrame:
    """Readings stored more than once, identical in all nine columns (null
    equals null, as in grouping)."""
    return (
        entries.groupBy(*ENTRY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def _documents_by_id(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("id").alias("measurement_id"),
        F.col("member_id").alias("document_member_id"),
        F.col("date").alias("document_date"),
        "provider",
        F.lit(True).alias("_found"),
    )


def document_link_mismatch(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Readings whose document reference is missing or points to another
    client or day (first problem that applies)."""
    joined = entries.filter(F.col("measurement_id").isNotNull()).join(
        _documents_by_id(documents), "measurement_id", "left"
    )
    problem = (
        F.when(F.col("_found").isNull(), "missing")
        .when(
            F.col("document_member_id").isNull() | (F.col("document_member_id") != F.col("client_id")),
            "other_client",
        )
        .when(F.col("document_date").isNull() | (F.col("document_date") != F.col("date")), "other_date")
    )
    return (
        joined.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("client_id", "date", "key", "measurement_id", "document_member_id", "document_date", "problem")
    )


def source_code_mismatch(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Readings whose device code disagrees with their document's provider."""
    docs = documents.select(
        F.col("id").alias("measurement_id"), "provider", source_code("provider").alias("document_source")
    )
    return (
        entries.filter(F.col("measurement_id").isNotNull())
        .join(docs, "measurement_id")
        .filter(F.coalesce("source", F.lit(UNKNOWN_SOURCE)) != F.col("document_source"))
        .select("client_id", "date", "key", "measurement_id", "source", "document_source", "provider")
    )


def json_field_inventory(flat_with_provider: DataFrame) -> DataFrame:
    """Per provider and field name: documents carrying it, null and numeric
    values, and the longest value."""
    v = F.col("value")
    return (
        flat_with_provider.filter(~F.col("bad_json"))
        .groupBy("provider", "key")
        .agg(
            # a name occurs once per document after flattening (last wins)
            F.count(F.lit(1)).alias("documents"),
            F.count(F.when(v.isNull(), 1)).alias("null_values"),
            F.count(F.when(v.rlike(DECIMAL_TEXT), 1)).alias("numeric_values"),
            F.max(F.length(v)).cast("int").alias("max_length"),
        )
    )


def unknown_providers(documents: DataFrame) -> DataFrame:
    """Provider names without a device code, with their volume."""
    return (
        documents.filter(source_code("provider") == UNKNOWN_SOURCE)
        .groupBy("provider")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("member_id").alias("members"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def metric_key_inventory(entries: DataFrame, exclude_suffixes=EXCLUDED_SUFFIXES) -> DataFrame:
    """Every stored metric name with volumes, value kinds and whether the log
    excludes it."""
    n, s = F.col("number_value"), F.col("string_value")
    return (
        entries.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(n).alias("numeric_rows"),
            F.count(F.when(n.isNull() & s.isNotNull(), 1)).alias("text_rows"),
            F.count(F.when(n.isNull() & s.isNull(), 1)).alias("empty_rows"),
            F.count_distinct("client_id").alias("clients"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .select(
            "key",
            "rows",
            "numeric_rows",
            "text_rows",
            "empty_rows",
            "clients",
            ends_with_any("key", exclude_suffixes).alias("excluded"),
            F.length("key").cast("int").alias("key_length"),
            "first_date",
            "last_date",
        )
    )


def key_variants(entries: DataFrame) -> DataFrame:
    """Stored metric names that differ only in letter case or surrounding
    white space."""
    per_key = entries.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    normal = F.lower(F.regexp_replace("key", r"(?U)^\s+|\s+$", ""))
    with_norm = per_key.withColumn("normal_key", normal)
    shared = (
        with_norm.groupBy("normal_key").agg(F.count(F.lit(1)).alias("_variants")).filter(F.col("_variants") > 1)
    )
    return with_norm.join(shared.select("normal_key"), "normal_key").select("normal_key", "key", "rows")


def orphan_rate_by_provider(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Per device code and month: documents, and how many never reached the
    readings table (no reading with their client, date and id)."""
    docs = documents.filter(F.col("member_id").isNotNull() & F.col("date").isNotNull()).select(
        "id", F.col("member_id").alias("client_id"), "date", source_code("provider").alias("source")
    )
    linked = (
        entries.filter(F.col("measurement_id").isNotNull())
        .select("client_id", "date", F.col("measurement_id").alias("id"))
        .distinct()
        .withColumn("_linked", F.lit(True))
    )
    flagged = docs.join(linked, ["client_id", "date", "id"], "left")
    return (
        flagged.groupBy("source", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count(F.when(F.col("_linked").isNull(), 1)).alias("orphans"),
        )
        .withColumn("orphan_share", (F.col("orphans") / F.col("documents")).cast("double"))
    )


def approx_active_clients_weekly(entries: DataFrame, log2_size: int = 14) -> DataFrame:
    """Readings and an estimate of distinct clients per ISO week and device.

    The sketch of a group holds its clients themselves while they are few, so
    small groups are counted exactly, and has a bounded size beyond; with
    2**14 entries the error stays far below 5%.
    """
    return (
        entries.select(
            F.expr("extract(YEAROFWEEK FROM date)").cast("int").alias("iso_year"),
            F.weekofyear("date").cast("int").alias("iso_week"),
            F.coalesce("source", F.lit(UNKNOWN_SOURCE)).cast("int").alias("source"),
            "client_id",
        )
        .groupBy("iso_year", "iso_week", "source")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.hll_sketch_estimate(F.hll_sketch_agg("client_id", log2_size)).cast("double").alias("clients_estimate"),
        )
    )


def approx_metric_quantiles(entries: DataFrame, accuracy: int = 100_000, exclude_suffixes=EXCLUDED_SUFFIXES) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each numeric metric over
    the readings the log keeps (fixed-size quantile sketches per key)."""
    kept = entries.filter(F.col("number_value").isNotNull() & ~ends_with_any("key", exclude_suffixes))
    q = F.percentile_approx(F.col("number_value").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (
        kept.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "key",
            "n",
            F.col("_q")[0].cast("double").alias("p10"),
            F.col("_q")[1].cast("double").alias("p50"),
            F.col("_q")[2].cast("double").alias("p90"),
        )
    )


def device_agreement(entries: DataFrame, exclude_suffixes=EXCLUDED_SUFFIXES) -> DataFrame:
    """What two devices show for the same client, metric and day.

    A device's value of a day is the mean of its distinct numbers there.  Means
    are taken per client first, so an account that many people share weighs no
    more than any other.  Devices are paired within a day, and there are only as
    many as there are device codes.
    """
    day = ["client_id", "key", "date"]
    pair = ["key", "source_a", "source_b"]
    numbers = entries.filter(
        F.col("number_value").isNotNull() & F.col("source").isNotNull() & ~ends_with_any("key", exclude_suffixes)
    )
    # Dealt out by day once, which serves all groupings.  On most days a client has
    # one device; these rows leave before any grouping keeps them in memory.
    shown = numbers.select(*day, "source", "number_value").repartition(*day)
    sources = Window.partitionBy(*day)
    several = F.min("source").over(sources) != F.max("source").over(sources)
    shown = shown.withColumn("_several", several).filter("_several").drop("_several").distinct()
    shown = shown.groupBy(*day, "source").agg((F.sum("number_value").cast("double") / F.count(F.lit(1))).alias("value"))
    devices = shown.groupBy(*day).agg(F.collect_list(F.struct("source", "value")).alias("devices"))

    def with_later(a):
        later = F.filter("devices", lambda b: b["source"] > a["source"])
        return F.transform(later, lambda b: F.struct(
            a["source"].alias("source_a"), b["source"].alias("source_b"), a["value"].alias("a"), b["value"].alias("b")
        ))

    meetings = devices.filter(F.size("devices") > 1).select(
        "client_id", "key", F.inline(F.flatten(F.transform("devices", with_later)))
    )
    per_client = meetings.groupBy(*pair, "client_id").agg(
        F.count(F.lit(1)).alias("days"), F.avg("a").alias("a"), F.avg("b").alias("b")
    )
    return per_client.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("days").alias("client_days"),
        F.avg("a").alias("mean_a"),
        F.avg("b").alias("mean_b"),
    )
