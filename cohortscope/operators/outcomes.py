"""Per-class and per-enrolment outcomes, weekly results and run extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.changes import change
from cohortscope.operators.cohorts import BASELINE_BEFORE
from cohortscope.operators.readings import seen_by_default_run
from cohortscope.plans.sizing import EnrolmentPlan
from cohortscope.schemas import LOG_COLUMNS
from cohortscope.session import shared_dir


def weekly_results(log_rows: DataFrame) -> DataFrame:
    """Last record per class, client, week and key (latest date, then larger
    document, device and value), every column as text.

    The rows are dealt out before they are sorted, so tasks that have just sorted
    them for the log need no memory for a second order."""
    group = ["class_id", "client_id", "week", "key"]
    w = Window.partitionBy(*group).orderBy(
        F.col("date").desc(), F.col("by_measurements").desc(), F.col("source").desc(), F.col("value").desc()
    )
    last = log_rows.repartition(*group).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return last.select(*[F.col(c).cast("string").alias(c) for c in LOG_COLUMNS])


def weekly_results_wide(weekly: DataFrame) -> DataFrame:
    """Weekly results pivoted: one row per class, client and week, each
    metric's last value of the week in its own column (baseline rows form
    their own week label, as in the long table).

    The metric names become columns, in alphabetical order.  Column names don't
    differ by case, so a name that another metric or a leading column has
    already taken gets a number: ``weight`` after ``Weight`` is ``weight_2``.
    The weekly rows are checkpointed, since they are read for the names first.
    They are then dealt out by row of the result, so that one sort serves the
    whole pivot."""
    keys = ["program_id", "class_id", "started_at", "finished_at", "client_id", "week", "user_id"]
    shared_dir(weekly.sparkSession)
    weekly = weekly.checkpoint(eager=True)
    metrics = sorted(r[0] for r in weekly.select("key").distinct().collect())
    return weekly.repartition(*keys).groupBy(*keys).pivot("key", metrics).agg(F.first("value")).toDF(*unique_names(keys, metrics))


def unique_names(taken: list[str], names: list[str]) -> list[str]:
    """``taken`` and then ``names``, numbered where they differ by case at most."""
    out, used = list(taken), {n.lower() for n in taken}
    for name in names:
        own, number = name, 1
        while own.lower() in used:
            number += 1
            own = f"{name}_{number}"
        used.add(own.lower())
        out.append(own)
    return out


def entries_window_extract(plan: EnrolmentPlan, entries: DataFrame) -> DataFrame:
    """Raw readings a run needs: rows of enrolled clients from seven days
    before the start to the end of the (non-shortened) extended window; each
    row once, repeats kept.  A semi-join, so a row wanted by several
    enrolments is not multiplied."""
    enr = plan.enrolments.select(
        F.col("client_id").alias("_e_client"),
        F.date_sub("started_at", BASELINE_BEFORE).alias("_e_lo"),
        F.date_add("finished_at", F.greatest(F.col("extension_days"), F.lit(0))).alias("_e_hi"),
    )
    big = plan.prune(entries)
    d = F.col("date")
    cond = (F.col("client_id") == F.col("_e_client")) & (d >= F.col("_e_lo")) & (d < F.col("_e_hi"))
    if plan.broadcastable:
        return big.join(F.broadcast(enr), cond, "left_semi")
    n = plan.salt_buckets
    big = big.withColumn("_salt", F.pmod(F.xxhash64("key", "date"), F.lit(n)).cast("int"))
    enr = enr.withColumn("_e_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return big.join(enr, cond & (F.col("_salt") == F.col("_e_salt")), "left_semi").drop("_salt")


def late_readings_for_rerun(plan: EnrolmentPlan, readings: DataFrame) -> DataFrame:
    """Daily-window readings written at or after the default run (00:00 on the
    day after the class end), which that run could not see."""
    joined = plan.join(plan.prune(readings), "client_id", ["key", "date"])
    d = F.col("date")
    return joined.filter(
        (d >= F.col("started_at"))
        & (d < F.date_add("finished_at", F.col("extension_days")))
        & F.col("created_at").isNotNull()
        & ~seen_by_default_run()
    ).select("class_id", "finished_at", "client_id", "key", "date", "created_at")


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Per class and reason: rejected rows and distinct keys among them."""
    return rejected.groupBy("class_id", "reason").agg(
        F.max("finished_at").alias("finished_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("key").alias("keys"),
    ).select("class_id", "finished_at", "reason", "rows", "keys")


def class_week_retention(cohorts: DataFrame, enrolments: DataFrame, daily: DataFrame) -> DataFrame:
    """Per class week: enrolled clients and those with a daily reading in it."""
    valid = cohorts.filter(F.col("started_at") < F.col("finished_at"))
    weeks = valid.select(
        "class_id",
        F.explode(
            F.sequence(F.lit(1), F.ceil(F.datediff("finished_at", "started_at") / F.lit(7)).cast("int"))
        ).alias("class_week"),
    )
    enrolled = enrolments.groupBy("class_id").agg(F.count(F.lit(1)).cast("int").alias("enrolled"))
    active = (
        daily.select("class_id", "client_id", F.ceil(F.col("which_day") / F.lit(7)).cast("int").alias("class_week"))
        .distinct()
        .groupBy("class_id", "class_week")
        .agg(F.count(F.lit(1)).cast("int").alias("active"))
    )
    return (
        weeks.join(enrolled, "class_id", "left")
        .join(active, ["class_id", "class_week"], "left")
        .select(
            "class_id",
            "class_week",
            F.coalesce("enrolled", F.lit(0)).cast("int").alias("enrolled"),
            F.coalesce("active", F.lit(0)).cast("int").alias("active"),
        )
    )


def enrolment_coverage(enrolments: DataFrame, baseline: DataFrame, daily: DataFrame, orphans: DataFrame) -> DataFrame:
    """How fully each enrolment was measured during its class."""
    ek = ["class_id", "client_id"]
    d = daily.groupBy(*ek).agg(
        F.count_distinct("date").cast("int").alias("measured_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    keys = (
        baseline.select(*ek, "key")
        .unionByName(daily.select(*ek, "key"))
        .distinct()
        .groupBy(*ek)
        .agg(F.count(F.lit(1)).cast("int").alias("keys"))
    )
    bw = baseline.filter(F.col("key") == "weight").select(*ek).distinct().withColumn("has_baseline_weight", F.lit(True))
    docs = orphans.groupBy(*ek).agg(F.count_distinct("document_id").cast("int").alias("recovered_documents"))
    return (
        enrolments.select(*ek)
        .join(d, ek, "left")
        .join(keys, ek, "left")
        .join(bw, ek, "left")
        .join(docs, ek, "left")
        .select(
            *ek,
            F.coalesce("measured_days", F.lit(0)).cast("int").alias("measured_days"),
            F.coalesce("keys", F.lit(0)).cast("int").alias("keys"),
            F.coalesce("has_baseline_weight", F.lit(False)).alias("has_baseline_weight"),
            "first_date",
            "last_date",
            F.coalesce("recovered_documents", F.lit(0)).cast("int").alias("recovered_documents"),
        )
    )


def baseline_to_final_change(baseline: DataFrame, daily: DataFrame) -> DataFrame:
    """Per enrolment and key: baseline value, last in-window value and the
    exact change between them when both are decimal numbers."""
    ek = ["class_id", "client_id", "key"]
    final = daily.groupBy(*ek).agg(
        F.max("date").alias("final_date"),
        F.max_by("value", "date").alias("final_value"),
    )
    base = baseline.select(*ek, F.col("date").alias("baseline_date"), F.col("value").alias("baseline_value"))
    return base.join(final, ek).select(
        *ek,
        "baseline_date",
        "baseline_value",
        "final_date",
        "final_value",
        change("final_value", "baseline_value").alias("change"),
        F.datediff("final_date", "baseline_date").cast("int").alias("days"),
    )


def class_outcome_summary(
    cohorts: DataFrame, enrolments: DataFrame, daily: DataFrame, changes: DataFrame, log_rows: DataFrame
) -> DataFrame:
    """Per due class: enrolled, measured, weight changes and their mean, and
    enrolments with a score."""
    enrolled = enrolments.groupBy("class_id").agg(F.count(F.lit(1)).cast("int").alias("enrolled"))
    measured = (
        daily.select("class_id", "client_id").distinct().groupBy("class_id")
        .agg(F.count(F.lit(1)).cast("int").alias("measured"))
    )
    weight = (
        changes.filter((F.col("key") == "weight") & F.col("change").isNotNull())
        .groupBy("class_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("with_weight_change"),
            F.avg("change").alias("mean_weight_change"),
        )
    )
    scored = (
        log_rows.filter(F.col("key") == "so_score").select("class_id", "client_id").distinct()
        .groupBy("class_id").agg(F.count(F.lit(1)).cast("int").alias("scored"))
    )
    return (
        cohorts.select("class_id", "program_id", "user_id")
        .join(enrolled, "class_id", "left")
        .join(measured, "class_id", "left")
        .join(weight, "class_id", "left")
        .join(scored, "class_id", "left")
        .select(
            "class_id",
            "program_id",
            "user_id",
            F.coalesce("enrolled", F.lit(0)).cast("int").alias("enrolled"),
            F.coalesce("measured", F.lit(0)).cast("int").alias("measured"),
            F.coalesce("with_weight_change", F.lit(0)).cast("int").alias("with_weight_change"),
            F.col("mean_weight_change").cast("double").alias("mean_weight_change"),
            F.coalesce("scored", F.lit(0)).cast("int").alias("scored"),
        )
    )
