"""Readings: cleaning, placing on the class timeline, baseline and daily rows.

Baseline and daily rows come from one join of enrolments with readings and
one ranking.  Each joined reading is tagged with the parts whose window it
lies in (a reading two days after the start is both a baseline candidate and
a daily one), and a single ``row_number`` over
``(class_id, client_id, key, day)`` picks the winners, where ``day`` is the
reading date for daily rows and null for the baseline.  The readings are dealt
out by these groups before they are sorted, so a task sorts only its own share
of them, however much of the table it has read, and a client with very many
readings is spread over its metrics and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.values import (
    NO_DOCUMENT,
    UNKNOWN_SOURCE,
    class_day,
    ends_with_any,
    iso_week,
    newest_first,
    reading_value,
    tie_breakers,
)
from cohortscope.operators.cohorts import BASELINE_AFTER, BASELINE_BEFORE
from cohortscope.plans.sizing import EnrolmentPlan

EXCLUDED_SUFFIXES = ("min", "max")

BASELINE = "baseline"
DAILY = "daily"

def clean_readings(entries: DataFrame, exclude_suffixes=EXCLUDED_SUFFIXES) -> DataFrame:
    """One text value per reading; empty readings and range-bound keys dropped
    (case-sensitive suffix test on the key as stored); sentinels filled."""
    keep = ~(F.col("number_value").isNull() & F.col("string_value").isNull())
    if exclude_suffixes:
        keep = keep & ~ends_with_any("key", exclude_suffixes)
    return entries.filter(keep).select(
        "client_id",
        "date",
        "key",
        reading_value("number_value", "string_value").alias("value"),
        F.coalesce("source", F.lit(UNKNOWN_SOURCE)).cast("int").alias("source"),
        F.coalesce("measurement_id", F.lit(NO_DOCUMENT)).cast("long").alias("by_measurements"),
        "created_at",
        "updated_at",
    )


def _window_bounds():
    s, f, e = F.col("started_at"), F.col("finished_at"), F.col("extension_days")
    lower = F.date_sub(s, BASELINE_BEFORE)
    upper = F.greatest(F.date_add(s, BASELINE_AFTER), F.date_add(f, e))
    return lower, upper


def plan_for(enrolments_ext: DataFrame, **sizing) -> EnrolmentPlan:
    """Measure enrolments for the reading windows (baseline start to the end
    of the extended daily window).  The span also reaches the class end, so
    the same measurement serves the document windows ``[start, end)`` even
    when a negative leave total shortens the daily window."""
    lower, upper = _window_bounds()
    return EnrolmentPlan.measure(enrolments_ext, lower, F.greatest(upper, F.col("finished_at")), **sizing)


def default_run_time(finished_at="finished_at"):
    """When the default daily run of a class happens: 00:00 on the day after
    its end date."""
    return F.date_add(F.col(finished_at), 1).cast("timestamp_ntz")


def seen_by_default_run(created_at="created_at", finished_at="finished_at"):
    """A reading the class's default run could see: written before the run
    (a reading without a write time is taken as seen)."""
    return F.col(created_at).isNull() | (F.col(created_at) < default_run_time(finished_at))


def readings_in_windows(plan: EnrolmentPlan, readings: DataFrame, as_of_run: bool = False) -> DataFrame:
    """Clean readings of enrolled clients inside baseline or daily windows,
    one row per enrolment and reading, tagged with ``in_baseline`` and
    ``in_daily``.  With ``as_of_run`` only readings the class's default run
    could see are kept."""
    s, f, e = F.col("started_at"), F.col("finished_at"), F.col("extension_days")
    lower, upper = _window_bounds()
    joined = plan.join(plan.prune(readings), "client_id", ["key", "date"])
    if as_of_run:
        joined = joined.filter(seen_by_default_run())
    d = F.col("date")
    return (
        joined.filter((d >= lower) & (d < upper))
        .withColumn("in_baseline", d < F.date_add(s, BASELINE_AFTER))
        .withColumn("in_daily", (d >= s) & (d < F.date_add(f, e)))
    )


def ranked_parts(windowed: DataFrame, parts=(BASELINE, DAILY)) -> DataFrame:
    """Winning reading per enrolment, key and part (and day for daily rows).

    All readings are dealt out and sorted for this, so only the columns that decide
    or make up a result take part; those of the class come back afterwards."""
    in_baseline, in_daily = (F.col(f"in_{part}") if part in parts else F.lit(False) for part in (BASELINE, DAILY))
    no_day = F.lit(None).cast("date")
    days = (
        F.when(in_baseline & in_daily, F.array(no_day, "date"))
        .when(in_baseline, F.array(no_day))
        .otherwise(F.array("date"))
    )
    tagged = windowed.filter(in_baseline | in_daily).withColumn("day", F.explode(days)).select(
        "class_id", "client_id", "key", "day", "date", "value", "source", "by_measurements",
        "created_at", "updated_at", F.abs(F.datediff("date", "started_at")).alias("_distance"),
    )
    group = ["class_id", "client_id", "key", "day"]
    w = Window.partitionBy(*group).orderBy(
        F.col("_distance").asc(), F.col("date").asc(), *newest_first(), *tie_breakers()
    )
    best = tagged.repartition(*group).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.withColumn("part", F.when(F.col("day").isNull(), BASELINE).otherwise(DAILY)).drop("_rn", "_distance")


def as_log_rows(ranked: DataFrame) -> DataFrame:
    """Log columns of ranked baseline and daily winners."""
    base = F.col("part") == BASELINE
    week = F.when(base, iso_week("started_at") - 1).otherwise(iso_week("date")).cast("int")
    which_day = F.when(base, F.lit(0)).otherwise(class_day("date", "started_at")).cast("int")
    return ranked.select(
        "program_id",
        "class_id",
        "started_at",
        "finished_at",
        "key",
        "client_id",
        week.alias("week"),
        which_day.alias("which_day"),
        "date",
        "value",
        "source",
        "by_measurements",
        "user_id",
        "part",
    )


def baseline_and_daily(
    plan: EnrolmentPlan, readings: DataFrame, parts=(BASELINE, DAILY), as_of_run: bool = False
) -> DataFrame:
    """Baseline and daily log rows (with their ``part``) from one join and one
    ranking."""
    ranked = ranked_parts(readings_in_windows(plan, readings, as_of_run), parts)
    classes = plan.enrolments.select("class_id", "program_id", "user_id", "started_at", "finished_at")
    classes = classes.dropDuplicates(["class_id"])
    return as_log_rows(ranked.join(F.broadcast(classes) if plan.broadcastable else classes, "class_id"))


def baseline_class_wide(plan: EnrolmentPlan, readings: DataFrame) -> DataFrame:
    """The literal baseline ranking: one nearest-to-start reading per class and
    key over all its registered clients together; the larger client id wins
    a full tie."""
    windowed = readings_in_windows(plan, readings).filter(F.col("in_baseline"))
    w = Window.partitionBy("class_id", "key").orderBy(
        F.abs(F.datediff("date", "started_at")).asc(),
        F.col("date").asc(),
        *newest_first(),
        *tie_breakers(),
        F.col("client_id").desc(),
    )
    ranked = windowed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return as_log_rows(ranked.withColumn("part", F.lit(BASELINE))).drop("part")


def cohort_day_alignment(plan: EnrolmentPlan, readings: DataFrame) -> DataFrame:
    """Every clean reading of an enrolled client from the baseline start to the
    end of the extended class window, with ISO week and day of the class."""
    s, f, e = F.col("started_at"), F.col("finished_at"), F.col("extension_days")
    joined = plan.join(plan.prune(readings), "client_id", ["key", "date"])
    d = F.col("date")
    return joined.filter((d >= F.date_sub(s, BASELINE_BEFORE)) & (d < F.date_add(f, e))).select(
        "class_id",
        "client_id",
        "key",
        "date",
        "value",
        iso_week("date").alias("week"),
        class_day("date", "started_at").alias("which_day"),
    )


def client_daily_latest(readings: DataFrame) -> DataFrame:
    """Each client's last reading per key and day, regardless of classes.

    Partitioned by (client, key, date): a heavy client spreads over its keys
    and days, and the partial top-1 runs before the shuffle.
    """
    w = Window.partitionBy("client_id", "key", "date").orderBy(*newest_first(), *tie_breakers())
    return (
        readings.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("client_id", "date", "key", "value", "source", "by_measurements")
    )


def same_day_corrections(readings: DataFrame) -> DataFrame:
    """Client, key and day groups whose readings disagree: how many versions,
    the value the latest-wins rule keeps and the earliest one.

    Plain aggregation with partial aggregation before the shuffle; the first
    and last readings are ``max_by``/``min_by`` over the ranking order packed
    into one struct (null timestamps count as the latest).
    """
    order = F.struct(
        F.col("created_at").isNull().alias("c_null"),
        F.col("created_at").alias("c"),
        F.col("updated_at").isNull().alias("u_null"),
        F.col("updated_at").alias("u"),
        F.col("by_measurements").alias("b"),
        F.col("source").alias("s"),
        F.col("value").alias("v"),
    )
    return (
        readings.groupBy("client_id", "key", "date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("versions"),
            F.count_distinct("value").cast("int").alias("distinct_values"),
            F.max_by("value", order).alias("latest_value"),
            F.min_by("value", order).alias("first_value"),
        )
        .filter(F.col("distinct_values") >= 2)
    )
